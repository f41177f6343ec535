"""Tests for reports on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from roadpace.quality.devices import device_outages
from roadpace.quality.losses import cleaning_funnel
from roadpace.quality.matrix import distance_matrix_audit
from roadpace.quality.misreads import double_trigger_collapse
from roadpace.traffic.incident_costs import incident_impact
from roadpace.traffic.sites import site_hourly_traffic
from tests.city import ROADS, A, B, C, D, at, make_passage, write_tables


def test_funnel_counts_each_row_under_first_matching_rule(spark, tmp_path):
    passages = [
        make_passage(None, "23:59:59.5", A),
        make_passage(" ", "08:00:00", None),
        make_passage("INCOMPLETE", "08:00:00", A, considered=None),
        *[make_passage("ONCE", "08:00:00", A)] * 3,
        *(
            make_passage("NO ROAD", time, site)
            for time, site in (("08:00:00", C), ("08:05:00", D))
        ),
        *(make_passage("PARKED", time, A) for time in ("08:00:00", "08:05:00")),
        *(
            make_passage("INSTANT", time, site)
            for time, site in (("08:00:00", A), ("08:00:00.5", B))
        ),
        make_passage("FAST", "08:00:00", A, speed=401.0),
        make_passage("FAST", "08:01:00", B),
    ]
    funnel = cleaning_funnel(spark, write_tables(tmp_path, passages=passages))
    assert funnel.collect() == [(date(2023, 6, 1), 14, 1, 1, 1, 2, 1, 2, 2, 1, 2, 1)]


def test_hourly_traffic_counts_unread_plates_and_only_valid_speeds(spark, tmp_path):
    readings = [(None, 30.0), ("P", 60.0), ("P", 60.0), ("Q", 0.0)]
    passages = [make_passage(plate, "08:59:59", A, speed) for plate, speed in readings]
    (hourly_row,) = site_hourly_traffic(
        spark, write_tables(tmp_path, passages=passages)
    ).collect()
    assert hourly_row[:4] == (A, at("08:00:00"), 3, 2)
    assert hourly_row[4:] == pytest.approx((45, 40, 55.5))


def test_outage_requires_gap_over_six_hours(spark, tmp_path):
    passages = [
        make_passage("P", time, A) for time in ("00:00:00", "06:00:00", "12:00:01")
    ] + [make_passage("P", "01:00:00", B)]
    assert sorted(
        device_outages(spark, write_tables(tmp_path, passages=passages)).collect()
    ) == [
        (A, "S1", at("06:00:00"), at("12:00:01"), 21_601, False),
        (B, "S2", at("01:00:00"), at("12:00:01"), 39_601, True),
    ]


def test_burst_ends_when_gap_exceeds_threshold(spark, tmp_path):
    readings = ((0, 50.0), (2, 401.0), (4, 52.0), (6.5, 40.0))
    passages = [
        make_passage("P", at("08:00:00", seconds), A, speed)
        for seconds, speed in readings
    ]
    assert sorted(
        double_trigger_collapse(
            spark, write_tables(tmp_path, passages=passages)
        ).collect()
    ) == [
        ("P", A, at("08:00:00"), at("08:00:04"), 3, 1, 52),
        ("P", A, at("08:00:06.5"), at("08:00:06.5"), 1, 1, 40),
    ]


def test_incident_baseline_excludes_legs_covered_by_reports(spark, tmp_path):
    legs = [
        ("U1", 0, B, 60),
        ("U2", 5, B, 80),
        ("C1", 30, B, 210),
        ("C2", 40, B, 35),
        ("C3", 35, C, 500),
    ]
    passages = [
        make_passage(plate, at("08:00:00", 60 * minute + offset), site)
        for plate, minute, to_site, seconds in legs
        for site, offset in ((A, 0), (to_site, seconds))
    ]
    incidents = [
        (1, A, at("08:30:00"), at("08:40:00")),
        (1, A, at("08:30:00"), at("08:31:00")),
        (2, A, None, at("09:00:00")),
    ]
    impact = incident_impact(
        spark, write_tables(tmp_path, passages=passages, incident_reports=incidents)
    )
    assert sorted(impact.collect()) == [
        (1, 3, 3, 2, 105, 1.75),
        (2, 0, 0, 0, None, None),
    ]


def test_matrix_audit_reports_matrix_size(spark, tmp_path, reports):
    assert distance_matrix_audit(spark, write_tables(tmp_path)).count() == len(
        set(ROADS)
    )
    assert reports() == [(len(ROADS),)]
