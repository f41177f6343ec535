"""Compare the implausible sighting filter with a sequential reference implementation."""

from datetime import timedelta

import pytest

from roadpace.definitions import get_sql_definition
from roadpace.quality import plausibility
from roadpace.quality.plausibility import implausible_sighting_filter
from tests.city import A, B, C, at, make_distance_rows, make_passage, write_tables
from tests.compare import fetch_sql_rows


def assert_matches_sequential_filter(spark, data_dir):
    distances = {
        (a, b): metres
        for a, b, metres, _ in fetch_sql_rows(
            get_sql_definition("site_roads"), data_dir
        )
    }
    anchors, expected = {}, []
    for plate, time, site in sorted(
        fetch_sql_rows(get_sql_definition("sightings"), data_dir)
    ):
        anchor_time, anchor_site = anchors.get((plate, time.date()), (None, None))
        metres = distances.get((anchor_site, site))
        accepted = (
            metres is None or timedelta(milliseconds=18 * metres) <= time - anchor_time
        )
        expected.append((plate, time, site, accepted, anchor_time, anchor_site))
        if accepted:
            anchors[plate, time.date()] = time, site
    assert {row[3] for row in expected} == {True, False}
    assert sorted(implausible_sighting_filter(spark, data_dir).collect()) == expected


def test_unsliced_tracks_match_reference(spark, either_dir):
    assert_matches_sequential_filter(spark, either_dir)


@pytest.mark.parametrize("all_keys", ["false", "true"])
def test_multiple_bundles_match_reference_with_either_planner_setting(
    spark, medium_dir, monkeypatch, request, all_keys
):
    conf_key = "spark.sql.requireAllClusterKeysForDistribution"
    spark.conf.set(conf_key, all_keys)
    request.addfinalizer(lambda: spark.conf.unset(conf_key))
    monkeypatch.setattr(plausibility, "_MIN_BUNDLE_ROWS", 5_000)
    assert_matches_sequential_filter(spark, medium_dir)


def test_only_suspect_segments_are_scanned_sequentially(spark, tmp_path, monkeypatch):
    scanned, original_walk = [], plausibility._walk
    monkeypatch.setattr(
        plausibility,
        "_walk",
        lambda df, *args: scanned.extend(df.collect()) or original_walk(df, *args),
    )
    clean = [
        make_passage("CLEAN", at("08:00:00", 300 * step), site)
        for step, site in enumerate((A, B, C, B, A))
    ]
    sightings = ((0, A), (1, B), (30, B), (3600, C), (4000, B))
    cloned = [
        make_passage("CLONED", at("08:00:00", seconds), site)
        for seconds, site in sightings
    ]
    assert_matches_sequential_filter(
        spark, write_tables(tmp_path, passages=clean + cloned)
    )
    assert sorted((row.plate, row.seen_at) for row in scanned) == [
        ("CLONED", at("08:00:00", s)) for s in (1, 30, 3600)
    ]


@pytest.mark.usefixtures("tiny_slices")
class TestInSlices:
    def test_boundary_cases(self, spark, awkward_dir):
        assert_matches_sequential_filter(spark, awkward_dir)

    def test_anchor_propagates_across_slices(self, spark, tmp_path):
        distant_passages = [
            make_passage("P", at("08:00:00", seconds), B) for seconds in range(1, 21)
        ]
        distances = make_distance_rows([(A, B, 1000), (B, B, 0)])
        data_dir = write_tables(
            tmp_path,
            passages=[make_passage("P", "08:00:00", A), *distant_passages],
            site_distances=distances,
        )
        assert_matches_sequential_filter(spark, data_dir)
