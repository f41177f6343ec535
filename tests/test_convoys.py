"""Tests that skew handling for dense cells does not change which convoy partners are found."""

import pytest

from roadpace.plans.readings import filter_identified_vehicles, read_readings
from roadpace.vehicles.convoys import PartnerCriteria, convoy_pairs, find_partners
from tests.city import A, B, C, at, make_passage, write_tables
from tests.compare import assert_same_rows

RULES = [
    PartnerCriteria(),
    PartnerCriteria(seconds=7, sites=1),
    PartnerCriteria(seconds=0, sites=2, days=1),
]


@pytest.mark.parametrize("rule", RULES)
def test_dense_cell_handling_preserves_results(spark, awkward_dir, rule):
    readings = filter_identified_vehicles(read_readings(spark, awkward_dir))
    expected = find_partners(readings, rule)
    assert not expected.isEmpty()
    assert_same_rows(find_partners(readings, rule, crowd=2), expected)


def test_clock_reset_does_not_cause_join_explosion(spark, tmp_path):
    # Enumerating all pairs in this cell would produce five billion rows.
    reset_time = at("2000-01-01 00:00:00")
    dense_rows = [make_passage(f"P{i}", reset_time, A) for i in range(100_000)]
    convoy_rows = [
        make_passage(plate, f"2023-06-0{site} 08:00:00", site)
        for plate in ("P1", "P2")
        for site in (B, C)
    ]
    pairs = convoy_pairs(
        spark, write_tables(tmp_path, passages=dense_rows + convoy_rows)
    )
    assert pairs.collect() == [
        ("P1", "P2", 3, 3, 3, reset_time, at("2023-06-03 08:00:00"))
    ]


def test_two_dense_cells_with_same_plates_do_not_cause_join_explosion(spark, tmp_path):
    # Every plate is also seen alone at a third site on a third day, so none can be pruned up front.
    resets = {A: at("2000-01-01 00:00:00"), B: at("2000-01-05 00:00:00")}
    dense_rows = [
        make_passage(f"P{i}", reset_time, site)
        for i in range(100_000)
        for site, reset_time in resets.items()
    ]
    sparse_rows = [
        make_passage(f"P{i}", at("00:00:30", 10 * max(i, 1)), C) for i in range(100_000)
    ]
    pairs = convoy_pairs(
        spark, write_tables(tmp_path, passages=dense_rows + sparse_rows)
    )
    assert pairs.collect() == [("P0", "P1", 3, 3, 3, resets[A], at("00:00:40"))]
