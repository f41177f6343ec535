"""Compare sketch-based estimates with exact results."""

from itertools import combinations

import numpy as np
import pytest

from roadpace.definitions import get_sql_definition
from roadpace.quality.devices import approx_heavy_plates, find_heavy_hitter_plates
from roadpace.traffic import estimates
from tests.compare import run_sql_definition, fetch_sql_rows


def test_distinct_vehicles_per_region_day_and_overall(spark, either_dir):
    sql = f"""
        SELECT regiao_id, seen_at::DATE, count(*), count(DISTINCT plate)
        FROM ({get_sql_definition("site_readings")}) JOIN sites ON id = site_id
        WHERE trim(plate, ' ') <> '' AND regiao_id IS NOT NULL
        GROUP BY CUBE (1, 2)
    """
    exact = {
        (region, day): counts
        for region, day, *counts in fetch_sql_rows(sql, either_dir)
    }
    actual = estimates.approx_distinct_vehicles(spark, either_dir).collect()
    assert len(actual) == len(exact)
    for region, day, row_count, vehicle_count in actual:
        assert row_count == exact[region, day][0]
        assert vehicle_count == pytest.approx(exact[region, day][1], rel=0.05, abs=2)


def test_speed_percentiles_are_observed_values_within_rank_error(spark, either_dir):
    valid_df = run_sql_definition("detections", either_dir).dropna(subset="valid_speed")
    groups = valid_df.groupby(
        ["site_id", valid_df.seen_at.map(lambda time: time.date().replace(day=1))]
    ).speed
    actual = estimates.approx_speed_percentiles(spark, either_dir).collect()
    assert len(actual) == groups.ngroups
    for site, month, count, *values in actual:
        speeds = groups.get_group((site, month)).to_numpy()
        assert count == len(speeds)
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.85, 0.95), values, strict=True):
            assert value in speeds
            assert (
                np.mean(speeds < value) - 0.01
                <= quantile
                <= np.mean(speeds <= value) + 0.01
            )


def test_site_overlap_approximates_jaccard_for_all_pairs(spark, either_dir):
    plates = (
        run_sql_definition("vehicle_sightings", either_dir)
        .groupby("site_id")
        .plate.agg(set)
        .to_dict()
    )
    pairs = combinations(sorted(plates), 2)
    exact = [
        (a, b, len(plates[a] & plates[b]) / len(plates[a] | plates[b]))
        for a, b in pairs
    ]
    np.testing.assert_allclose(
        sorted(estimates.approx_site_overlap(spark, either_dir).collect()),
        exact,
        atol=0.02,
    )


def test_site_overlap_is_accurate_with_saturated_sketches(spark):
    readings = spark.range(600_000).selectExpr(
        "id % 3 AS site_id", "string(id div 3 + id % 3 * 100000) AS plate"
    )
    actual = sorted(estimates.estimate_site_similarities(readings).collect())
    np.testing.assert_allclose(
        actual, [(0, 1, 1 / 3), (0, 2, 0), (1, 2, 1 / 3)], atol=0.02
    )


def test_heavy_hitters_are_within_error_bounds(spark, either_dir):
    sql = """
        SELECT equipamento_id, placaveiculo, count(*), (sum(count(*)) OVER (PARTITION BY equipamento_id))::BIGINT
        FROM passages WHERE equipamento_id IS NOT NULL AND trim(placaveiculo, ' ') <> '' GROUP BY 1, 2
    """
    actual = {
        (device, plate): counts
        for device, plate, *counts in approx_heavy_plates(spark, either_dir).collect()
    }
    for device, plate, exact_count, total in fetch_sql_rows(sql, either_dir):
        if counts := actual.pop((device, plate), None):
            assert exact_count >= 0.01 * total
            assert counts == [total, pytest.approx(exact_count, abs=0.01 * total)]
        else:
            assert exact_count < 0.02 * total
    assert not actual


def test_finds_heavy_hitters_with_saturated_sketch(spark):
    passages = spark.range(200_000).selectExpr(
        "1 AS equipamento_id",
        "CASE WHEN id % 50 = 0 THEN 'HEAVY' WHEN id % 101 = 1 THEN 'LIGHT' ELSE string(id) END AS placaveiculo",
        *(
            f"null AS {name}"
            for name in ("datahorapassagem", "datahorarecebimento", "velocidademedida")
        ),
    )
    assert find_heavy_hitter_plates(passages).collect() == [
        (1, "HEAVY", 200_000, pytest.approx(4000, abs=2000))
    ]
