"""Evaluate the models on held-out data. Baselines and ground truth are computed independently of the library."""

import shutil
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from roadpace.models.incidents import incident_detection
from roadpace.models.missed_sites import missed_site_inference
from roadpace.models.next_site import evaluate_next_sites, next_site_prediction
from roadpace.models.travel_time import travel_time_model
from roadpace.models.usage import FEATURES, vehicle_usage_clusters
from roadpace.models.vehicle_class import vehicle_class_imputation
from roadpace.models.volume import evaluate_forecast, site_volume_forecast
from roadpace.plans.readings import filter_identified_vehicles, read_readings
from tests.city import (
    A,
    B,
    C,
    at,
    make_dimension_tables,
    make_distance_rows,
    make_passage,
    write_tables,
)
from tests.compare import run_sql_definition, run_sql

MAY_START = pd.Timestamp("2023-05-01")


def to_pandas(df):
    return df.toArrow().to_pandas()


def vehicle_legs(data_dir):
    return run_sql_definition("vehicle_legs", data_dir).query("plate != '0000000'")


def assert_same_keys(actual, expected, columns):
    assert sorted(actual[columns].itertuples(index=False)) == sorted(
        expected[columns].itertuples(index=False)
    )


def test_travel_time_model_beats_median_speed_baseline(spark, medium_dir, reports):
    legs = vehicle_legs(medium_dir).query("metres > 0")
    result = to_pandas(travel_time_model(spark, medium_dir))
    assert_same_keys(
        result,
        legs[legs.from_time >= MAY_START],
        ["plate", "from_time", "to_site", "metres", "travel_seconds"],
    )
    baseline = result.metres / (
        legs[legs.from_time < MAY_START].speed_kmh.median() / 3.6
    )
    model_mae = (result.predicted_seconds - result.travel_seconds).abs().mean()
    baseline_mae = (baseline - result.travel_seconds).abs().mean()
    assert model_mae <= 0.8 * baseline_mae
    # The library uses an approximate median, so its baseline may differ in the fifth digit.
    assert [scores[2:] for scores in reports()] == [
        (pytest.approx(model_mae), pytest.approx(baseline_mae, rel=1e-4))
    ]


def test_next_site_model_beats_most_frequent_successor_baseline(spark, medium_dir):
    legs = vehicle_legs(medium_dir)
    evaluation = evaluate_next_sites(
        filter_identified_vehicles(read_readings(spark, medium_dir))
    )
    result = to_pandas(evaluation.predictions)
    assert_same_keys(
        result,
        legs[legs.from_time >= MAY_START],
        ["plate", "from_time", "from_site", "to_site"],
    )
    successors = (
        legs[legs.from_time < MAY_START]
        .groupby("from_site")
        .to_site.agg(lambda sites: sites.mode().min())
    )
    assert evaluation.baseline == pytest.approx(
        (result.from_site.map(successors) == result.to_site).mean()
    )
    assert evaluation.model == pytest.approx(
        (result.predicted_site == result.to_site).mean()
    )
    assert evaluation.model >= evaluation.baseline + 0.2


def test_class_imputation_beats_majority_class_baseline(spark, medium_dir, reports):
    sightings = run_sql_definition("vehicle_sightings", medium_dir)
    result = to_pandas(vehicle_class_imputation(spark, medium_dir))
    assert_same_keys(
        result,
        sightings[sightings.seen_at >= MAY_START],
        ["plate", "seen_at", "site_id"],
    )
    assert result.predicted_code.notna().all()
    labelled = result.dropna()
    accuracy = (labelled.predicted_code == labelled.recorded_code).mean()
    class_freqs = labelled.recorded_code.value_counts(True)
    assert accuracy >= class_freqs.max() + 0.25
    assert [scores[2:] for scores in reports()] == [
        pytest.approx((accuracy, class_freqs.max()))
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    detections = run_sql_definition("detections", medium_dir)
    volumes = pd.crosstab(detections.site_id, detections.seen_at.dt.normalize())
    actual = volumes.loc[:, "2023-05-20":].to_numpy()
    last_week = volumes.loc[:, "2023-05-13":"2023-05-19"].to_numpy()
    evaluation = evaluate_forecast(read_readings(spark, medium_dir))
    result = to_pandas(evaluation.predictions).sort_values(["site_id", "forecast_day"])
    assert list(result.actual_volume) == list(actual.ravel())
    assert evaluation.baseline == pytest.approx(
        np.abs(np.tile(last_week, 2) - actual).mean()
    )
    assert (
        result.forecast_volume - result.actual_volume
    ).abs().mean() <= 0.9 * evaluation.baseline


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (travel_time_model, "predicted_seconds"),
        (next_site_prediction, "predicted_site"),
        (vehicle_class_imputation, "predicted_code"),
        (site_volume_forecast, "forecast_volume"),
    ],
)
class TestPredictions:
    def test_no_leakage_from_held_out_labels(self, spark, tmp_path, model, column):
        def make_trips(month, days, to_site, seconds, class_id):
            sightings = [
                (day, site, offset)
                for day in days
                for site, offset in ((A, 0), (to_site, seconds))
            ]
            rows = (
                make_passage("P", at(f"2023-{month}-{day} 08:00:00", offset), site)
                for day, site, offset in sightings
            )
            return [(*row[:6], class_id, None) for row in rows]

        def predict(name, held_out):
            data_dir = write_tables(
                tmp_path / name,
                passages=make_trips("04", [20, 21], B, 100, 1) + held_out,
                site_distances=make_distance_rows([(A, B, 1000), (A, C, 1000)]),
                vehicle_classes=[(1, 1, "car"), (2, 2, "bus")],
            )
            return sorted(to_pandas(model(spark, data_dir))[column])

        held_out_site = B if model is travel_time_model else C
        expected = predict("as_before", make_trips("05", range(20, 30), B, 100, 1))
        assert expected
        assert (
            predict("changed", make_trips("05", range(20, 30), held_out_site, 900, 2))
            == expected
        )

    def test_finite_and_non_negative_on_edge_cases(
        self, spark, awkward_dir, model, column
    ):
        predicted = to_pandas(model(spark, awkward_dir))[column]
        assert len(predicted)
        assert (np.isfinite(predicted) & (predicted >= 0)).all()


def test_usage_clusters_have_low_inertia(spark, either_dir, reports):
    sightings = run_sql_definition("vehicle_sightings", either_dir)
    time = sightings.seen_at.dt
    is_rush = time.hour.between(6, 8) | time.hour.between(17, 19)
    is_night = ~time.hour.between(5, 21)
    by_plate = sightings.assign(
        day=time.date, rush=is_rush, night=is_night, weekend=time.weekday >= 5
    ).groupby("plate")
    log_daily_rate = np.log(by_plate.size() / by_plate.day.nunique())
    features = pd.concat(
        [log_daily_rate, by_plate[["rush", "night", "weekend"]].mean()], axis=1
    )[by_plate.size() >= 10]

    result = (
        to_pandas(vehicle_usage_clusters(spark, either_dir))
        .set_index("plate")
        .sort_index()
    )
    assert list(result.index) == list(features.index)
    np.testing.assert_allclose(result[list(FEATURES)], features)
    scaled_features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = scaled_features.groupby(result.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == result.cluster_id).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(result)), result.cluster_id].sum()
        <= (scaled_features**2).to_numpy().sum() / 2
    )
    clusters = result.groupby("cluster_id")[list(FEATURES)]
    assert reports() == [
        (cluster_id, len(rows), pytest.approx(dict(rows.mean())))
        for cluster_id, rows in clusters
    ]


@pytest.mark.parametrize("plate", ["P{}", "0000000", None])
def test_detects_only_the_injected_traffic_jam(spark, tmp_path, plate):
    sites, rng = range(1, 8), Random(1)

    def get_slowdown_factor(site, time):
        jam_start = at("2023-06-07 10:00:00", 0 if site == 5 else 300)
        is_jammed = site in (3, 4, 5) and jam_start <= time < at("2023-06-07 11:00:00")
        is_isolated_radar_fault = site == 1 and time.day == 8 and time.hour == 9
        return (3 if is_jammed or is_isolated_radar_fault else 1) * (
            2 if time.hour == 8 else 1
        )

    passages = [
        make_passage(None, None, None, None),
        make_passage("", "08:00:00", 99, float("nan")),
    ]
    for day in (1, 2, 5, 6, 7, 8, 9):
        for i in range(120):
            time = at(f"2023-06-0{day} 07:00:00", 150 * i)
            for site in sites:
                time += pd.Timedelta(
                    seconds=round(
                        70 * get_slowdown_factor(site, time) * rng.uniform(0.9, 1.1)
                    )
                )
                speed = rng.uniform(45, 55) / get_slowdown_factor(site, time)
                passages.append(
                    make_passage(plate and plate.format(i), time, site, speed)
                )
    distances = make_distance_rows(
        (a, b, 1500 * abs(a - b)) for a in sites for b in sites
    )
    data_dir = write_tables(
        tmp_path,
        passages=passages,
        site_distances=distances,
        **make_dimension_tables(sites),
    )

    (incident,) = incident_detection(spark, data_dir).collect()
    assert (incident.start_time, incident.end_time) == (
        at("2023-06-07 10:00:00"),
        at("2023-06-07 11:00:00"),
    )
    assert (incident.sites, incident.first_site) == ("3,4,5", 5)
    assert incident.slowdown > 2


def test_infers_masked_sightings(spark, medium_dir, tmp_path):
    for name in ("lanes", "sites", "site_distances"):
        shutil.copyfile(
            Path(medium_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet"
        )
    mask_expr = (
        "if(hash(placaveiculo, datahorapassagem) % 20 = 0, '0000000', placaveiculo)"
    )
    passages = run_sql(
        f"SELECT * REPLACE ({mask_expr} AS placaveiculo) FROM passages", medium_dir
    )
    pq.write_table(passages, tmp_path / "passages.parquet")

    legs = vehicle_legs(medium_dir)
    leg_keys = ["plate", "from_time", "to_time"]
    inbound = legs[[*leg_keys, "to_site"]].rename(
        columns={"to_time": "seen_at", "to_site": "site_id"}
    )
    outbound = legs[[*leg_keys, "from_site"]].rename(
        columns={"from_time": "seen_at", "from_site": "site_id"}
    )
    masked = inbound.merge(outbound).merge(vehicle_legs(str(tmp_path))[leg_keys])
    result = to_pandas(missed_site_inference(spark, str(tmp_path)))
    assert result.estimated_time.between(result.from_time, result.to_time).all()

    matched = masked.merge(result, on=leg_keys)
    correct = matched[matched.missed_site == matched.site_id]
    assert len(correct) >= 0.85 * len(matched)
    assert len(correct) >= 0.6 * len(masked)
    assert (correct.estimated_time - correct.seen_at).abs().median() <= pd.Timedelta(
        seconds=15
    )


def test_infers_consecutive_missed_sites_unless_leg_is_too_fast(spark, tmp_path):
    sites, rng = range(1, 7), Random(1)
    passages = []
    for i in range(200):
        leg_seconds = rng.uniform(60, 80)
        passages += [
            make_passage(f"P{i}", at("06:00:00", 200 * i + leg_seconds * site), site)
            for site in sites
        ]
    endpoints = {"ONE": (1, 3), "THREE": (1, 5), "FOUR": (1, 6)}
    passages += [
        make_passage(plate, at("20:00:00", 70 * site), site)
        for plate, pair in endpoints.items()
        for site in pair
    ]
    passages += [
        make_passage("CLONE", "21:00:00", 1),
        make_passage("CLONE", "21:00:03", 4),
    ]
    distances = make_distance_rows(
        (a, b, 1000 * abs(a - b)) for a in sites for b in sites
    )
    data_dir = write_tables(
        tmp_path,
        passages=passages,
        site_distances=distances,
        **make_dimension_tables(sites),
    )
    result = missed_site_inference(spark, data_dir)
    expected = {
        (plate, site - 1, site)
        for plate, (_, last_site) in endpoints.items()
        for site in range(2, last_site)
    }
    assert set(result.select("plate", "position", "missed_site").collect()) == expected


@pytest.mark.parametrize("query", [incident_detection, missed_site_inference])
def test_edge_cases_produce_no_nulls(spark, awkward_dir, query):
    assert to_pandas(query(spark, awkward_dir)).notna().all(axis=None)
