"""Scalability tests for scan counts, shuffle volume, and the number of rows per task or on the driver."""

from datetime import date

import pytest
from pyspark.sql.functions import col, floor

from roadpace.catalog import QUERIES
from roadpace.functions import clock
from roadpace.plans.readings import read_readings
from roadpace.plans.tracks import build_legs
from roadpace.sources.partitioned import daily_table
from roadpace.streaming.state import touched_cells
from tests.city import SITES, at, make_dimension_tables, make_passage, write_tables
from tests.compare import assert_matches_definition
from tests.usage import usage_of

# Synthetic data: 500 vehicles pass all four sites on each of four days.
TRIP_PASSAGES = [
    make_passage(
        f"P{number}", at(f"2023-05-0{day} 01:00:00", 150 * number + 40 * site), site
    )
    for day in range(1, 5)
    for number in range(500)
    for site in SITES
]


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("busy"), passages=TRIP_PASSAGES)


def test_large_expanded_cell_set_is_not_broadcast(spark, capsys):
    event_time = clock.timestamp_literal(at("00:00:00")) + clock.interval(
        300 * floor(col("id") / 200)
    )
    df = spark.range(150_000).select(
        (col("id") % 200).alias("site"), event_time.alias("time")
    )
    with touched_cells(df, "site", "time", 300) as affected_cells:
        count_df = affected_cells.widened(2, 2).select(df, "time").groupBy().count()
        assert count_df.collect() == [(150_000,)]
        count_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.fixture
def small_tasks(spark):
    spark.conf.set("spark.roadpace.taskRows", "500")
    yield
    spark.conf.unset("spark.roadpace.taskRows")


@pytest.mark.parametrize(
    "name",
    [
        "frequent_routes",
        "double_trigger_collapse",
        "batch_boundary_loss",
        "vehicle_trips",
        "cloned_plate_suspects",
        "vehicle_legs",
        "origin_destination_matrix",
        "section_speeding",
        "flow_matrix_balancing",
        "site_flow_rank",
        "traffic_zones",
    ],
)
def test_task_count_scales_with_input_size(spark, busy_dir, small_tasks, name):
    with usage_of(spark) as usage:
        QUERIES[name](spark, busy_dir).collect()
    assert 0 < usage.largest_task <= len(TRIP_PASSAGES) / 2


def test_routes_are_exploded_only_after_shuffle(spark, tmp_path):
    sites = range(1, 10)
    passages = [
        make_passage(f"P{n}", at("01:00:00", 200 * n + 60 * site), site)
        for n in range(200)
        for site in sites
    ]
    with usage_of(spark) as usage:
        QUERIES["missed_site_inference"](
            spark,
            write_tables(tmp_path, passages=passages, **make_dimension_tables(sites)),
        ).collect()
    assert 0 < usage.shuffled_rows < 5 * len(passages)


@pytest.mark.parametrize(
    ("name", "times"),
    [
        ("stream_clean_passages", 1),
        ("stream_average_speed", 2),
    ],
)
def test_streaming_job_shuffle_volume_is_bounded(spark, busy_dir, name, times):
    with usage_of(spark) as usage:
        QUERIES[name](spark, busy_dir).collect()
    assert 0 < usage.shuffled_rows < (times + 0.1) * len(TRIP_PASSAGES)


def test_micro_batch_count_and_late_row_routing_share_one_scan(spark, busy_dir):
    with usage_of(spark) as usage:
        QUERIES["stream_clean_passages"](spark, busy_dir)
    # Deduplication accounts for the other two scans: one to sample and one to shuffle.
    assert 0 < usage.rows_read < 3.1 * len(TRIP_PASSAGES)


def test_uncorrected_streaming_speeds_are_scanned_once_without_join(spark, busy_dir):
    speeds_df = QUERIES["stream_average_speed"](spark, busy_dir)
    with usage_of(spark) as usage:
        row_count = speeds_df.toArrow().num_rows
    # Besides the speeds, the table has a row for each of the 2,000 (plate, day) pairs.
    assert (usage.rows_read, usage.shuffled_rows) == (row_count + 2_000, 0)


def test_legs_in_affected_cells_of_large_batch_are_distributed_across_tasks(
    spark, busy_dir, small_tasks
):
    readings_df = read_readings(spark, busy_dir)
    with touched_cells(
        readings_df, "plate", "seen_at", 1800
    ) as affected_cells, usage_of(spark) as usage:
        assert (
            build_legs(
                affected_cells.widened(1, 1).select(readings_df, "seen_at")
            ).count()
            == 6_000
        )
    assert 0 < usage.largest_task <= len(TRIP_PASSAGES) / 2


def test_large_micro_batch_join_uses_more_shuffle_partitions(
    spark, busy_dir, small_tasks, monkeypatch, request
):
    monkeypatch.setattr("roadpace.operators.sizing.MAX_BROADCAST_KEYS", 3)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    request.addfinalizer(
        lambda: spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    )
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    )
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with usage_of(spark) as usage:
        alerts_df = QUERIES["stream_section_speeding"](spark, busy_dir)
    assert 0 < usage.largest_task <= len(TRIP_PASSAGES) / 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert_matches_definition(alerts_df, "stream_section_speeding", busy_dir)
