"""Tests for the physical plan properties that determine performance on a cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from roadpace.catalog import QUERIES
from roadpace.operators.ordered import build_ordered_groups
from roadpace.operators.scans import lag
from roadpace.sources.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def settings(spark):
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "name",
    ["average_speed_daily", "speed_method_comparison", "vehicle_legs", "vehicle_trips"],
)
def test_non_skewed_plates_are_shuffled_once_without_python_udfs(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert len(re.findall(r"hashpartitioning\([^)]*(?:plate|placa_veiculo)", plan)) == 1
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|SortMergeJoin", plan
    )


def test_daily_extract_pushes_down_date_filter_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["extract_passages"](spark, small_dir, day=date(2023, 6, 1)))
    assert "GreaterThanOrEqual(datahorapassagem,2023-06-01T00:00)" in plan
    assert "LessThan(datahorapassagem,2023-06-02T00:00)" in plan
    assert "datahorarecebimento" not in plan


def test_hot_key_filter_is_pushed_down_to_scan(spark, small_dir, plan_of, settings):
    settings("spark.roadpace.minSliceRows", "100")
    assert re.search(
        r"PushedFilters:.*\(placaveiculo,.*0000000",
        plan_of(QUERIES["vehicle_legs"](spark, small_dir)),
    )


def test_tables_above_threshold_are_not_broadcast(spark, small_dir, plan_of, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "1")
    assert "Broadcast" not in plan_of(QUERIES["average_speed_daily"](spark, small_dir))


@pytest.mark.parametrize("name", ["frequent_routes", "segment_delay_ranking"])
def test_rankings_apply_partial_limit_before_shuffle(spark, small_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, small_dir))
    )


def test_slices_stay_distributed_after_filtering_groups(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    df = spark.range(900_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    groups = (
        build_ordered_groups(df, ["key"], ["id"])
        .matching(spark.range(1).toDF("key"))
        .distinct()
    )
    partition_counts = (
        groups.scan(before=lag("id"))
        .rows()
        .groupBy(spark_partition_id())
        .agg(count("before"))
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 449_999
    assert max(sizes) < sum(sizes) / 2


def test_join_with_materialized_table_uses_aqe_skew_join(spark, plan_of, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "id"
    )
    joined_df = df.join(materialize(df.groupBy("key").count()), "key").agg(
        F.sum(col("id") * col("count"))
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
