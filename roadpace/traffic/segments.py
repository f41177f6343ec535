"""Traffic metrics for *segments*: the directed roads from one radar site to another."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, hour, lit, row_number

from roadpace.functions import clock
from roadpace.operators.percentiles import (
    percentile,
    rank_values,
    value_count,
    value_mean,
)
from roadpace.plans.distances import with_road
from roadpace.plans.readings import filter_identified_vehicles, read_readings
from roadpace.plans.tracks import build_legs
from roadpace.sources.scratch import materialize
from roadpace.sources.tables import Tables, read_parquet_tables

TOP_SEGMENTS = 20

_SEGMENT_KEYS = ["from_site", "to_site"]


def build_travel_time_profile(legs: DataFrame) -> DataFrame:
    """Compute travel time statistics per segment, day type and departure hour."""
    durations = legs.select(
        *_SEGMENT_KEYS,
        clock.is_weekend("from_time").alias("weekend"),
        hour("from_time").alias("start_hour"),
        "travel_seconds",
    )
    return (
        rank_values(
            materialize(durations),
            [*_SEGMENT_KEYS, "weekend", "start_hour"],
            "travel_seconds",
        )
        .aggregate(
            [],
            value_count().alias("legs"),
            value_mean("travel_seconds").alias("mean_seconds"),
            percentile("travel_seconds", 0.5).alias("median_seconds"),
            percentile("travel_seconds", 0.95).alias("p95_seconds"),
        )
        .withColumn("reliability_ratio", col("p95_seconds") / col("median_seconds"))
    )


def find_worst_delays(
    legs: DataFrame, tables: Tables, top: int = TOP_SEGMENTS
) -> DataFrame:
    """Return each month's `top` segments by total delay beyond the distance matrix's expected duration."""
    delay = greatest(col("travel_seconds") - col("expected_seconds"), lit(0))
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("delay_micros"), *_SEGMENT_KEYS
    )
    return (
        with_road(legs, tables["sites"], tables["site_distances"])
        .filter(col("expected_seconds") > 0)
        .groupBy(
            clock.start_of_month("from_time").alias("month_start"),
            *_SEGMENT_KEYS,
            "expected_seconds",
        )
        # Integer microseconds sum exactly, so equal delays tie regardless of summation order.
        .agg(
            count("*").alias("legs"),
            F.sum(clock.to_micros(delay).cast("decimal(18,0)")).alias("delay_micros"),
        )
        .withColumn("delay_rank", row_number().over(rank_window))
        .filter(col("delay_rank") <= top)
        .withColumn("delay_seconds", col("delay_micros").cast("double") / 1e6)
        .select(
            "month_start",
            "delay_rank",
            *_SEGMENT_KEYS,
            "legs",
            "expected_seconds",
            "delay_seconds",
        )
    )


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report travel-time reliability: typical and 95th percentile travel times per radar pair and hour of day."""
    return build_travel_time_profile(
        build_legs(filter_identified_vehicles(read_readings(spark, data_dir)))
    )


def segment_delay_ranking(
    spark: SparkSession, data_dir: str, top: int = TOP_SEGMENTS
) -> DataFrame:
    """Rank each month's worst bottlenecks: the radar pairs with the most delay relative to the expected duration."""
    return find_worst_delays(
        build_legs(filter_identified_vehicles(read_readings(spark, data_dir))),
        read_parquet_tables(spark, data_dir),
        top,
    )
