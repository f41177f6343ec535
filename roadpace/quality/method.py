"""Measure the impact of the load's batch boundaries and of how it pairs distances with travel times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, hour, to_date, when

from roadpace.functions import clock
from roadpace.plans.batches import WHOLE_DAYS
from roadpace.plans.readings import read_readings, filter_with_plate
from roadpace.plans.speeds import (
    average_speed,
    measure_aligned,
    measure_original,
    sequence_raw_passages,
    yields_speed,
)
from roadpace.plans.tracks import build_legs
from roadpace.sources.tables import Tables, read_parquet_tables


def count_boundary_crossing_legs(legs: DataFrame) -> DataFrame:
    """Count the legs that start on each `passage_day`, and those that cross midnight, noon or 23:59:59."""
    is_same_day = to_date("to_time") == to_date("from_time")
    return legs.groupBy(to_date("from_time").alias("passage_day")).agg(
        count("*").alias("legs"),
        count_if(~is_same_day).alias("cut_at_midnight"),
        count_if((hour("from_time") < 12) & (hour("to_time") >= 12)).alias(
            "cut_at_noon"
        ),
        count_if(is_same_day & clock.in_last_second("to_time")).alias("in_last_second"),
    )


def compare_methods(tables: Tables) -> DataFrame:
    """Count the passages that yield a speed by one or both methods, and measure the speed differences, per region.

    Both methods share one sequence, which avoids a second sort and a join. Passages in a day's last second, which
    only the aligned method uses, sort last in their group, so masking them does not affect earlier rows.
    """
    sequence = sequence_raw_passages(tables["passages"], tables, WHOLE_DAYS)
    original_speed = col("original")
    aligned_speed = col("aligned")
    return (
        measure_aligned(sequence, tables["site_distances"])
        .select(
            *sequence.columns, when(yields_speed(), average_speed()).alias("aligned")
        )
        .withColumn(
            "after", when(~clock.in_last_second("after.data_hora"), col("after"))
        )
        .transform(measure_original, tables["site_distances"])
        .withColumn(
            "original",
            when(yields_speed() & ~clock.in_last_second("data_hora"), average_speed()),
        )
        .filter(original_speed.isNotNull() | aligned_speed.isNotNull())
        .groupBy("regiao")
        .agg(
            count_if(aligned_speed.isNull()).alias("only_original"),
            count_if(original_speed.isNull()).alias("only_aligned"),
            count(original_speed - aligned_speed).alias("matched_rows"),
            count_if(original_speed != aligned_speed).alias("differing_rows"),
            avg(F.abs(original_speed - aligned_speed)).alias("mean_abs_diff"),
            F.max(F.abs(original_speed - aligned_speed)).alias("max_abs_diff"),
        )
    )


def batch_boundary_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the radar-to-radar legs lost at the daily and 12-hour batch boundaries."""
    return count_boundary_crossing_legs(
        build_legs(filter_with_plate(read_readings(spark, data_dir)))
    )


def speed_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare original and aligned speeds per region, to assess the impact of switching methods."""
    return compare_methods(read_parquet_tables(spark, data_dir))
