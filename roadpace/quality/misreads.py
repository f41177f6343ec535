"""Camera errors that exact deduplication misses: double triggers, and plates with one wrong character."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    overlay,
    posexplode,
    sequence,
    struct,
    to_date,
)

from roadpace.functions import clock, speed
from roadpace.functions.plates import PLATE_LENGTH
from roadpace.operators.ordered import build_ordered_groups
from roadpace.operators.scans import lag
from roadpace.plans.readings import (
    filter_identified_vehicles,
    read_readings,
    filter_with_plate,
)
from roadpace.sources.scratch import materialize

BURST_GAP_SECONDS = 2.0
MISREAD_WINDOW_SECONDS = 600


def collapse_bursts(
    readings: DataFrame, gap_seconds: float = BURST_GAP_SECONDS
) -> DataFrame:
    """Return one row per *burst*: consecutive readings of a plate at one site with no gap above `gap_seconds`."""
    return (
        build_ordered_groups(readings, ["plate", "site_id"], ["seen_at", "lane_id"])
        .distinct(
            count("*").alias("copies"),
            F.max(speed.null_if_faulty("speed")).alias("speed"),
        )
        .scan(before=lag("seen_at"))
        .number_runs("burst", clock.seconds_between("before", "seen_at") <= gap_seconds)
        .aggregate(
            ["burst"],
            F.min("seen_at").alias("first_time"),
            F.max("seen_at").alias("last_time"),
            F.sum("copies").alias("row_count"),
            count_distinct("lane_id").alias("lane_count"),
            F.max("speed").alias("max_speed"),
        )
        .drop("burst")
    )


def match_misreads(
    readings: DataFrame, reach_seconds: int = MISREAD_WINDOW_SECONDS
) -> DataFrame:
    """Fuzzy-match each plate seen once in a day to plates seen around the same time that differ by one character.

    A candidate has two or more sightings that day, one within `reach_seconds`. The best match is the nearest in time.
    The join key is the plate with one position removed, so the alphabet size bounds the candidates per suspect.
    """
    sightings = readings.filter(length("plate") == PLATE_LENGTH).withColumn(
        "day", to_date("seen_at")
    )
    plate_days = materialize(
        sightings.groupBy("day", "plate").agg(
            (
                (F.min("seen_at") == F.max("seen_at"))
                & (F.min("site_id") == F.max("site_id"))
            ).alias("once"),
            F.min("seen_at").alias("seen_at"),
            F.min("site_id").alias("site_id"),
        )
    )
    variants = plate_days.select(
        "*", posexplode(_single_deletion_variants("plate")).alias("position", "rest")
    )
    suspects = variants.filter("once").select(
        "day", "position", "rest", "plate", "seen_at", "site_id"
    )
    candidates = variants.filter(~col("once")).select(
        "day", "position", "rest", col("plate").alias("candidate")
    )

    bucket = clock.time_bucket("seen_at", reach_seconds)
    candidate_pairs = suspects.join(candidates, ["day", "position", "rest"])
    bucketed_pairs = candidate_pairs.withColumn(
        "bucket", explode(sequence(bucket - 1, bucket + 1))
    )
    candidate_times = sightings.select("day", "plate", bucket, "seen_at").toDF(
        "day", "candidate", "bucket", "candidate_time"
    )
    return (
        candidate_times.distinct()
        .join(materialize(bucketed_pairs), ["day", "candidate", "bucket"])
        .withColumn("apart", F.abs(clock.seconds_between("seen_at", "candidate_time")))
        .filter(col("apart") <= reach_seconds)
        .groupBy("plate", "seen_at", "site_id")
        .agg(
            F.min(struct("apart", "candidate")).candidate.alias("best_plate"),
            F.min("apart").alias("seconds_apart"),
            count_distinct("candidate").alias("candidates"),
        )
    )


def _single_deletion_variants(plate_col: str) -> Column:
    return array(
        *(
            overlay(plate_col, lit(""), position, 1)
            for position in range(1, PLATE_LENGTH + 1)
        )
    )


def double_trigger_collapse(
    spark: SparkSession, data_dir: str, gap_seconds: float = BURST_GAP_SECONDS
) -> DataFrame:
    """Deduplicate the readings of a vehicle that one site recorded several times within seconds."""
    return collapse_bursts(
        filter_with_plate(read_readings(spark, data_dir)), gap_seconds
    )


def plate_misread_candidates(
    spark: SparkSession, data_dir: str, reach_seconds: int = MISREAD_WINDOW_SECONDS
) -> DataFrame:
    """Propose corrections for plates seen once in a day that are one character off a plate seen around that time."""
    return match_misreads(
        filter_identified_vehicles(read_readings(spark, data_dir)), reach_seconds
    )
