"""Evidence for enforcement: speeding between radars, repeat offenders and cloned plates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from roadpace.functions import clock
from roadpace.functions.speed import (
    MAX_AVERAGE,
    MAX_READING,
    SPEED_LIMIT,
    is_faster_than,
    null_if_faulty,
)
from roadpace.operators.ordered import build_ordered_groups
from roadpace.operators.scans import running_sum
from roadpace.plans.readings import (
    filter_identified_vehicles,
    read_readings,
    filter_with_plate,
)
from roadpace.plans.tracks import LEG_COLUMNS, is_leg, build_tracks
from roadpace.sources.tables import Tables, read_parquet_tables
from roadpace.vehicles.movements import with_speed

OFFENCE_WINDOW_DAYS = 30
MIN_REPEAT_OFFENCES = 3
MIN_JUMP_DAYS = 2


def is_speeding(limit_kmh: float = SPEED_LIMIT, max_kmh: float = MAX_AVERAGE) -> Column:
    """Return whether a leg's average speed exceeds the limit but is still plausible for a single vehicle."""
    return is_faster_than("metres", "travel_seconds", limit_kmh) & ~is_faster_than(
        "metres", "travel_seconds", max_kmh
    )


def find_speeding_legs(
    readings: DataFrame,
    tables: Tables,
    limit_kmh: float = SPEED_LIMIT,
    max_kmh: float = MAX_AVERAGE,
) -> DataFrame:
    """Return speeding legs, with the highest considered `spot_speed` at their endpoints and whether it was legal."""
    return (
        build_tracks(readings, spot=F.max(null_if_faulty("considered_speed")))
        .rows()
        .filter(is_leg())
        .transform(with_speed, tables)
        .filter(is_speeding(limit_kmh, max_kmh))
        .select(
            *LEG_COLUMNS,
            "metres",
            "speed_kmh",
            greatest("from_spot", "to_spot").alias("spot_speed")
        )
        .withColumn(
            "missed_by_radars", coalesce(col("spot_speed") <= limit_kmh, lit(False))
        )
    )


def find_repeat_offenders(
    readings: DataFrame,
    limit_kmh: float = SPEED_LIMIT,
    offences: int = MIN_REPEAT_OFFENCES,
) -> DataFrame:
    """Return plates with at least `offences` sightings above the limit in any rolling 30-day window.

    Each offence emits a +1 event and a -1 expiry event 30 days later. Unlike a range frame, a running sum buffers no
    rows in memory. On timestamp ties the expiry sorts first, so an offence exactly 30 days old no longer counts.
    """

    def make_event(offset_days: int, delta: int) -> Column:
        event_time = col("seen_at") + clock.interval(offset_days * clock.DAY)
        return struct(event_time.alias("at"), lit(delta).alias("change"))

    speeding_readings = readings.filter(
        (col("considered_speed") > limit_kmh) & (col("considered_speed") <= MAX_READING)
    )
    events = speeding_readings.select(
        "*", inline(array(make_event(0, 1), make_event(OFFENCE_WINDOW_DAYS, -1)))
    )
    return (
        build_ordered_groups(events, ["plate"], ["at", "change", "site_id"])
        .distinct(F.max("considered_speed").alias("speed"))
        .scan(standing=running_sum("change"))
        .aggregate(
            [],
            count_if(col("change") == 1).alias("offences"),
            F.max("standing").alias("worst_30_days"),
            F.min(when(col("standing") >= offences, col("at"))).alias("first_reached"),
            F.max("speed").alias("top_speed"),
        )
        .dropna(subset="first_reached")
    )


def find_impossible_travel_plates(
    readings: DataFrame,
    tables: Tables,
    max_kmh: float = MAX_AVERAGE,
    min_days: int = MIN_JUMP_DAYS,
) -> DataFrame:
    """Return plates with a *jump* (a step faster than `max_kmh`) on at least `min_days` distinct days."""
    return (
        with_speed(build_tracks(readings).rows(), tables)
        .filter(is_faster_than("metres", "travel_seconds", max_kmh))
        .groupBy("plate")
        .agg(
            count("*").alias("jumps"),
            count_distinct(to_date("to_time")).alias("jump_days"),
            F.min("to_time").alias("first_jump"),
            F.max("to_time").alias("last_jump"),
            F.max("metres").alias("max_metres"),
        )
        .filter(col("jump_days") >= min_days)
    )


def section_speeding(
    spark: SparkSession,
    data_dir: str,
    limit_kmh: float = SPEED_LIMIT,
    max_kmh: float = MAX_AVERAGE,
) -> DataFrame:
    """Find legs with an average speed above the limit, flagging vehicles that slowed down only at the radars."""
    readings = filter_identified_vehicles(read_readings(spark, data_dir))
    return find_speeding_legs(
        readings, read_parquet_tables(spark, data_dir), limit_kmh, max_kmh
    )


def repeat_speeders(
    spark: SparkSession,
    data_dir: str,
    limit_kmh: float = SPEED_LIMIT,
    offences: int = MIN_REPEAT_OFFENCES,
) -> DataFrame:
    """Find vehicles recorded above the limit repeatedly (by default, at least three times) within 30 days."""
    return find_repeat_offenders(
        filter_identified_vehicles(read_readings(spark, data_dir)), limit_kmh, offences
    )


def cloned_plate_suspects(
    spark: SparkSession,
    data_dir: str,
    max_kmh: float = MAX_AVERAGE,
    min_days: int = MIN_JUMP_DAYS,
) -> DataFrame:
    """Find likely cloned or placeholder plates, which repeatedly appear at sites too far apart for one vehicle."""
    readings = filter_with_plate(read_readings(spark, data_dir))
    return find_impossible_travel_plates(
        readings, read_parquet_tables(spark, data_dir), max_kmh, min_days
    )
