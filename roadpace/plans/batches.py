"""Define the batch windows of a load and find those that have not been loaded yet."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hour,
    least,
    lit,
    sequence,
    to_date,
)

from roadpace.functions import clock
from roadpace.sources.tables import read_table

FIRST_DAY = date(2023, 2, 1)
LAST_DAY = date(2023, 6, 2)
LAST_BACKFILL_DAY = date(2023, 2, 28)

_ONE_DAY = timedelta(days=1)
_MAX_PUSHED_RANGES = 64


@dataclass(frozen=True)
class Batching:
    """Configuration for splitting days into batches. Counts and lag/lead lookups never cross a batch boundary.

    With `closed_day`, a day ends at exactly 23:59:59, inclusive, and later timestamps in that second are excluded.
    """

    hours: int = 24
    closed_day: bool = False

    def __post_init__(self) -> None:
        if self.hours < 1 or 24 % self.hours:
            raise ValueError(f"batches of {self.hours} hours do not divide a day")

    def start_of(self, time_column: str) -> Column:
        """Return the start of the batch containing the timestamp."""
        if self.hours == 24:
            return clock.start_of_day(time_column)
        return clock.start_of_day(time_column) + clock.interval(
            (hour(time_column) - hour(time_column) % self.hours) * clock.HOUR
        )

    def covers(self, time_column: str) -> Column:
        """Check whether the timestamp falls within any batch."""
        is_not_null = col(time_column).isNotNull()
        return (
            is_not_null & ~clock.in_last_second(time_column)
            if self.closed_day
            else is_not_null
        )

    def windows(self, days: DataFrame) -> DataFrame:
        """Return one row per batch of each `load_day`. `window_end` is exclusive, except at the end of a closed day."""
        start_offset = col("_start")
        end_offset = least(
            start_offset + self.hours * clock.HOUR,
            lit(clock.DAY - 1 if self.closed_day else clock.DAY),
        )
        start_offsets = sequence(
            lit(0), lit(clock.DAY - 1), lit(self.hours * clock.HOUR)
        )
        return days.withColumn("_start", explode(start_offsets)).select(
            "load_day",
            (clock.start_of_day("load_day") + clock.interval(start_offset)).alias(
                "window_start"
            ),
            (clock.start_of_day("load_day") + clock.interval(end_offset)).alias(
                "window_end"
            ),
        )


CLOSED_DAYS = Batching(closed_day=True)
WHOLE_DAYS = Batching()
HALF_DAYS = Batching(hours=12)


def is_on_days(time_column: str, days: Collection[date]) -> Column:
    """Build a filter for the given days, using literal ranges on the raw column to allow predicate pushdown."""
    days = set(days)
    starts = sorted(day for day in days if day - _ONE_DAY not in days)
    ends = sorted(day + _ONE_DAY for day in days if day + _ONE_DAY not in days)

    def is_in_range(start: date, end: date) -> Column:
        return (col(time_column) >= clock.timestamp_literal(start)) & (
            col(time_column) < clock.timestamp_literal(end)
        )

    if len(starts) > _MAX_PUSHED_RANGES:
        return is_in_range(starts[0], ends[-1]) & to_date(time_column).isin(*days)
    return reduce(or_, map(is_in_range, starts, ends), lit(False))


def days_between(first_day: date, last_day: date) -> list[date]:
    """Return the dates from `first_day` to `last_day`, inclusive."""
    return [
        first_day + offset * _ONE_DAY
        for offset in range((last_day - first_day).days + 1)
    ]


def find_loaded_days(df: DataFrame, candidate_days: Collection[date]) -> DataFrame:
    """Return each candidate day found in `data_hora` as `load_day`. A single row marks its entire day as loaded."""
    return (
        df.filter(is_on_days("data_hora", candidate_days))
        .select(to_date("data_hora").alias("load_day"))
        .distinct()
    )


def find_missing_days(
    tables: Sequence[DataFrame], first_day: date, last_day: date
) -> DataFrame:
    """Return each `load_day` in the inclusive range that is missing from all of the tables."""
    days = days_between(first_day, last_day)
    timestamps = reduce(
        DataFrame.unionByName, (table.select("data_hora") for table in tables)
    )
    return (
        timestamps.sparkSession.range(len(days), numPartitions=1)
        .select(date_add(lit(first_day), col("id").cast("int")).alias("load_day"))
        .join(find_loaded_days(timestamps, days), "load_day", "left_anti")
    )


def missing_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Plan a daily load: return a window for each day in the range missing from both the history and the target."""
    loaded_tables = [
        read_table(spark, data_dir, name) for name in ("load_history", "loaded_speeds")
    ]
    return CLOSED_DAYS.windows(find_missing_days(loaded_tables, first_day, last_day))


def missing_half_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_BACKFILL_DAY,
) -> DataFrame:
    """Plan a backfill: return both 12-hour windows for each day in the range missing from the target."""
    target = read_table(spark, data_dir, "loaded_speeds")
    return HALF_DAYS.windows(find_missing_days([target], first_day, last_day)).drop(
        "load_day"
    )
