"""Streaming state storage, with reads and writes proportional to what each micro-batch changes."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, explode, floor, lit, sequence

from roadpace.functions import clock
from roadpace.operators.ordered import build_groups_by_period, build_ordered_groups
from roadpace.operators.sizing import with_join_hint
from roadpace.sources import schemas
from roadpace.sources.folders import Folder, ManagedFolder
from roadpace.sources.partitioned import (
    PartitionedTable,
    cluster_by_partition,
    daily_table,
)
from roadpace.sources.scratch import materialized

_SIGN_COLUMN = "_sign"


@dataclass(frozen=True)
class Cells:
    """A set of (key, time bucket) cells, where the key is a plate or a site.

    `table` is a materialized DataFrame of at most `size` rows, with the key column and `slot`, the index of a time
    bucket of length `seconds`. The buckets fall on `days`, from `start` (inclusive) to `end` (exclusive).
    """

    table: DataFrame
    size: int
    seconds: int
    days: frozenset[date]
    start: datetime
    end: datetime

    def select(self, rows: DataFrame, time: str) -> DataFrame:
        """Filter `rows` to these cells.

        The time range filter is pushed down to the scan, and the cells are broadcast when small enough.
        """
        in_range_df = rows.filter(
            (col(time) >= clock.timestamp_literal(self.start))
            & (col(time) < clock.timestamp_literal(self.end))
        )
        bucketed_df = in_range_df.withColumn(
            "slot", clock.time_bucket(time, self.seconds)
        )
        return bucketed_df.join(
            with_join_hint(self.table, self.size), self.table.columns, "left_semi"
        ).select(*rows.columns)

    def read(self, table: PartitionedTable, time: str) -> DataFrame:
        """Read the rows of a day-partitioned table that fall within these cells."""
        return self.select(table.read(self.days), time)

    def widened(self, slots_before: int, slots_after: int) -> "Cells":
        """Return these cells padded with the given number of slots on each side. Padding must span less than a day."""
        slots = explode(sequence(col("slot") - slots_before, col("slot") + slots_after))
        day_offsets = range(-bool(slots_before), bool(slots_after) + 1)
        days = frozenset(
            _add_seconds_clamped(day, offset * clock.DAY)
            for day in self.days
            for offset in day_offsets
        )
        start = _add_seconds_clamped(self.start, -slots_before * self.seconds)
        end = _add_seconds_clamped(self.end, slots_after * self.seconds)
        size = self.size * (slots_before + 1 + slots_after)
        return Cells(
            self.table.withColumn("slot", slots), size, self.seconds, days, start, end
        )


@contextmanager
def touched_cells(
    rows: DataFrame, key: str, time: str, seconds: int
) -> Iterator[Cells]:
    """Yield the cells that contain `rows`.

    `seconds` must divide a day evenly. Collects one row per day to the driver.
    """
    cells_df = rows.select(key, clock.time_bucket(time, seconds).alias("slot"))
    with materialized(
        build_ordered_groups(cells_df, [key], ["slot"]).distinct().rows()
    ) as distinct_cells_df:
        daily_bounds_df = distinct_cells_df.groupBy(
            floor(col("slot") * seconds / clock.DAY)
        ).agg(F.min("slot"), F.max("slot"))
        slot_starts = [
            datetime.min + timedelta(seconds=slot * seconds)
            for _, *slots in daily_bounds_df.collect()
            for slot in slots
        ]
        first_start = min(slot_starts, default=datetime.min)
        last_start = max(slot_starts, default=datetime.min)
        days = frozenset(start.date() for start in slot_starts)
        yield Cells(
            distinct_cells_df,
            distinct_cells_df.count(),
            seconds,
            days,
            first_start,
            _add_seconds_clamped(last_start, seconds),
        )


def _add_seconds_clamped[Moment: date](value: Moment, seconds: int) -> Moment:
    """Add `seconds` to a date or datetime, clamping the result to the type's range.

    A faulty clock can report values at either limit, which would otherwise overflow.
    """
    value_type = type(value)
    return value + max(
        value_type.min - value, min(value_type.max - value, timedelta(seconds=seconds))
    )


def unseen(
    rows: DataFrame, table: PartitionedTable, cells: Cells, time: str
) -> DataFrame:
    """Return the rows in `cells` that are not yet in a day-partitioned table.

    The comparison is null-safe, and the result is deduplicated and clustered by day.
    """
    stored_df = cells.read(table, time)
    combined_df = rows.select(*stored_df.columns, lit(True).alias("is_new")).union(
        stored_df.withColumn("is_new", lit(False))
    )
    groups = build_groups_by_period(
        combined_df,
        "day",
        time,
        [name for name in stored_df.columns if name not in ("day", time)],
        rows,
    )
    return (
        groups.distinct(bool_and("is_new").alias("is_new"))
        .rows()
        .filter("is_new")
        .select(*stored_df.columns)
    )


def append_and_compact(table: PartitionedTable, rows: DataFrame) -> None:
    """Append rows already clustered by day to a day-partitioned table, and compact small files as needed."""
    table.append(rows)
    table.compact()


class ChangeLog:
    """A day-partitioned, merge-on-read table of distinct rows that stores changes as insertions and retractions.

    A retraction cancels the matching insertion on read, and compaction removes the pair permanently. Both operations
    group by all columns, so no plate or site becomes a hot key. Before rows are compared, `clear_transient` clears
    any values that are valid only until their day partition first changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: schemas.Schema,
        clear_transient: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.table = daily_table(spark, path, {**schema, _SIGN_COLUMN: "bigint"})
        self._columns = [*schema, "day"]
        self._blank = clear_transient

    def read(
        self,
        days: Collection[date] | None = None,
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the current rows for `days` (all days by default), filtered by `row_filter`.

        Partitions stored as a single piece need no shuffle.
        """
        pieces_by_day = self.table.pieces(days)
        single_piece_df = self.table.read_pieces(
            {day: pieces for day, pieces in pieces_by_day.items() if len(pieces) == 1}
        )
        multi_piece_df = self.table.read_pieces(
            {day: pieces for day, pieces in pieces_by_day.items() if len(pieces) > 1}
        )
        return (
            row_filter(single_piece_df)
            .unionByName(self._net(row_filter(multi_piece_df)))
            .drop(_SIGN_COLUMN)
        )

    def begin(self, rows: DataFrame) -> None:
        """Write the initial rows for days with no data yet. `rows` must be distinct and clustered by day."""
        self.table.append(rows.withColumn(_SIGN_COLUMN, lit(1).cast("bigint")))

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace the current rows `old_df` with `new_df`. Rows present in both are not written."""
        signed_dfs = (
            rows.select(*self._columns, lit(sign).alias(_SIGN_COLUMN))
            for rows, sign in ((old_df, -1), (new_df, 1))
        )
        self.table.append(
            cluster_by_partition(self._net(DataFrame.union(*signed_dfs))), batch_id
        )
        self.table.compact(self._net)

    def refresh(self, cells: Cells, time: str, rows: DataFrame) -> None:
        """Overwrite the contents of `cells` with the subset of `rows` that falls within them."""
        self.exchange(
            self.read(cells.days, lambda stored_df: cells.select(stored_df, time)),
            cells.select(rows, time),
        )

    def _net(self, signed_df: DataFrame) -> DataFrame:
        return (
            self._blank(signed_df)
            .groupBy(*self._columns)
            .agg(F.sum(_SIGN_COLUMN).alias(_SIGN_COLUMN))
            .filter(col(_SIGN_COLUMN) != 0)
        )


class BatchLog:
    """An append-only Parquet directory with idempotent writes: each micro-batch is stored once, even if replayed."""

    def __init__(self, spark: SparkSession, path: str, schema: schemas.Schema) -> None:
        self._root = Folder(spark, path)
        self._schema = schema

    def add(self, rows: DataFrame, batch_id: int) -> bool:
        """Atomically append the batch unless it already exists. Return whether it was written."""
        batch_dir = self._root / f"batch_id={batch_id}"
        if batch_dir.exists():
            return False
        staging_dir = ManagedFolder(self._root / "_pending", "write")
        rows.select(*self._schema).write.parquet(staging_dir.path, mode="append")
        staging_dir.move_to(batch_dir)
        return True

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        paths = [self._root.path] if self._root.exists() else []
        return (
            self._root.spark.read.schema(schemas.to_ddl(self._schema))
            .parquet(*paths)
            .select(*self._schema)
        )
