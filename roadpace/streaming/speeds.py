"""Streaming versions of the nightly load's two layers: clean passages and average speeds."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from roadpace.functions import clock
from roadpace.operators.sizing import with_join_hint
from roadpace.plans.batches import CLOSED_DAYS
from roadpace.plans.extract import clean_extract, extract
from roadpace.plans.speeds import (
    measure_original,
    derive_published_columns,
    sequence_clean_passages,
    select_speed_rows,
    yields_speed,
)
from roadpace.sources import schemas
from roadpace.sources.partitioned import PartitionedTable, distinct_values, with_day
from roadpace.sources.scratch import materialized
from roadpace.streaming.jobs import LateArrivalRoutingJob
from roadpace.streaming.state import (
    Cells,
    ChangeLog,
    append_and_compact,
    touched_cells,
    unseen,
)

_PLATE_COLUMN = "placa_veiculo"
_PLATE_DAY_KEYS = [_PLATE_COLUMN, "day"]


class CleanPassagesJob(LateArrivalRoutingJob):
    """Cleans and deduplicates passages and appends them to the `clean` table."""

    @cached_property
    def clean(self) -> PartitionedTable:
        """The deduplicated clean passages."""
        return self.daily_table("clean", schemas.CLEAN)

    def update(self, passages: DataFrame, batch_id: int) -> None:
        incoming = with_day(clean_extract(extract(passages, self.tables)))
        stored_days = set(self.clean.partitions())
        # Cells are only used to look up stored rows, so skip days that have no partition yet.
        with touched_cells(
            incoming.filter(_is_day_in(stored_days)),
            _PLATE_COLUMN,
            "data_hora",
            clock.MINUTE,
        ) as batch_cells:
            append_and_compact(
                self.clean, unseen(incoming, self.clean, batch_cells, "data_hora")
            )
            self.derive(batch_cells, set(self.clean.partitions()) - stored_days)

    def derive(self, batch_cells: Cells, added_days: set[date]) -> None:
        """Update downstream tables for the batch's minute buckets and newly added days. No-op unless overridden."""

    def result(self) -> DataFrame:
        return self.clean.read().drop("day")


class AverageSpeedJob(CleanPassagesJob):
    """Maintains the speed table. A new passage affects both adjacent passages and its plate's daily count, `contador`.

    The count is stored in a separate row per plate and day. Storing it in the speed rows would make every batch
    rewrite the placeholder plate's whole day. A day without stored speeds needs no corrections and is computed in one
    pass. Its speed rows also carry a denormalized count, which saves readers a join until the day is updated.
    """

    @cached_property
    def speeds(self) -> ChangeLog:
        """The speed rows, plus a count row (plate and `contador` only) for each plate seen more than once in a day."""
        return ChangeLog(
            self.spark,
            f"{self.folder}/speeds",
            schemas.SPEEDS,
            _nullify_redundant_counts,
        )

    def derive(self, batch_cells: Cells, added_days: set[date]) -> None:
        existing_days = batch_cells.days.intersection(self.speeds.table.partitions())
        if new_days := added_days | (batch_cells.days - existing_days):
            sequenced = sequence_clean_passages(self.clean.read(new_days), CLOSED_DAYS)
            self.speeds.begin(
                _build_speed_and_count_rows(
                    measure_original(sequenced, self.tables["site_distances"])
                )
            )
        if existing_days:
            self._correct(replace(batch_cells, days=existing_days))

    def _correct(self, batch_cells: Cells) -> None:
        with materialized(self._neighbouring_minutes(batch_cells)) as minute_buckets:
            cell_keys = minute_buckets.select(_PLATE_COLUMN, "slot")
            input_cells = replace(
                batch_cells,
                table=cell_keys,
                size=cell_keys.count(),
                start=datetime.min,
                end=datetime.max,
            )
            affected_cells = replace(
                input_cells,
                table=minute_buckets.filter("affected").select(_PLATE_COLUMN, "slot"),
            )

            def select_stale_rows(stored: DataFrame) -> DataFrame:
                plate_days = with_join_hint(minute_buckets, input_cells.size)
                counts = stored.filter(isnull("data_hora")).join(
                    plate_days, _PLATE_DAY_KEYS, "left_semi"
                )
                return affected_cells.select(stored, "data_hora").unionByName(counts)

            sequenced = sequence_clean_passages(
                input_cells.read(self.clean, "data_hora"), CLOSED_DAYS
            )
            measured = measure_original(
                affected_cells.select(sequenced, "data_hora"),
                self.tables["site_distances"],
            )
            speeds_without_count = with_day(select_speed_rows(measured)).drop(
                "contador"
            )
            recomputed = speeds_without_count.unionByName(
                minute_buckets.select(*_PLATE_DAY_KEYS, "contador").distinct(),
                allowMissingColumns=True,
            )
            self.speeds.exchange(
                self.speeds.read(batch_cells.days, select_stale_rows), recomputed
            )

    def _neighbouring_minutes(self, batch_cells: Cells) -> DataFrame:
        """Return the batch's minute buckets and up to two non-empty buckets on either side, per plate and day.

        Speeds can change only in the buckets flagged as `affected`.
        """
        plate_day_window = Window.partitionBy(*_PLATE_DAY_KEYS)
        ordered_window = plate_day_window.orderBy("slot")
        day = date_add(
            lit("0001-01-01").cast("date"),
            (col("slot") * clock.MINUTE / clock.DAY).cast("int"),
        )
        cells = batch_cells.table.filter(day.isin(*batch_cells.days))
        marker_rows = cells.select(
            _PLATE_COLUMN, day.alias("day"), "slot", lit(False).alias("stored")
        )
        stored = self.clean.read(batch_cells.days).join(
            with_join_hint(marker_rows, batch_cells.size), _PLATE_DAY_KEYS, "left_semi"
        )
        return (
            marker_rows.union(
                stored.select(
                    *_PLATE_DAY_KEYS,
                    clock.time_bucket("data_hora", clock.MINUTE),
                    lit(True),
                )
            )
            .groupBy(*_PLATE_DAY_KEYS, "slot")
            .agg(
                count_if("stored").alias("passages"),
                (~bool_and("stored")).alias("touched"),
            )
            .withColumns(
                {
                    "contador": F.sum("passages").over(plate_day_window),
                    "affected": bool_or("touched").over(
                        ordered_window.rowsBetween(-1, 1)
                    ),
                    "needed": bool_or("touched").over(
                        ordered_window.rowsBetween(-2, 2)
                    ),
                }
            )
            .filter(col("needed") & (col("contador") > 1))
            .select(*_PLATE_DAY_KEYS, "slot", "contador", "affected")
        )

    def result(self) -> DataFrame:
        stored = self.speeds.read()
        corrected = stored.filter(_is_day_in(self._corrected_days(stored)))
        counts = corrected.filter(isnull("data_hora")).select(
            *_PLATE_DAY_KEYS, "contador"
        )
        speeds_with_count = stored.filter(
            isnotnull("data_hora") & isnotnull("contador")
        )
        speeds_without_count = corrected.filter(isnull("contador")).drop("contador")
        return speeds_with_count.unionByName(
            speeds_without_count.join(counts, _PLATE_DAY_KEYS)
        ).select(*schemas.SPEEDS)

    def _corrected_days(self, stored: DataFrame) -> set[date]:
        """Return the days whose speed rows have no denormalized count.

        Only single-fragment days are scanned, and Parquet statistics let Spark skip those without null counts.
        """
        fragmented_days = {
            day
            for day, versions in self.speeds.table.pieces().items()
            if len(versions) > 1
        }
        return fragmented_days | distinct_values(
            stored.filter(~_is_day_in(fragmented_days) & isnull("contador"))
        )


def _is_day_in(days: Collection[date]) -> Column:
    return col("day").isin([day.isoformat() for day in days])


def _build_speed_and_count_rows(measured: DataFrame) -> DataFrame:
    """Build `AverageSpeedJob.speeds` rows for whole days. A repeated plate's first passage also emits its count row."""
    is_first = isnull("before") & (col("contador") > 1)
    is_speed_flags = array(when(yields_speed(), True), when(is_first, False))
    speed_only_columns = [
        name for name in schemas.SPEEDS if name not in (_PLATE_COLUMN, "contador")
    ]
    values = {
        **{name: col(name) for name in speed_only_columns},
        **derive_published_columns(),
    }
    return (
        with_day(measured)
        .withColumn("is_speed", explode(is_speed_flags))
        .filter(isnotnull("is_speed"))
        .withColumns(
            {name: when(col("is_speed"), value) for name, value in values.items()}
        )
    )


def _nullify_redundant_counts(rows: DataFrame) -> DataFrame:
    return rows.withColumn("contador", when(isnull("data_hora"), col("contador")))


def stream_clean_passages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich, clean and deduplicate passages as they arrive, and return the cleaned table."""
    return CleanPassagesJob.catch_up(spark, data_dir, folder)


def stream_average_speed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the daily average speeds as passages arrive, and return the speed table."""
    return AverageSpeedJob.catch_up(spark, data_dir, folder)
