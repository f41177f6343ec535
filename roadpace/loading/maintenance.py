"""Repair partial or duplicate loads in the target and sync the load history with it."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    sequence,
    struct,
    to_date,
)

from roadpace.loading.prepared import CONTENT_ORDER, prepared
from roadpace.operators.numbering import number_rows
from roadpace.plans.batches import is_on_days
from roadpace.sources import schemas
from roadpace.sources.partitioned import (
    PartitionedTable,
    cluster_by_partition,
    distinct_values,
    with_day,
)
from roadpace.sources.scratch import materialized, create_scratch_folder
from roadpace.sources.snapshots import SnapshotFolder
from roadpace.sources.tables import Tables, read_parquet_tables, read_table
from roadpace.sources.target import ParquetTarget, working_copy

log = logging.getLogger(__name__)

_DUPLICATES_PER_CHUNK = 10_000


def compute_daily_totals(target_rows: DataFrame) -> DataFrame:
    """Compute control totals per `load_day`, for comparing a target before and after a job or with another copy."""
    return target_rows.groupBy(to_date("data_hora").alias("load_day")).agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("tempo").alias("total_tempo"),
        F.sum("distancia").alias("total_km"),
    )


def reload_days(
    tables: Tables,
    target: ParquetTarget,
    snapshots: SnapshotFolder,
    days: Collection[date] | None = None,
) -> set[date]:
    """Recompute loaded days with new ids, overwrite their partitions and snapshots, and return the reloaded days.

    Processes all loaded days, or only those in `days`. Days for which the source yields no speeds are left unchanged.
    """
    with prepared(tables, target.days(days)) as prepared_load:
        prepared_load.publish(snapshots, prepared_load.days())
        target.replace(prepared_load.target_rows(target.last_id()))
        return prepared_load.days()


def remove_duplicates(target: ParquetTarget) -> dict[date, int]:
    """Deduplicate on all columns except `id`, keeping the smallest id. Return the number of rows removed per day.

    Days without duplicates are not rewritten.
    """
    with materialized(_deduplicate_ignoring_id(target)) as deduped:
        removed_by_day = dict(
            sorted(
                deduped.filter(col("surplus") > 0)
                .groupBy("day")
                .sum("surplus")
                .collect()
            )
        )
        target.replace(
            cluster_by_partition(
                deduped.filter(is_on_days("data_hora", removed_by_day))
            )
        )
    for day, removed_count in removed_by_day.items():
        log.info("%s: %d copies removed", day, removed_count)
    return removed_by_day


def open_id_mapping_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the old-to-new id mapping table maintained by `repair_ids`, which has one partition per repair."""
    return PartitionedTable(
        spark, path, {"old_id": "bigint", "new_id": "bigint", "after_id": "bigint"}
    )


def repair_ids(target: ParquetTarget, id_mapping: PartitionedTable) -> None:
    """Make `id` unique: deduplicate as in `remove_duplicates`, then reassign any ids that still collide.

    Among rows sharing an id, the first when sorted by the other columns keeps it. The rest get new ids after the
    target's previous maximum, ordered by day and plate. The id mapping is written first and all affected days are
    then replaced atomically, so an interrupted run can be completed by rerunning it.
    """
    last_id = target.last_id()
    content = struct(*schemas.SPEEDS)
    with materialized(_deduplicate_ignoring_id(target)) as deduped:
        id_groups = deduped.groupBy("id").agg(
            F.min(content).alias("holder"), count("*").alias("sharing")
        )
        original_cols = (col("id").alias("old_id"), *deduped.drop("id").columns)
        with (
            materialized(id_groups.filter(col("sharing") > 1)) as duplicate_ids,
            materialized(
                deduped.join(duplicate_ids, "id")
                .filter(content != col("holder"))
                .select(*original_cols)
            ) as collisions,
            materialized(
                number_rows(collisions, "day", CONTENT_ORDER, last_id)
            ) as reassigned,
        ):
            id_mapping.replace(
                reassigned.withColumns({"new_id": col("id"), "after_id": lit(last_id)})
            )
            affected_days = distinct_values(reassigned) | distinct_values(
                deduped.filter(col("surplus") > 0)
            )
            unchanged = deduped.filter(is_on_days("data_hora", affected_days)).join(
                reassigned, list(schemas.SPEEDS), "left_anti"
            )
            target.replace(
                cluster_by_partition(
                    unchanged.unionByName(reassigned.select(*deduped.columns))
                )
            )


def _deduplicate_ignoring_id(target: ParquetTarget) -> DataFrame:
    """Return distinct rows ignoring id, each with its smallest `id`, duplicate count (`surplus`) and `day`."""
    groups = target.read().groupBy(*schemas.SPEEDS)
    return with_day(
        groups.agg(F.min("id").alias("id"), (count("*") - 1).alias("surplus"))
    )


def find_missing_timestamps(history: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Return the multiset difference of `data_hora` values: target minus history, preserving duplicates.

    Unlike `exceptAll`, this distributes the duplicates of a heavily skewed timestamp across many tasks.
    """
    signed_counts = target_rows.select("data_hora", lit(1).alias("copies")).unionByName(
        history.select("data_hora", lit(-1).alias("copies"))
    )
    chunk_starts = sequence(lit(0), col("copies") - 1, lit(_DUPLICATES_PER_CHUNK))
    chunk_size = least(
        col("copies") - col("chunk_start"), lit(_DUPLICATES_PER_CHUNK)
    ).cast("int")
    return (
        signed_counts.groupBy("data_hora")
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
        .withColumn("chunk_start", explode(chunk_starts))
        .repartition("data_hora", "chunk_start")
        .select(explode(array_repeat("data_hora", chunk_size)).alias("data_hora"))
    )


def sync_history(history_path: str, target_rows: DataFrame) -> None:
    """Append the timestamps missing from the Parquet history. Rerunning completes an interrupted sync."""
    raw_history = target_rows.sparkSession.read.parquet(history_path)
    history = schemas.conform_to_schema(
        raw_history, schemas.TABLES["load_history"], history_path
    )
    find_missing_timestamps(history, target_rows).write.parquet(
        history_path, mode="append"
    )


def reload_loaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a reload of all loaded days on a copy of the target, and return daily statistics before and after."""
    tables = read_parquet_tables(spark, data_dir)
    target = working_copy(spark, data_dir)
    reloaded_days = reload_days(
        tables, target, SnapshotFolder(spark, create_scratch_folder(spark, "snapshots"))
    )
    return (
        compute_daily_totals(target.read())
        .join(_count_rows_per_day(tables["loaded_speeds"], "rows_before"), "load_day")
        .withColumns(
            {
                "replaced": col("load_day").isin(*reloaded_days),
                "rows_after": col("row_count"),
            }
        )
        .select(
            "load_day",
            "replaced",
            "rows_before",
            "rows_after",
            "min_id",
            "max_id",
            "total_km",
        )
    )


def target_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run deduplication on a copy of the target and return the deduplicated copy."""
    target = working_copy(spark, data_dir)
    remove_duplicates(target)
    return target.read()


def target_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the repair of duplicate ids on a copy of the target, and return that copy with each row's `old_id`."""
    target = working_copy(spark, data_dir)
    id_mapping = open_id_mapping_table(
        spark, create_scratch_folder(spark, "renumbered")
    )
    repair_ids(target, id_mapping)
    repaired = target.read().join(id_mapping.read(), col("id") == col("new_id"), "left")
    return repaired.select(*schemas.TARGET, coalesce("old_id", "id").alias("old_id"))


def history_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run syncing a copy of the load history with the target, and return the number of rows added per day."""
    history = read_table(spark, data_dir, "load_history")
    path = f"{create_scratch_folder(spark, 'history')}/load_history"
    history.write.parquet(path)
    sync_history(path, read_table(spark, data_dir, "loaded_speeds"))
    return (
        _count_rows_per_day(
            spark.read.schema(history.schema).parquet(path), "rows_after"
        )
        .join(_count_rows_per_day(history, "rows_before"), "load_day", "left")
        .fillna(0)
        .withColumn("rows_added", col("rows_after") - col("rows_before"))
        .select("load_day", "rows_before", "rows_added", "rows_after")
    )


def _count_rows_per_day(df: DataFrame, output_col: str) -> DataFrame:
    timestamped_rows = df.dropna(subset="data_hora")
    return timestamped_rows.groupBy(to_date("data_hora").alias("load_day")).agg(
        count("*").alias(output_col)
    )
