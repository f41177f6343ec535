"""Reconcile the target against archived CSV snapshots and backfill missing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, to_date

from roadpace.loading.prepared import CONTENT_ORDER
from roadpace.operators.numbering import number_rows
from roadpace.sources import schemas
from roadpace.sources.folders import Folder
from roadpace.sources.partitioned import distinct_values, with_day
from roadpace.sources.scratch import materialize, materialized, create_scratch_folder
from roadpace.sources.snapshot_lines import (
    select_malformed_lines,
    select_valid_rows,
    parse_lines,
)
from roadpace.sources.tables import read_table
from roadpace.sources.target import ParquetTarget, working_copy


def import_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to a new `rows` table and malformed lines to `quarantine`; return each line's parse result."""
    parsed = materialize(parse_lines(lines))
    select_valid_rows(parsed).write.parquet(f"{output_dir}/rows")
    select_malformed_lines(parsed).write.parquet(f"{output_dir}/quarantine")
    return parsed.drop("line_text")


def recover_rows(lines: DataFrame, target: ParquetTarget, quarantine_path: str) -> None:
    """Append distinct valid snapshot rows missing from the target with new ids, and quarantine malformed lines.

    Snapshot ids are only positions within a batch, so rows are compared on the other 15 columns.
    """
    with materialized(parse_lines(lines)) as parsed:
        _quarantine(select_malformed_lines(parsed), quarantine_path)
        archived = with_day(select_valid_rows(parsed).select(*schemas.SPEEDS))
        loaded = target.read(distinct_values(archived)).select(*schemas.SPEEDS)
        with materialized(
            archived.distinct().join(
                loaded.distinct(), list(schemas.SPEEDS), "left_anti"
            )
        ) as missing_rows:
            target.append(
                number_rows(missing_rows, "day", CONTENT_ORDER, target.last_id())
            )


def _quarantine(lines: DataFrame, path: str) -> None:
    """Append the lines that are not already in the quarantine table."""
    Folder(lines.sparkSession, path).create()
    lines.subtract(
        lines.sparkSession.read.schema(lines.schema).parquet(path)
    ).write.parquet(path, mode="append")


def reconcile_snapshots(snapshot_rows: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Count snapshot, target, matched and unmatched rows per `load_day`, ignoring ids and including duplicates."""

    def tag_source(df: DataFrame, is_snapshot: bool) -> DataFrame:
        return df.select(*schemas.SPEEDS, lit(is_snapshot).alias("is_snapshot"))

    return (
        tag_source(snapshot_rows, True)
        .unionByName(tag_source(target_rows, False))
        .groupBy(*schemas.SPEEDS)
        .agg(
            count_if("is_snapshot").alias("archived"),
            count_if(~col("is_snapshot")).alias("loaded"),
        )
        .groupBy(to_date("data_hora").alias("load_day"))
        .agg(
            F.sum("archived").alias("snapshot_rows"),
            F.sum("loaded").alias("target_rows"),
            F.sum(least("archived", "loaded")).alias("matched_rows"),
        )
        .withColumn("only_snapshot", col("snapshot_rows") - col("matched_rows"))
        .withColumn("only_target", col("target_rows") - col("matched_rows"))
    )


def snapshot_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse archived snapshot lines into the target schema and quarantine malformed lines."""
    return import_lines(
        read_table(spark, data_dir, "snapshot_lines"),
        output_dir or create_scratch_folder(spark, "import"),
    )


def snapshot_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the recovery of rows whose snapshot was written but whose append failed, and return those rows."""
    target = working_copy(spark, data_dir)
    last_id = target.last_id()
    recover_rows(
        read_table(spark, data_dir, "snapshot_lines"),
        target,
        create_scratch_folder(spark, "quarantine"),
    )
    return target.read().filter(col("id") > last_id)


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archived snapshots with the target by day to find failed and duplicate appends."""
    archived = select_valid_rows(
        parse_lines(read_table(spark, data_dir, "snapshot_lines"))
    )
    return reconcile_snapshots(archived, read_table(spark, data_dir, "loaded_speeds"))
