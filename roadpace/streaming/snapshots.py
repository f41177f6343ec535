"""Ingest CSV snapshots as their lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from roadpace.sources import schemas
from roadpace.sources.scratch import materialized
from roadpace.sources.snapshot_lines import (
    select_malformed_lines,
    select_valid_rows,
    parse_lines,
)
from roadpace.sources.tables import Tables
from roadpace.streaming.jobs import BatchLog, StreamJob

_STATUSES_BY_COUNT_COLUMN = {
    "ok_lines": ["ok"],
    "bad_lines": ["bad"],
    "skipped_lines": ["header", "blank"],
}
_MANIFEST_SCHEMA = {
    "file_name": "string",
    **dict.fromkeys(_STATUSES_BY_COUNT_COLUMN, "bigint"),
    "first_time": "timestamp_ntz",
    "last_time": "timestamp_ntz",
}


class SnapshotIngestJob(StreamJob):
    """Appends valid lines to `rows`, malformed lines to `quarantine` and per-file line counts to `manifest`."""

    source = "snapshot_lines"

    def __init__(self, spark: SparkSession, folder: str, tables: Tables) -> None:
        super().__init__(spark, folder, tables)
        self.rows = BatchLog(
            spark,
            f"{folder}/rows",
            {"line_id": "bigint", "file_name": "string", **schemas.TARGET},
        )
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", schemas.TABLES["snapshot_lines"]
        )
        self.manifest = BatchLog(spark, f"{folder}/manifest", _MANIFEST_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with materialized(parse_lines(batch)) as parsed:
            self.rows.add(select_valid_rows(parsed), batch_id)
            self.quarantine.add(select_malformed_lines(parsed), batch_id)
            file_stats = parsed.groupBy("file_name").agg(
                *(
                    count_if(col("status").isin(statuses)).alias(name)
                    for name, statuses in _STATUSES_BY_COUNT_COLUMN.items()
                ),
                F.min("data_hora").alias("first_time"),
                F.max("data_hora").alias("last_time"),
            )
            self.manifest.add(file_stats, batch_id)

    def result(self) -> DataFrame:
        return (
            self.manifest.read()
            .groupBy("file_name")
            .agg(
                *(F.sum(name).alias(name) for name in _STATUSES_BY_COUNT_COLUMN),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
            )
        )


def stream_snapshot_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest snapshot lines into a typed table as they arrive, and return the line counts and time range per file."""
    return SnapshotIngestJob.catch_up(spark, data_dir, folder)
