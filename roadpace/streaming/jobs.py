"""Shared infrastructure for streaming jobs: the file source, checkpointing and late data handling."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from roadpace.functions import clock
from roadpace.operators.sizing import shuffles_for
from roadpace.sources import schemas
from roadpace.sources.folders import Folder
from roadpace.sources.partitioned import PartitionedTable, daily_table
from roadpace.sources.scratch import create_scratch_folder
from roadpace.sources.tables import Tables, read_parquet_tables, read_table, table_path
from roadpace.streaming.state import BatchLog, ChangeLog

LATE_AFTER_HOURS = 72
MAX_BATCH_BYTES = 256 * 2**30


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and future files from `data_dir`, using its declared schema.

    Existing files are first checked for missing columns, which the stream would otherwise fill with nulls.
    """
    location = Folder(spark, table_path(data_dir, name))
    if location.names():
        read_table(spark, data_dir, name)
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # The file source expects a folder, where it also discovers partitions. A single file must be given as a glob.
    path = (
        location.path if location.is_folder() else table_path(data_dir, f"{{{name}}}")
    )
    schema = schemas.TABLES[name]
    return (
        spark.readStream.schema(schemas.to_ddl(schema))
        .options(**rate_limit)
        .parquet(path)
        .select(*schema)
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in `folder` and resumes from there on restart."""

    source = "passages"

    def __init__(self, spark: SparkSession, folder: str, tables: Tables) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = tables

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, including when retried after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as `"5 minutes"`, or else process available rows and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(self.process).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    @classmethod
    def catch_up(
        cls, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> DataFrame:
        """Run the job on the unprocessed files in `data_dir` and return its result."""
        job = cls(
            spark,
            folder or create_scratch_folder(spark, "stream"),
            read_parquet_tables(spark, data_dir),
        )
        job.start(read_stream(spark, data_dir, cls.source)).awaitTermination()
        return job.result()

    def daily_table(self, name: str, schema: schemas.Schema) -> PartitionedTable:
        """Return a day-partitioned table in the job's folder."""
        return daily_table(self.spark, f"{self.folder}/{name}", schema)

    def change_log(self, name: str, schema: schemas.Schema) -> ChangeLog:
        """Return a change log in the job's folder, for rows that can be updated."""
        return ChangeLog(self.spark, f"{self.folder}/{name}", schema)


class LateArrivalRoutingJob(StreamJob):
    """A job that routes passages received more than `late_after_hours` after their event time to the `late` table."""

    late_after_hours = LATE_AFTER_HOURS

    @property
    def late(self) -> BatchLog:
        """The late-arriving passages."""
        return BatchLog(self.spark, f"{self.folder}/late", schemas.PASSAGES)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        delay = col("datahorarecebimento") - col("datahorapassagem")
        is_late = coalesce(
            delay > clock.interval(self.late_after_hours * clock.HOUR), lit(False)
        )
        observation = Observation()
        was_scanned = self.late.add(
            batch.observe(observation, count("*").alias("rows")).filter(is_late),
            batch_id,
        )
        row_count = observation.get["rows"] if was_scanned else batch.count()
        # A micro-batch has its own SparkSession, separate from the one that reads the stored tables.
        with shuffles_for(self.spark, row_count), shuffles_for(
            batch.sparkSession, row_count
        ):
            self.update(batch.filter(~is_late), batch_id)

    @abstractmethod
    def update(self, passages: DataFrame, batch_id: int) -> None:
        """Update the output with the on-time passages of a micro-batch."""
