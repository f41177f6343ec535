"""Collect input and shuffle metrics for a block of code from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    """Input and shuffle metrics aggregated across Spark stages.

    Attributes:
        shuffled_rows: Total shuffle records written.
        largest_task: Maximum shuffle records read by a single task.
        largest_shuffle: Maximum shuffle bytes written by a single stage.
        rows_read: Total input records read from files.
    """

    shuffled_rows: int = 0
    largest_task: int = 0
    largest_shuffle: int = 0
    rows_read: int = 0


@contextmanager
def usage_of(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Yield metrics for the Spark jobs run in the `with` block. They are populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    usage = ResourceUsage()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield usage
    jvm_context.listenerBus().waitUntilEmpty(60_000)
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        tasks, shuffle_bytes = (
            jvm_context.statusStore().taskList(stage_id, 0, 10_000),
            0,
        )
        for metrics in (tasks.apply(i).taskMetrics() for i in range(tasks.size())):
            if metrics.isDefined():
                usage.rows_read += metrics.get().inputMetrics().recordsRead()
                usage.shuffled_rows += (
                    metrics.get().shuffleWriteMetrics().recordsWritten()
                )
                usage.largest_task = max(
                    usage.largest_task, metrics.get().shuffleReadMetrics().recordsRead()
                )
                shuffle_bytes += metrics.get().shuffleWriteMetrics().bytesWritten()
        usage.largest_shuffle = max(usage.largest_shuffle, shuffle_bytes)
