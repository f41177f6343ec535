"""Size joins and shuffles by row count. Spark uses compressed bytes, which are a poor estimate of memory usage."""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

MAX_BROADCAST_KEYS = 500_000
# Session config key for the number of rows that an average task sorts or aggregates.
TASK_ROWS_SETTING = "spark.roadpace.taskRows"
TASK_ROWS = 400_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SORTED_SPLIT_SIZE = "16m"


def with_join_hint(keys_df: DataFrame, count: int) -> DataFrame:
    """Hint a sort-merge join if there are too many rows to broadcast, regardless of file size.

    `keys_df` is one side of a join, with at most `count` narrow rows.
    """
    return keys_df if count <= MAX_BROADCAST_KEYS else keys_df.hint("merge")


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def estimate_task_count(spark: SparkSession, count: int) -> int:
    """Estimate the number of tasks needed for `count` rows."""
    return math.ceil(count / get_rows_per_task(spark))


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], count: int, in_ranges: bool = False
) -> DataFrame:
    """Repartition by `keys` into enough partitions for about `count` rows. Spark sizes small inputs itself.

    Hash partitioning is skewed when each task has only a few keys. `in_ranges` uses range partitioning to balance
    the tasks, at the cost of an extra pass.
    """
    spark = df.sparkSession
    num_tasks = estimate_task_count(spark, count)
    default_tasks = min(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(_PARTITIONS_SETTING))
    )
    if num_tasks <= default_tasks:
        return df.repartition(*keys)
    return (
        df.repartitionByRange(num_tasks, *keys)
        if in_ranges
        else df.repartition(num_tasks, *keys)
    )


@contextmanager
def shuffles_for(spark: SparkSession, count: int) -> Iterator[None]:
    """Ensure that joins and aggregations executed in the block have enough shuffle partitions for `count` rows.

    Unlike `repartition_by_size`, this still allows Spark to split a skewed join.
    """
    original_partitions = spark.conf.get(_PARTITIONS_SETTING)
    required_partitions = estimate_task_count(spark, count)
    with ExitStack() as stack:
        if required_partitions > int(original_partitions):
            spark.conf.set(_PARTITIONS_SETTING, str(required_partitions))
            stack.callback(spark.conf.set, _PARTITIONS_SETTING, original_partitions)
        yield


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily use file splits small enough to sort in memory, unless the session already sets a split size."""
    with ExitStack() as stack:
        if spark.conf.get(_SPLIT_SETTING, None) is None:
            spark.conf.set(_SPLIT_SETTING, _SORTED_SPLIT_SIZE)
            stack.callback(spark.conf.unset, _SPLIT_SETTING)
        yield
