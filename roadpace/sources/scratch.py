"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadpace.sources.folders import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet options for large tables with sequential row numbers. The v2 writer delta-encodes ascending integers.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    if (
        path := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return Folder(spark, path)
    if spark.sparkContext.master.partition("[")[0] == "local":
        return Folder(spark, tempfile.gettempdir())
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted on application exit, and return its path."""
    folder = ManagedFolder(get_shared_folder(spark), purpose)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read them back. The table is deleted on application exit.

    Besides truncating the lineage, this gives Spark accurate size statistics. Spark broadcasts the table if it is
    small, and otherwise plans a separate shuffle, which adaptive query execution needs to split a skewed join.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def materialized(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the `with` block exits. `options` are passed to the writer."""
    folder = ManagedFolder(get_shared_folder(rows.sparkSession), "table")
    try:
        yield _write_and_read(rows, folder.path, options)
    finally:
        folder.remove()


def _write_and_read(
    rows: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Round-trip the rows through Parquet with shuffle cleanup enabled, as shuffle files are unused after the write."""
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        if conf.get(_SHUFFLE_CLEANUP_SETTING) == "false":
            conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(conf.set, _SHUFFLE_CLEANUP_SETTING, "false")
        rows.write.options(**(options or {})).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
