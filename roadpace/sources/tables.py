"""Access to the radar tables by name, independent of where they are stored."""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadpace.sources import schemas
from roadpace.sources.folders import Folder


class Tables:
    """A catalog that lazily loads each table on first access: `tables["passages"]`."""

    def __init__(self, loader: Callable[[str], DataFrame]) -> None:
        self._read = loader
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a new catalog with the given tables overridden."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder, `<data_dir>/<name>.parquet`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` and conform it to its declared schema."""
    path = table_path(data_dir, name)
    stored_schema = _read_stored_schema(spark, path, Folder(spark, path).modified())
    return schemas.conform_to_schema(
        spark.read.schema(stored_schema).parquet(path), schemas.TABLES[name], name
    )


def read_parquet_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return a catalog of the tables in `data_dir`.

    Joins with these tables use no broadcast hints: Spark compares their file sizes with
    `spark.sql.autoBroadcastJoinThreshold` and falls back to a shuffle join for a table that exceeds it.
    """
    return Tables(lambda name: read_table(spark, data_dir, name))


@lru_cache(maxsize=64)
def _read_stored_schema(spark: SparkSession, path: str, modified: int) -> StructType:
    """Read the Parquet schema. Cached by path and `modified` time, because reading a footer runs a Spark job."""
    return spark.read.parquet(path).schema
