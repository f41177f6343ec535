"""Corpus table reader, plus column expressions and joins shared by the operators."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadpace.llm.arrays import SLICE_BYTES
from roadpace.sources.scratch import materialize
from roadpace.sources.tables import table_path

Batches = Iterable[pa.RecordBatch]

MAX_BROADCAST_ROWS = 500_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_SURROGATE_KEY = 1 << 62


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `benchmark` table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def document_key() -> Column:
    """Return `doc_id` or, if it is null, a surrogate key of at least 2^62 hashed from the text."""
    surrogate_key = (
        shiftrightunsigned(xxhash64(text_or_empty()), 2) + _MIN_SURROGATE_KEY
    )
    return coalesce(col("doc_id").cast("long"), surrogate_key)


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated `kind:start:end` entries."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most `MAX_BROADCAST_ROWS`. Larger inputs use a shuffle join.

    Expects a narrow, materialized DataFrame, since the check triggers a count.
    """
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose `document_key` matches a `key` in `rejected`, leaving other rows unchanged."""
    rejected_keys = broadcast_if_small(materialize(rejected.select("key").distinct()))
    keyed_docs = docs.select(struct("*").alias("row"), document_key().alias("key"))
    return keyed_docs.join(rejected_keys, "key", "left_anti").select("row.*")


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` to large rows, setting a small Arrow batch size on the session if none is configured.

    Batches are held both off-heap in the JVM and in each Python worker, and Spark's default allows up to 64 MB.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))
    return rows.mapInArrow(function, schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
