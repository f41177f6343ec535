"""Exact deduplication that avoids shuffle skew from very frequent texts.

Texts are duplicates if they are identical after lowercasing A-Z, and are compared by SHA-256. A Misra-Gries summary
finds candidate heavy hitters, and an exact count verifies them and selects the `doc_id` to keep. There are at most
`num_counters` of them, so they are broadcast and their duplicates are resolved map-side. Any other digest has at most
1 / (`num_counters` + 1) of the rows and goes through a regular shuffle. Only built-in functions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    length,
    lower,
    monotonically_increasing_id,
    nth_value,
    octet_length,
    row_number,
    sha2,
    shiftright,
    struct,
    to_json,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from roadpace.llm.corpus import read_corpus, text_or_empty
from roadpace.sources.scratch import materialize, materialized

DEFAULT_COUNTERS = 4096
_BLOCK_BITS = 16


def find_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    The largest `doc_id` in each duplicate group is kept, with null IDs ranked last. Null and empty texts are equal.
    Repeated rows each count towards `group_size`, and every copy of the retained row is marked `kept`.
    """
    digests = materialize(docs.select("doc_id", _text_digest()))
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, num_counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    non_skewed = joined.filter(col("group_size").isNull()).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return non_skewed.unionByName(joined.filter(col("group_size").isNotNull())).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return exactly one unchanged row of `docs` per distinct text, as selected by `find_exact_duplicates`.

    Ties on text and `doc_id` are broken by a hash of the other columns, so reruns keep the same row.
    """
    with materialized(docs.select("doc_id", _text_digest())) as digests:
        heavy_hitters = find_heavy_hitters(digests, num_counters)
    tie_breaker = xxhash64(to_json(col("row").dropFields("text")))
    dedup_window = Window.partitionBy("digest").orderBy(
        desc_nulls_last("row.doc_id"), tie_breaker
    )
    return (
        docs.select(struct("*").alias("row"), _text_digest())
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter(
            col("group_size").isNull() | col("row.doc_id").eqNullSafe(col("keep_id"))
        )
        .withColumn("rank", row_number().over(dedup_window))
        .filter(col("rank") == 1)
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return `keep_id` and `group_size` for exactly the digests in over 1 / (`num_counters` + 1) of the materialized rows."""
    items = digests.withColumn("item", xxhash64("digest"))
    return materialize(
        items.join(broadcast(misra_gries(items, num_counters)), "item", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") * (num_counters + 1) > digests.count())
    )


def misra_gries(items: DataFrame, num_counters: int) -> DataFrame:
    """Return up to `num_counters` values of `item`, each with a `count` underestimated by at most rows / (`num_counters` + 1).

    Blocks of 65,536 consecutive rows are summarised independently, so frequent items are pre-aggregated before any
    shuffle by item. Summaries are merged as in Agarwal et al., "Mergeable Summaries" (2012).
    """
    blocks = items.select(
        "item", shiftright(monotonically_increasing_id(), _BLOCK_BITS).alias("block")
    )
    summaries = _decrement_counters(
        blocks.repartition("block").groupBy("block", "item").count(),
        num_counters,
        "block",
    )
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"))
    return _decrement_counters(
        merged.orderBy(desc("count"), "item").limit(num_counters + 1), num_counters
    )


def _decrement_counters(
    item_counts: DataFrame, num_counters: int, *partition_cols: str
) -> DataFrame:
    """Decrement all counts in each summary by the same amount, so at most `num_counters` remain positive."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    count_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(desc("count"))
        .rowsBetween(*unbounded_frame)
    )
    decremented = col("count") - zeroifnull(
        nth_value("count", num_counters + 1).over(count_window)
    )
    return item_counts.select("item", decremented.alias("count")).filter(
        col("count") > 0
    )


def _text_digest() -> Column:
    # `lower` is much faster than `translate`, but on non-ASCII text it would also change characters outside A-Z.
    text = text_or_empty()
    is_ascii = length(text) == octet_length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return unhex(sha2(lowercased, 256)).alias("digest")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and return each document's duplicate group size and the ID of the document to keep."""
    return find_exact_duplicates(read_corpus(spark, data_dir))
