"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes a Spark session, the output of the previous stage, and the data directory, which holds the auxiliary
tables `labels` and `benchmark`. The first four stages only filter rows and preserve all columns. See the underlying
operators for how nulls, ties and duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from roadpace.llm.corpus import read_corpus
from roadpace.llm.decontamination import parse_benchmark_items, drop_contaminated
from roadpace.llm.exact_dedup import drop_exact_duplicates
from roadpace.llm.mixing import mix_sources, assign_round_robin_weights
from roadpace.llm.near_dedup import drop_near_duplicates
from roadpace.llm.quality import (
    drop_low_quality,
    train_language_model,
    select_trusted_documents,
)
from roadpace.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and high-perplexity documents, using a language model trained on those labelled as good."""
    trusted_docs = select_trusted_documents(docs, read_corpus(spark, sf_dir, "labels"))
    return drop_low_quality(
        docs, train_language_model(trusted_docs), trusted=trusted_docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest `doc_id`."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, parse_benchmark_items(read_corpus(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources with round-robin weights of 5, 2 and 1, returning one row per draw with its `epoch`."""
    return mix_sources(docs, assign_round_robin_weights(docs)).documents()


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
