"""Small corpora for the tests. All texts, credentials and personal data in these tests are synthetic."""

from collections import Counter
from collections.abc import Iterable
from itertools import product
from pathlib import Path
from random import Random

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadpace.llm.arrays import rows_to_batch

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba de fi go ku la me ni po ru sa te".split(), repeat=3)
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row size digest kept node root score spans pattern lot epoch rank count fold owner payload".split()


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(Random(seed).choices(VOCABULARY, _ZIPF_WEIGHTS, k=num_words))


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(pa.table(rows_to_batch(list(rows), schema)))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(
        spark, ((doc_id, text, "en", "web") for doc_id, text in enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def get_removed_ids(before: DataFrame, after: DataFrame) -> list[int | None]:
    """Return the ids of the removed rows, asserting that all other rows are unchanged."""
    before_counts = Counter(before.collect())
    after_counts = Counter(after.collect())
    assert after.dtypes == before.dtypes
    assert not after_counts - before_counts
    return sorted(
        (row.doc_id for row in (before_counts - after_counts).elements()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


# Nulls in every column, empty and very long texts, a duplicate row, an id with two texts, and two ids sharing a text.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", "en", "web"),
    (3, " \t\n", None, None),
    (4, "one", "en", "books"),
    (5, generate_text(5, 200_000), "en", "web"),
    (6, "x" * 300_000, "en", "web"),
    (7, generate_text(7, 80), "en", "books"),
    (7, generate_text(7, 80), "en", "books"),
    (8, generate_text(8, 60), None, "web"),
    (8, generate_text(9, 60), "en", "web"),
    (10, generate_text(7, 80), "en", None),
    (-11, "Ünï 𝒸ode text \0 ſ İ", "xx", "é"),
    (None, generate_text(12, 70), "en", "web"),
    (None, None, None, None),
]
