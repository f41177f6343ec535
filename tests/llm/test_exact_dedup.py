"""Test exact deduplication against its SQL definition, regardless of which digests are treated as heavy hitters."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from roadpace.definitions import get_sql_definition
from roadpace.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    exact_duplicate_groups,
    misra_gries,
)
from tests.compare import assert_same_table, run_sql
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, get_removed_ids


def test_matches_sql_definition(spark, medium_dir):
    result = exact_duplicate_groups(spark, medium_dir)
    assert_same_table(
        result.toArrow(),
        run_sql(get_sql_definition("exact_duplicate_groups"), medium_dir),
    )


@pytest.mark.parametrize("counters", [1, 3, 100])
def test_heavy_hitter_handling_does_not_change_results(spark, counters):
    docs = documents(spark, ["Hot", "hOT"] * 10 + ["É", "é", "ÉA", "Éa", "hot "])
    expected = [(19, 20)] * 20 + [(20, 1), (21, 1), (23, 2), (23, 2), (24, 1)]
    assert [
        row[1:3] for row in sorted(find_exact_duplicates(docs, counters).collect())
    ] == expected
    assert sorted(
        row.doc_id for row in drop_exact_duplicates(docs, counters).collect()
    ) == [19, 20, 21, 23, 24]


def test_misra_gries_counts_heavy_hitters_within_error_bound(spark):
    item = (
        when(col("id") % 3 == 0, -1)
        .when(col("id") < 30_000, -2)
        .otherwise(col("id") % 5_000)
    )
    items = spark.range(200_000, numPartitions=2).select(item.alias("item"))
    summary = dict(misra_gries(items, 20).collect())
    exact_counts = Counter(dict(items.groupBy("item").count().collect()))
    assert {-1, -2} <= summary.keys()
    assert len(summary) <= 20
    assert all(
        0 <= count - summary.get(item, 0) <= 200_000 / 21
        for item, count in exact_counts.items()
    )


def test_handles_edge_case_rows(odd_docs):
    groups = {
        3: [3],
        4: [4],
        5: [5],
        6: [6],
        -11: [-11],
        2: [1, 2, None],
        10: [7, 7, 10],
        None: [None],
    }
    expected = [
        (doc_id, canonical_id, len(ids), doc_id == canonical_id)
        for canonical_id, ids in groups.items()
        for doc_id in ids
    ]
    expected += [(8, 8, 1, True)] * 2
    assert sort_rows(
        row[:4] for row in find_exact_duplicates(odd_docs).collect()
    ) == sort_rows(expected)


def test_keeps_one_unchanged_row_per_duplicate_group(odd_docs):
    duplicated_docs = odd_docs.union(odd_docs)
    duplicate_ids = [1, 7, 7, None]
    assert Counter(
        get_removed_ids(duplicated_docs, drop_exact_duplicates(duplicated_docs))
    ) == Counter([row[0] for row in EDGE_CASE_ROWS] + duplicate_ids)


def test_handles_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()
    assert drop_exact_duplicates(no_docs).isEmpty()
