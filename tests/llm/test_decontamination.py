"""Test retrieval against exhaustive scoring, and detection of injected leaks. The questions are synthetic."""

import re

import numpy as np
import pytest

from roadpace.llm import decontamination
from roadpace.llm.arrays import lengths_to_offsets
from roadpace.llm.decontamination import (
    benchmark_contamination,
    parse_benchmark_items,
    drop_contaminated,
    flag_contaminated,
    find_leaked_items,
)
from roadpace.llm.wand import BlockMaxIndex, compute_bm25_impacts
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    generate_text,
    get_removed_ids,
    table,
)

QUESTION = generate_text(100, 40)
ANSWER = "about ninety furlongs"
ESSAY = generate_text(101, 400)


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        (1, f"{QUESTION}? Answer: {ANSWER}"),
        (2, ESSAY),
        (2, ESSAY),
        (3, "one"),
        (4, None),
        (None, generate_text(7, 30)),
    ]
    return parse_benchmark_items(
        spark.createDataFrame(rows, "item_id long, text string")
    )


@pytest.mark.parametrize("threshold", [0.2, 0.45, 0.8])
def test_index_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    entries = [(rng.zipf(1.3, rng.integers(3, 40)) % 300).tolist() for _ in range(103)]
    queries = [
        np.unique(rng.zipf(1.3, size) % 300) for size in rng.integers(0, 200, 150)
    ]
    scores = {
        (query_idx, entry_idx): sum(weights.get(term, 0) for term in query)
        for entry_idx, weights in enumerate(compute_bm25_impacts(entries))
        for query_idx, query in enumerate(queries)
    }
    hits = BlockMaxIndex(entries, 300, threshold).search(
        np.concatenate(queries), lengths_to_offsets(list(map(len, queries)))
    )
    expected = {pair: score for pair, score in scores.items() if score >= threshold}
    assert expected
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected
    )


def test_impacts_are_scaled_bm25_weights():
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    weight_tf2 = np.log(2) * 2 / (2 + length_norm)
    weight_tf1 = np.log(1.2) / (1 + length_norm)
    assert compute_bm25_impacts([[5, 5, 6], [6]])[0] == pytest.approx(
        {
            5: weight_tf2 / (weight_tf2 + weight_tf1),
            6: weight_tf1 / (weight_tf2 + weight_tf1),
        }
    )


def test_flags_exactly_the_documents_that_quote_an_item(spark, medium_dir):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    docs = table(medium_dir, "documents")
    quotes = list(map(normalize_text, table(medium_dir, "benchmark").text))
    texts = dict(zip(docs.doc_id, map(normalize_text, docs.text), strict=True))
    expected = {
        doc_id: any(quote in text for quote in quotes) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            benchmark_contamination(spark, medium_dir)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )


def test_detects_exact_copy_at_any_document_offset(spark, items):
    docs = documents(
        spark,
        [
            f"{generate_text(1, offset)} {QUESTION} {generate_text(2, offset % 3 * 50)}"
            for offset in range(200)
        ],
    )
    assert (
        find_leaked_items(docs, items)
        .filter("item_id = 1 AND bm25 > 0.999 AND question_overlap = 1")
        .count()
        == 200
    )


@pytest.mark.parametrize("shard", [4_000_000, 1_500])
def test_detects_leaks_by_question_and_answer_overlap(spark, items, monkeypatch, shard):
    monkeypatch.setattr(decontamination, "CHARACTERS_PER_SHARD", shard)
    partial_question = " ".join(QUESTION.split()[:26])
    leaked_texts = [
        QUESTION.upper().replace(" ", ",\n"),
        mutate_text(QUESTION, 2, 1),
        f"{partial_question} {ANSWER}",
        mutate_text(ESSAY, 30, 1),
    ]
    leaked_texts.append(ESSAY[:500])
    clean_texts = [
        partial_question,
        ANSWER,
        " ".join(sorted(QUESTION.split())),
        generate_text(3, 3000),
        "one",
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(4, 90)} {text} {generate_text(5, 90)}"
            for text in leaked_texts + clean_texts
        ],
    )
    assert sorted(row[:2] for row in find_leaked_items(docs, items).collect()) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
    ]


def test_detects_long_quote_from_any_item_offset(spark, items):
    words = ESSAY.split()
    quotes = [
        words[start : start + length] for length in (50, 49) for start in range(351)
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(4, 90)} quote {' '.join(quote)} unquote"
            for quote in [*quotes, words[60::-1]]
        ],
    )
    assert sorted(row[:2] for row in find_leaked_items(docs, items).collect()) == [
        (n, 2) for n in range(351)
    ]


def test_sharding_preserves_scores_without_collecting_shards(spark, monkeypatch):
    rows = [(n, generate_text(300 + n, 20 + 3 * n), None) for n in range(12)]
    items = spark.createDataFrame(rows, "item_id long, question string, answer string")
    docs = documents(spark, [" ".join(question.split()[5:]) for _, question, _ in rows])

    def compute_scores():
        return {row[:2]: row.bm25 for row in find_leaked_items(docs, items).collect()}

    unsharded_scores = compute_scores()
    monkeypatch.setattr(decontamination, "CHARACTERS_PER_SHARD", 800)
    monkeypatch.setattr(type(items), "toArrow", None)
    assert len(unsharded_scores) == len(rows)
    assert compute_scores() == pytest.approx(unsharded_scores, rel=1e-12)


def test_handles_edge_case_rows(odd_docs, items):
    flags = flag_contaminated(odd_docs, items).collect()
    assert len(flags) == len(EDGE_CASE_ROWS)
    assert sorted((row.doc_id, row.n_items) for row in flags if row.contaminated) == [
        (7, 1),
        (7, 1),
        (10, 1),
    ]
    assert get_removed_ids(odd_docs, drop_contaminated(odd_docs, items)) == [7, 7, 10]


def test_handles_empty_corpus_or_benchmark(odd_docs, no_docs, items):
    assert flag_contaminated(no_docs, items).isEmpty()
    assert drop_contaminated(odd_docs, items.limit(0)).count() == len(EDGE_CASE_ROWS)
