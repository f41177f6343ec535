"""Tests for text normalization, lexicon matching and lexicon learning. All insults and obfuscations are synthetic."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, lit, when

from roadpace.llm.corpus import read_corpus
from roadpace.llm.lexicon import Lexicon, LexiconMatcher, fold
from roadpace.llm.toxicity import learn_lexicon, score_toxicity, toxicity_scores
from tests.compare import assert_same_rows
from tests.conftest import get_data_dir
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, table

LEXICON = Lexicon(
    {"idiot*": 3.0, "loser": 2.0, "trash": 1.0, "trash heap": 4.0},
    ["trash can", "out the trash"],
)


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("IDIOT!!", [3]),
        ("1d10t5, id!ot and ｉｄｉｏｔ", [3, 3, 3]),
        ("іdіоt i\u200bdiót 𝐢𝐝𝐢𝐨𝐭", [3, 3, 3]),
        ("l0$3r 1oser tr@sh$$$", [2, 2, 1]),
        ("closer, trashy, 10537", []),
        ("a trash can; take out the TR4SH. Trash!", [1]),
        ("trash-heap", [4]),
        (None, []),
    ],
)
def test_matches_obfuscated_terms_and_respects_exceptions(text, weights):
    assert LexiconMatcher(LEXICON).weights(fold(text)) == weights


@given(
    st.lists(
        st.sampled_from("trash can heap out the loser idiots x".split()), max_size=30
    )
)
def test_automaton_matches_brute_force_search(words):
    def find_spans(phrase):
        parts = phrase.rstrip("*").split()
        tokens = (
            [word[: len(phrase) - 1] for word in words]
            if phrase.endswith("*")
            else words
        )
        return [
            (i, i + len(parts))
            for i in range(len(words))
            if tokens[i : i + len(parts)] == parts
        ]

    exception_spans = [
        span for phrase in LEXICON.exceptions for span in find_spans(phrase)
    ]
    max_weights = {}
    for term, weight in LEXICON.weights.items():
        for start, end in find_spans(term):
            if not any(a <= start and end <= b for a, b in exception_spans):
                max_weights[start] = max(weight, max_weights.get(start, 0))
    assert LexiconMatcher(LEXICON).weights(" ".join(words)) == [
        max_weights[start] for start in sorted(max_weights)
    ]


def test_same_terms_score_lower_in_longer_text(spark):
    texts = [f"idiot loser {generate_text(1, length)}" for length in (10, 5000)]
    short_row, long_row = sorted(
        score_toxicity(documents(spark, texts), LEXICON).collect()
    )
    assert (
        short_row.predicted,
        long_row.predicted,
        short_row.n_hits,
        long_row.n_hits,
    ) == (1, 0, 2, 2)


def test_learns_terms_and_exceptions_and_ignores_duplicates(spark):
    def make_text(seed, *phrases):
        words = generate_text(seed, 60).split()
        for phrase in phrases:
            words.insert(Random(f"{seed}{phrase}").randrange(60), phrase)
        return " ".join(words)

    rows = [(make_text(n, "zork", "quux"), 1) for n in range(60)] + [
        (make_text(n, "zork tea"), 0) for n in range(100, 130)
    ]
    rows += (
        [(make_text(n), 0) for n in range(200, 700)]
        + [(make_text(0, "zork", "bystander"), 1)] * 20
        + [("wibble", None)] * 9
    )
    rows += [(generate_text(800, 3000), 0)] * 400
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert {term.rstrip("*") for term in lexicon.weights} == {"zork", "quux"}
    assert lexicon.exceptions == ("zork tea",)
    scored = score_toxicity(
        documents(
            spark,
            [make_text(900, "z0rk", "QUUX"), make_text(901, "zork tea", "zork tea.")],
        ),
        lexicon,
    )
    assert [row.predicted for row in sorted(scored.collect())] == [1, 0]


def test_classifies_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    scored = (
        toxicity_scores(spark, data_dir)
        .toPandas()
        .merge(table(data_dir, "labels"))
        .query("held_out")
    )
    # Some low-quality documents are labelled toxic but no longer contain any of the terms behind that label.
    assert scored[(scored.toxic == 1) & (scored.quality == 1)].predicted.mean() >= 0.95
    assert scored[scored.toxic == 1].predicted.mean() >= 0.9
    assert scored[scored.toxic == 0].predicted.mean() <= 0.005


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped = when(
        crc32(col("doc_id").cast("string")) % 5 == 0, 1 - col("toxic")
    ).otherwise(col("toxic"))
    read_corpus(spark, small_dir, "labels").withColumn("toxic", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus(spark, small_dir).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, small_dir)
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    lexicon = learn_lexicon(odd_docs.withColumn("toxic", col("doc_id") % 2))
    scores = [row.score for row in score_toxicity(odd_docs, lexicon).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for score in scores)
    assert learn_lexicon(no_docs.withColumn("toxic", lit(1))) == Lexicon({})
    assert not any(
        row.predicted for row in score_toxicity(odd_docs, Lexicon({})).collect()
    )
    assert score_toxicity(no_docs, LEXICON).isEmpty()
