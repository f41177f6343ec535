"""Tests for the language model against reference Kneser-Ney and for the quality filter against held-out labels."""

import math
from collections import Counter, defaultdict
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from roadpace.llm import count_join, kneser_ney, quality
from roadpace.llm.corpus import read_corpus
from roadpace.llm.quality import (
    drop_low_quality,
    score_quality,
    train_language_model,
    select_trusted_documents,
)
from roadpace.sources.folders import Folder
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    create_df,
    generate_text,
    get_removed_ids,
    table,
)
from tests.usage import usage_of

SHAPES_AND_END = 8
UNSEEN_WORD_COUNT = 1_000_000
SPECIAL_TOKENS = ("</s>", "<stuck>")


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order, min_count):
        self.order, self.min_count = order, min_count
        ngram_counts = Counter(gram for words in texts for gram in self.grams(words))
        self.followers = defaultdict(Counter)
        for gram, count in ngram_counts.items():
            for start in range(order):
                if start == 0 or gram[start] == "<s>":
                    self.followers[gram[start:-1]][gram[-1]] += count
        for suffix in {
            gram[start:]
            for gram in ngram_counts
            for start in range(order - 1)
            if gram[start + 1] != "<s>"
        }:
            self.followers[suffix[1:-1]][suffix[-1]] += 1
        self.discounts = [self.estimated_discounts(length) for length in range(order)]

    def grams(self, words):
        padded = ["<s>"] * (self.order - 1) + words + ["</s>"]
        return [tuple(padded[i : i + self.order]) for i in range(len(words) + 1)]

    def estimated_discounts(self, length):
        n = Counter(
            c
            for context, counts in self.followers.items()
            if len(context) == length
            for c in counts.values()
        )
        can_estimate = all(n[k] for k in (1, 2, 3, 4))
        estimated = [
            (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if can_estimate
                else 0
            )
            for k in (1, 2, 3)
        ]
        return [0, *(estimated if min(estimated) > 0 else (0.5, 1, 1.5))]

    def base(self, word):
        """Return the base probability of a word. Assumes all words have the same shape, as they do in these tests."""
        unigrams = self.followers[()]
        vocab_size = len(unigrams) - sum(token in unigrams for token in SPECIAL_TOKENS)
        weight = (
            1 + (word in unigrams)
            if word in SPECIAL_TOKENS
            else (1 + vocab_size) / (vocab_size + UNSEEN_WORD_COUNT)
        )
        return weight / (len(unigrams) + SHAPES_AND_END)

    def chance(self, context, word):
        def get_discount(count):
            pruned = len(context) == self.order - 1 and count < self.min_count
            return count if pruned else self.discounts[len(context)][min(count, 3)]

        lower_order_prob = (
            self.chance(context[1:], word) if context else self.base(word)
        )
        if not (counts := self.followers.get(context)):
            return lower_order_prob
        return (
            counts[word]
            - get_discount(counts[word])
            + lower_order_prob * sum(map(get_discount, counts.values()))
        ) / counts.total()


def tokens(words):
    for position, word in enumerate(words):
        yield (
            "<stuck>" if words[max(position - 4, 0) : position] == [word] * 4 else word
        )


@pytest.mark.parametrize(
    ("order", "min_count", "frequent"), [(3, 2, 1 << 20), (4, 1, 40), (2, 1, 1)]
)
def test_perplexity_matches_reference_model(
    spark, monkeypatch, order, min_count, frequent
):
    monkeypatch.setattr(count_join, "FREQUENT_GRAMS_PER_ORDER", frequent)
    monkeypatch.setattr(kneser_ney, "_GRAMS_PER_PART", 4_000)
    texts = [generate_text(seed % 70, 1 + seed % 70 * 3) for seed in range(90)]
    docs = documents(spark, texts)
    model = train_language_model(
        docs.where("doc_id % 5 > 0"), order, min_count=min_count
    )
    tokenized = [list(tokens(text.split())) for text in texts]
    folds = [
        row[0]
        for row in docs.orderBy("doc_id")
        .select(xxhash64("text").bitwiseAND(1))
        .collect()
    ]
    training_sets = (
        [text for n, text in enumerate(tokenized) if n % 5 and folds[n] == fold]
        for fold in (0, 1)
    )
    reference_models = [
        ReferenceKneserNeyModel(fold_texts, order, min_count)
        for fold_texts in training_sets
    ]

    for row in score_quality(docs, model).collect():
        text, other_fold_model = (
            tokenized[row.doc_id],
            reference_models[1 - folds[row.doc_id]],
        )
        log_probability = sum(
            math.log(other_fold_model.chance(gram[:-1], gram[-1]))
            for gram in other_fold_model.grams(text)
        )
        log_probability += text.count("<stuck>") * math.log(1e-6)
        assert row.perplexity == pytest.approx(
            math.exp(-log_probability / len(text)), rel=2e-3
        )


def test_distinguishes_rare_from_unseen_words_in_large_vocabulary(spark):
    # Synthetic vocabulary, too large for 16-bit token IDs.
    words = ["".join(letters) for letters in product("abcdefghij", repeat=5)]
    known, unseen = words[:70_000], words[70_000:]
    trusted = documents(spark, [" ".join(known[start:]) for start in range(6)])
    assert trusted.select(xxhash64("text").bitwiseAND(1)).distinct().count() == 2
    docs = documents(spark, [" ".join(vocab[:-200:-1]) for vocab in (known, unseen)])
    rare_row, unseen_row = (
        score_quality(docs, train_language_model(trusted)).orderBy("doc_id").collect()
    )
    assert rare_row.perplexity < unseen_row.perplexity / 5


def test_multi_pass_processing_reduces_shuffle_size_without_changing_scores(
    spark, monkeypatch
):
    docs = documents(spark, [generate_text(seed, 500) for seed in range(600)])
    texts = docs.select(
        col("doc_id").alias("key"), "text", (col("doc_id") % 2).alias("fold")
    )

    def train_and_score():
        with usage_of(spark) as training:
            model = train_language_model(docs.where("doc_id < 100"))
        with usage_of(spark) as scoring:
            scores = sorted(
                count_join.compute_log_probabilities(
                    texts, model, quality.encode
                ).collect()
            )
        return scores, training.largest_shuffle, scoring.largest_shuffle

    expected, *single_pass_shuffles = train_and_score()
    monkeypatch.setattr(quality, "_TEXT_BYTES_AT_ONCE", 0)
    monkeypatch.setattr(count_join, "_SMALL_MODEL_TOKENS", 0)
    scores, *multi_pass_shuffles = train_and_score()
    assert scores == expected
    assert all(
        0 < size < 0.75 * baseline
        for size, baseline in zip(
            multi_pass_shuffles, single_pass_shuffles, strict=True
        )
    )


def test_ngrams_are_shuffled_in_batches_and_stored_compactly(spark):
    with usage_of(spark) as training:
        model = train_language_model(
            documents(spark, [generate_text(seed, 1000) for seed in range(200)])
        )
    assert 0 < training.shuffled_rows < model.n_tokens / 100
    assert (
        sum(Folder(spark, file).size() for file in model.weights.inputFiles())
        < 9.5 * model.weights.count()
    )


def test_scoring_does_not_shuffle_the_model(spark, model):
    texts = documents(spark, [generate_text(1, 20)]).select(
        col("doc_id").alias("key"), "text", lit(0).alias("fold")
    )
    with usage_of(spark) as scoring:
        assert (
            count_join.compute_log_probabilities(texts, model, quality.encode)
            .first()
            .n_tokens
            == 20
        )
    assert 0 < scoring.largest_shuffle < model.weights.count()


@pytest.mark.parametrize("order", [1, 3])
def test_weights_do_not_depend_on_shard_count(spark, monkeypatch, order):
    docs = documents(
        spark, [None, "", *(generate_text(seed, 1 + seed) for seed in range(12))]
    )
    baseline = train_language_model(docs, order)
    monkeypatch.setattr(kneser_ney, "_TEXT_BYTES_PER_SHARD", 25)
    resharded = train_language_model(docs, order)
    assert len(resharded.files[0]) > 2 * len(baseline.files[0])
    assert (resharded.floors, sorted(resharded.weights.collect())) == (
        baseline.floors,
        sorted(baseline.weights.collect()),
    )


def test_singleton_trigrams_are_not_pruned(spark):
    model = train_language_model(documents(spark, ["one two three"]))
    ngrams_per_order, start_contexts = 4, 2
    assert model.weights.count() == 3 * ngrams_per_order + start_contexts


def test_drops_low_quality_and_keeps_clean_documents(spark, medium_dir):
    docs = read_corpus(spark, medium_dir)
    labels = read_corpus(spark, medium_dir, "labels")
    model = train_language_model(
        select_trusted_documents(docs, labels.where("doc_id % 2 = 0"))
    )
    scored = score_quality(docs, model).toPandas().merge(table(medium_dir, "labels"))
    held_out = scored[(scored.doc_id % 2 == 1) | (scored.quality == 0)]
    assert held_out[held_out.quality == 1].kept.mean() >= 0.99
    assert held_out[held_out.quality == 0].kept.mean() <= 0.05


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [generate_text(seed, 300) for seed in range(1000, 1100)])
    )


def test_thresholds_are_per_language_and_unaffected_by_duplicates(spark, model):
    foreign_texts = [
        " ".join(word + "ung" for word in generate_text(seed, 200).split())
        for seed in range(31)
    ]
    rows = [(n, generate_text(n, 200), "en", "web") for n in range(30)] + [
        (30 + n, foreign_texts[n], "de", "web") for n in range(30)
    ]
    rows += [(100 + n, foreign_texts[30], "en", "web") for n in range(100)]
    assert sorted(
        row.doc_id for row in drop_low_quality(create_df(spark, rows), model).collect()
    ) == list(range(60))


def test_trusted_documents_tighten_threshold_to_drop_short_low_quality_text(
    spark, model
):
    clean = [generate_text(seed, 3 + seed if seed < 20 else 400) for seed in range(120)]
    # Synthetic corrupted texts: long ones with varying noise to widen the interquartile range, plus one short one.
    noisy = [
        mutate_text(generate_text(200 + seed, 400), seed // 3, seed)
        for seed in range(240)
    ]
    short_corrupted = " ".join(word + "$$$" for word in generate_text(500, 6).split())
    docs = documents(spark, [*clean, *noisy, short_corrupted])
    scored = score_quality(docs, model, trusted=docs.where(col("doc_id") < len(clean)))
    keep_mask = [row.kept for row in scored.orderBy("doc_id").collect()]
    assert all(keep_mask[: len(clean)])
    assert not keep_mask[-1]


def test_handles_edge_case_rows(odd_docs, model):
    scored = score_quality(odd_docs, model).toPandas()
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert list(scored[scored.doc_id == 8].n_tokens) == [120, 120]
    zero_token_docs = scored[scored.n_tokens == 0]
    assert len(zero_token_docs) == 4
    assert not zero_token_docs.kept.any()
    assert pd.isna(zero_token_docs.perplexity).all()
    assert get_removed_ids(odd_docs, drop_low_quality(odd_docs, model)) == [
        1,
        2,
        3,
        4,
        6,
        None,
    ]


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    empty_model = train_language_model(no_docs)
    assert score_quality(no_docs, empty_model).isEmpty()
    assert (
        drop_low_quality(
            documents(spark, [generate_text(n, 1 + 9 * n) for n in range(20)]),
            empty_model,
        ).count()
        == 20
    )
