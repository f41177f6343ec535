"""Filter out documents whose perplexity under a model of trusted text is far above the norm for their language.

Texts are split into two folds by hash, and each is scored by the model trained on the other fold. Trusted documents
can therefore be part of the corpus without being scored by a model that was trained on them.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    octet_length,
    percentile,
    sqrt,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from roadpace.llm.arrays import Words, owners, segment_sums, run_offsets, split_words
from roadpace.llm.corpus import (
    broadcast_if_small,
    document_key,
    read_corpus,
    text_or_empty,
    drop_rejected,
)
from roadpace.llm.count_join import EncodedDocuments, compute_log_probabilities
from roadpace.llm.kneser_ney import (
    FIRST_KIND,
    UNITS_PER_NAT,
    NgramEncoder,
    KneserNey,
    estimate,
    merge_fold_models,
    encode_tokens,
)
from roadpace.sources.scratch import materialize

# Every word in the trusted text has its own counts. An out-of-vocabulary (OOV) word is treated as one of a million
# unseen words with the same shape.
_SHAPE_PREDICATES = (
    pc.utf8_is_digit,
    pc.utf8_is_lower,
    pc.utf8_is_title,
    pc.utf8_is_upper,
    pc.utf8_is_alnum,
)
_OOV_VOCABULARY_SIZE = 1_000_000
_SYMBOLS = FIRST_KIND + len(_SHAPE_PREDICATES)
# An n-gram model cannot detect long runs of one word, so the fifth and later consecutive occurrences are replaced
# with a special repetition token.
_STUCK, _STUCK_AFTER = _SYMBOLS + 1, 4
_STUCK_WORD_UNITS = round(-math.log(_OOV_VOCABULARY_SIZE) * UNITS_PER_NAT)
_MIN_MARGIN = math.log(2)
# Margin calibration: the quantile of trusted scores, the minimum document count, and the headroom multiplier.
_TRUSTED_QUANTILE = 0.99
_MIN_TRUSTED = 100
_TRUSTED_ROOM = 2
# N-gram counts take several times the space of their text, so above this size the folds are trained sequentially.
_TEXT_BYTES_AT_ONCE = 16 << 20


def train_language_model(
    trusted: DataFrame, order: int = 3, *, min_count: int = 1
) -> KneserNey:
    """Train a Kneser-Ney model on all trusted `text`. Rare words and n-grams are pruned only if `min_count` > 1."""
    encoder = NgramEncoder(order)

    def extract_ngrams(batch: pa.RecordBatch) -> list[np.ndarray]:
        encoded = encode(batch)
        return encoder.of_texts(encoded.tokens, encoded.lengths, encoded.folds)

    def fit_folds(*folds: int) -> KneserNey:
        n_bytes = sum(fold_bytes.get(fold, 0) for fold in folds)
        return estimate(
            texts.filter(col("fold").isin(*folds)),
            n_bytes,
            extract_ngrams,
            encoder,
            oov_sizes,
            min_count,
        )

    texts = trusted.select("text", _fold_id().alias("fold"))
    oov_sizes = dict.fromkeys(range(FIRST_KIND, _STUCK), _OOV_VOCABULARY_SIZE) | {
        _STUCK: 0
    }
    fold_bytes = dict(
        texts.groupBy("fold").agg(F.sum(octet_length(text_or_empty()))).collect()
    )
    return (
        fit_folds(0, 1)
        if sum(fold_bytes.values()) <= _TEXT_BYTES_AT_ONCE
        else merge_fold_models(fit_folds(0), fit_folds(1))
    )


def score_quality(
    docs: DataFrame,
    model: KneserNey,
    tolerance: float = 8.0,
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return `key`, `doc_id`, `lang`, `n_tokens`, `perplexity`, `threshold` and `kept` for each input row.

    The threshold is derived from each language's log-perplexity quartiles, with duplicates counted once. Its margin
    above the median is `tolerance` times the distance to the nearer quartile, which is robust to large amounts of
    junk or near-duplicates. The threshold is at least twice the median perplexity. A mean over fewer tokens has higher
    variance, so for documents shorter than the median the margin scales with the square root of the length ratio.

    `trusted` holds the `doc_id` of known-good documents. For a language with at least 100 of them, the margin is
    capped at twice the value needed to keep 99% of them, based on their out-of-fold scores.

    A null `lang` is treated as a separate language. A text without tokens has null perplexity and is rejected. Rows
    that share a `doc_id` are scored as one document. Without trusted text, all documents with tokens are kept.
    """
    texts = docs.select(
        document_key().alias("key"), "text", (1 - _fold_id()).alias("fold")
    )
    log_probs = compute_log_probabilities(texts, model, encode)
    n_tokens = col("n_tokens")
    log_perplexity = when(
        n_tokens > 0, -col("log_probability") / UNITS_PER_NAT / n_tokens
    )
    scores = materialize(
        log_probs.select("key", "n_tokens", log_perplexity.alias("nats"))
    )
    scored = materialize(
        docs.select(document_key().alias("key"), "doc_id", "lang").join(scores, "key")
    )
    thresholds = materialize(_compute_language_thresholds(scored, tolerance))
    if trusted is not None:
        thresholds = materialize(
            _calibrate_thresholds(
                thresholds, scored.join(trusted.select("doc_id"), "doc_id", "left_semi")
            )
        )
    log_threshold = col("median") + col("margin") * _short_text_margin_factor()
    return _join_thresholds(scored, thresholds).select(
        "key",
        "doc_id",
        "lang",
        "n_tokens",
        exp("nats").alias("perplexity"),
        exp(log_threshold).alias("threshold"),
        coalesce(col("nats") <= log_threshold, lit(False)).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    model: KneserNey,
    tolerance: float = 8.0,
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `docs` that pass `score_quality`, unchanged.

    Rows that share a `doc_id` are kept or dropped together.
    """
    return drop_rejected(
        docs, score_quality(docs, model, tolerance, trusted).filter(~col("kept"))
    )


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `doc_id` and `text` of documents that have a label with `quality` 1."""
    trusted_ids = broadcast_if_small(
        labels.filter(col("quality") == 1).select("doc_id")
    )
    return docs.select("doc_id", "text").join(trusted_ids, "doc_id", "left_semi")


def _compute_language_thresholds(scored: DataFrame, tolerance: float) -> DataFrame:
    """Compute the median token count, median log-perplexity and margin for each language.

    Log values are rounded to bound the size of the histogram needed for exact quantiles.
    """
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    return (
        scored.filter(col("n_tokens") > 0)
        .select(col("lang").alias("language"), "n_tokens", "nats")
        .distinct()
        .groupBy("language")
        .agg(
            percentile(F.round("nats", 3), [0.25, 0.5, 0.75]).alias("quartiles"),
            exp(F.median(F.round(log("n_tokens"), 2))).alias("usual_tokens"),
        )
        .select(
            "language",
            "usual_tokens",
            median.alias("median"),
            greatest(
                tolerance * least(median - q1, q3 - median), lit(_MIN_MARGIN)
            ).alias("margin"),
        )
    )


def _calibrate_thresholds(thresholds: DataFrame, trusted: DataFrame) -> DataFrame:
    """Cap each language's margin based on the scores of its `trusted` documents."""
    required_margin = F.round(
        (col("nats") - col("median")) / _short_text_margin_factor(), 3
    )
    max_margin = greatest(
        _TRUSTED_ROOM * percentile(required_margin, _TRUSTED_QUANTILE), lit(_MIN_MARGIN)
    )
    margin_caps = (
        _join_thresholds(
            trusted.filter(col("n_tokens") > 0)
            .select("lang", "n_tokens", "nats")
            .distinct(),
            thresholds,
        )
        .groupBy("language", "usual_tokens", "median")
        .agg(when(count("*") >= _MIN_TRUSTED, max_margin).alias("margin"))
    )
    return (
        thresholds.union(margin_caps)
        .groupBy("language", "usual_tokens", "median")
        .agg(F.min("margin").alias("margin"))
    )


def _join_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    return scored.join(
        broadcast_if_small(thresholds), col("lang").eqNullSafe(col("language")), "left"
    )


def _short_text_margin_factor() -> Column:
    return sqrt(greatest(try_divide("usual_tokens", "n_tokens"), lit(1.0)))


def encode(batch: pa.RecordBatch) -> EncodedDocuments:
    """Encode a batch of `text` and `fold` rows as language model tokens."""
    words = _tokenize(batch["text"])
    shape_masks = [
        predicate(words.vocabulary).to_numpy(zero_copy_only=False)
        for predicate in _SHAPE_PREDICATES
    ]
    shapes = np.select(shape_masks, range(FIRST_KIND, _SYMBOLS), _SYMBOLS)
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))
    tokens = encode_tokens(shapes, hashes.view(np.int64))[words.ids]
    runs = run_offsets(owners(words.lengths) << 32 | words.ids)
    is_excess_repeat = (
        np.arange(len(tokens)) - np.repeat(runs[:-1], np.diff(runs)) >= _STUCK_AFTER
    )
    tokens[is_excess_repeat] = encode_tokens(_STUCK)
    repetition_penalties = (
        segment_sums(is_excess_repeat, words.offsets) * _STUCK_WORD_UNITS
    )
    return EncodedDocuments(
        tokens, words.lengths, batch["fold"].to_numpy(), repetition_penalties
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into alphanumeric runs and runs of other non-whitespace characters."""
    words = split_words(texts)
    return words.respelled(
        pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM\pN]+", r" \0 ")
    )


def _fold_id() -> Column:
    return xxhash64(text_or_empty()).bitwiseAND(1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, using a model trained on documents labelled high quality."""
    docs = read_corpus(spark, data_dir)
    trusted = select_trusted_documents(docs, read_corpus(spark, data_dir, "labels"))
    return score_quality(docs, train_language_model(trusted), trusted=trusted).drop(
        "key"
    )
