"""Score toxicity with a weighted lexicon, and learn such a lexicon from labelled documents in any language."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count,
    count_if,
    crc32,
    exp,
    explode,
    greatest,
    left,
    length,
    lit,
    log,
    sqrt,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadpace.llm.arrays import rows_to_batch, owners, split_words, slice_text_batches
from roadpace.llm.corpus import broadcast_if_small, map_batches, read_corpus
from roadpace.llm.lexicon import Lexicon, LexiconMatcher, fold
from roadpace.sources.scratch import materialized

MAX_TERMS = 50_000
_STEM_LENGTHS = (4, 5, 6)
_MAX_USES_PER_DOCUMENT = 2
_CANDIDATE_RATIO, _TERM_RATIO = 4, 6
_EXCEPTION_USES, _EXCEPTION_CLEAN_SHARE = 3, 0.9
# Added to every word count so that a single hit cannot give a very short text an extreme density.
_LENGTH_SMOOTHING_WORDS = 50
_PRIOR_PRECISION = np.diag([0.1, 0.01])
_MATCHES_SCHEMA = pa.schema(
    [("n_words", pa.int64()), ("n_hits", pa.int64()), ("weight", pa.float64())]
)
_USES_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in ("term", "with_previous", "with_next")),
        ("toxic", pa.bool_()),
    ]
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` (1 if score >= 0.5), `n_hits` and `n_words` for each input row.

    Only the text affects the score. Null and empty texts get the lowest score, like any text without hits.
    """
    score = 1 / (1 + exp(-lexicon.intercept - lexicon.slope * _sqrt_weight_density()))
    return _compute_match_stats(docs.select("doc_id", "text"), lexicon).select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "n_hits",
        "n_words",
    )


def learn_lexicon(examples: DataFrame, max_terms: int = MAX_TERMS) -> Lexicon:
    """Learn terms, exceptions and score calibration from all distinct rows of `text` and `toxic` (0 or 1).

    Candidates are words and prefixes that are significantly more frequent in toxic text. Their occurrences are then
    deduplicated by neighbouring words, so near-duplicates and shared lines count once. A phrase that is nearly
    always clean becomes an exception, and a term's weight is its log rate ratio excluding the exceptions. The
    lexicon keeps the `max_terms` best-supported terms and exceptions. Rows with a null label are ignored; without
    examples of both classes the lexicon is empty.
    """
    labelled = examples.where(col("toxic").isNotNull()).select(
        (col("toxic") == 1).alias("toxic"), "text"
    )
    with materialized(labelled.distinct()) as deduplicated:
        lexicon = _select_terms(deduplicated, max_terms)
        return _calibrate_lexicon(lexicon, deduplicated) if lexicon.weights else lexicon


def _select_terms(labelled: DataFrame, max_terms: int) -> Lexicon:
    partial_counts = map_batches(
        labelled, _count_words, "term string, in_toxic long, in_clean long"
    )
    with materialized(_sum_term_counts(partial_counts)) as word_counts:
        toxic_total, clean_total, vocab_size = word_counts.agg(
            F.sum("in_toxic"), F.sum("in_clean"), count("*")
        ).first()
        if not (toxic_total and clean_total):
            return Lexicon({})

        def select_top_terms(terms: DataFrame, min_ratio: float) -> DataFrame:
            return _filter_discriminative_terms(
                terms, toxic_total / clean_total, min_ratio, math.log(vocab_size)
            ).limit(max_terms)

        stems = (
            when(length("term") >= n, concat(left("term", lit(n)), lit("*")))
            for n in _STEM_LENGTHS
        )
        terms = word_counts.withColumn(
            "term", explode(array_compact(array("term", *stems)))
        )
        candidates = Lexicon(
            dict(select_top_terms(_sum_term_counts(terms), _CANDIDATE_RATIO).collect())
        )
    with materialized(_find_distinct_uses(labelled, candidates)) as uses:
        exceptions, non_exception_uses = (
            _find_exception_phrases(uses).limit(max_terms),
            uses,
        )
        for bigram_col in ("with_previous", "with_next"):
            non_exception_uses = non_exception_uses.join(
                broadcast(exceptions.toDF(bigram_col)), bigram_col, "left_anti"
            )
        weights = select_top_terms(_sum_term_counts(non_exception_uses), _TERM_RATIO)
        relevant_exceptions = _find_exception_phrases(
            uses.join(broadcast(weights), "term", "left_semi")
        ).take(max_terms)
        return Lexicon(
            dict(weights.collect()), tuple(row.term for row in relevant_exceptions)
        )


def _compute_match_stats(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the `text` column with the match statistics defined in `_MATCHES_SCHEMA`."""

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(lexicon)
        for batch in slice_text_batches(batches):
            stats = []
            for normalized in map(fold, batch["text"].to_pylist()):
                weights = matcher.weights(normalized)
                stats.append(
                    (
                        normalized.count(" ") + bool(normalized),
                        len(weights),
                        sum(weights),
                    )
                )
            yield batch.drop_columns("text").append_column(
                "matches", pa.array(stats, pa.struct(_MATCHES_SCHEMA))
            )

    passthrough = df.drop("text")
    schema = passthrough.withColumn(
        "matches", lit(None).cast(from_arrow_schema(_MATCHES_SCHEMA))
    ).schema
    return map_batches(df, match_batches, schema).select(
        *passthrough.columns, "matches.*"
    )


def _sqrt_weight_density() -> Column:
    return sqrt(
        greatest("weight", lit(0.0)) / (col("n_words") + _LENGTH_SMOOTHING_WORDS)
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(pa.array(map(fold, batch["text"].to_pylist()), pa.string()))
        doc_word_keys, counts = np.unique(
            owners(words.lengths) << 32 | words.ids, return_counts=True
        )
        counts = np.minimum(counts, _MAX_USES_PER_DOCUMENT)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_word_keys >> 32]
        sums = (
            np.bincount(
                doc_word_keys & 0xFFFFFFFF, counts * mask, len(words.vocabulary)
            )
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            [words.vocabulary, *(s.astype(np.int64) for s in sums)],
            ["term", "in_toxic", "in_clean"],
        )


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean")
    )


def _filter_discriminative_terms(
    terms: DataFrame, baseline_odds: float, min_ratio: float, min_llr: float
) -> DataFrame:
    """Filter terms by minimum smoothed rate ratio and log-likelihood ratio (LLR), and sort by descending LLR."""
    toxic_count = col("in_toxic")
    clean_count = col("in_clean")
    rate_ratio = (toxic_count + baseline_odds) / (clean_count + 1) / baseline_odds
    expected_clean = (toxic_count + clean_count) / (1 + baseline_odds)
    llr = sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in (
            (toxic_count, expected_clean * baseline_odds),
            (clean_count, expected_clean),
        )
    )
    selected = terms.where((rate_ratio >= min_ratio) & (llr >= min_llr))
    return selected.orderBy(llr.desc(), "term").select("term", log(rate_ratio))


def _find_distinct_uses(labelled: DataFrame, candidates: Lexicon) -> DataFrame:
    def extract_uses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(candidates)
        for batch in slice_text_batches(batches):
            texts = zip(
                map(fold, batch["text"].to_pylist()),
                batch["toxic"].to_pylist(),
                strict=True,
            )
            uses = {
                (term, *_context_bigrams(text, pos), is_toxic)
                for text, is_toxic in texts
                for pos, term in matcher.hits(text)
            }
            yield rows_to_batch(list(uses), _USES_SCHEMA)

    uses = map_batches(
        labelled, extract_uses, from_arrow_schema(_USES_SCHEMA)
    ).distinct()
    return uses.withColumns(
        {
            "in_toxic": col("toxic").cast("long"),
            "in_clean": (~col("toxic")).cast("long"),
        }
    )


def _context_bigrams(text: str, start: int) -> tuple[str | None, str | None]:
    """Return the left and right bigrams of the word at `start` in normalized text, with None at a text boundary."""

    def find_word_end(pos: int) -> int:
        return end if (end := text.find(" ", pos)) >= 0 else len(text)

    end = find_word_end(start)
    left_bigram = text[text.rfind(" ", 0, start - 1) + 1 : end] if start else None
    return left_bigram, (
        text[start : find_word_end(end + 1)] if end < len(text) else None
    )


def _find_exception_phrases(uses: DataFrame) -> DataFrame:
    phrase = explode(array_compact(array("with_previous", "with_next")))
    phrase_counts = _sum_term_counts(
        uses.drop("term").distinct().withColumn("term", phrase)
    )
    clean_count = col("in_clean")
    is_exception = (clean_count >= _EXCEPTION_USES) & (
        clean_count >= _EXCEPTION_CLEAN_SHARE * (clean_count + col("in_toxic"))
    )
    return (
        phrase_counts.where(is_exception)
        .orderBy(clean_count.desc(), "term")
        .select("term")
    )


def _calibrate_lexicon(lexicon: Lexicon, labelled: DataFrame) -> Lexicon:
    """Fit intercept and slope by Newton's method to a histogram of all examples, with the defaults as a weak prior."""
    bins = (
        _compute_match_stats(labelled, lexicon)
        .groupBy(F.round(_sqrt_weight_density(), 3))
        .agg(count("*"), count_if("toxic"))
    )
    density, n_total, n_toxic = np.array(sorted(bins.collect())).T
    features = np.column_stack([np.ones_like(density), density])
    prior = np.array([lexicon.intercept, lexicon.slope])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = features.T @ (n_toxic - n_total * probs) - _PRIOR_PRECISION @ (
            coefs - prior
        )
        coefs += np.linalg.solve(
            features.T * (n_total * probs * (1 - probs)) @ features + _PRIOR_PRECISION,
            gradient,
        )
    return replace(lexicon, intercept=float(coefs[0]), slope=float(coefs[1]))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a lexicon and score every document. About 20% of IDs are `held_out`, and their labels are never used."""
    docs = read_corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = (
        read_corpus(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", "toxic")
    )
    lexicon = learn_lexicon(
        docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_hits"
    )
