"""Estimate interpolated modified Kneser-Ney models (Chen and Goodman, 1998) in shards, with three shuffles.

The result is a table of additive weights. An n-gram's weight is the log ratio of its probability to its backed-off
probability, plus the log of its own backoff weight as a context. Summed over all n-grams of a text, these terms
telescope to the text's log-probability, so scoring is a single join of n-gram counts with this table.

The vocabulary is open. Tokens and n-grams are 64-bit hashes, so no word list is needed. The lowest bit of each hash
is its fold; the two folds are independent models that are estimated in the same pass.

N-grams are sharded by their last two tokens, which co-locates them with their suffixes. The first shuffle counts the
n-grams in each shard. Only contexts and unigrams span shards: the second shuffle aggregates their subtotals, at most
one per shard, and the third returns the totals to the originating shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from roadpace.llm.arrays import (
    Groups,
    rows_to_batch,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    slice_text_batches,
)
from roadpace.llm.corpus import Batches, map_batches, get_shuffle_partitions
from roadpace.llm.parcels import (
    MESSAGE_SCHEMA,
    ShardMessage,
    group_by_kind,
    map_shards,
    split_by_shard,
    coalesce_tables,
    deserialize_messages,
    serialize_messages,
    read_parquet_file,
    write_parquet_file,
)
from roadpace.sources.folders import Folder, ManagedFolder
from roadpace.sources.scratch import (
    materialized,
    get_shared_folder,
    create_scratch_folder,
)

# There are 16 token kinds. Kinds from `FIRST_KIND` up are defined by the caller.
START, END, FIRST_KIND = range(3)
# Weights are fixed-point integers at this scale, so sums do not depend on summation order.
UNITS_PER_NAT = 4096
# A token's low bits are its class, which encodes its kind and fold.
_CLASS_BITS = 5
CLASS_MASK = (1 << _CLASS_BITS) - 1
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Large models are written in sequential parts, and each part's counts are deleted as soon as its weights are written.
_GRAMS_PER_PART, _MAX_PARTS = 6_000_000, 6
_TEXT_BYTES_PER_SHARD = 4 << 20
# A key's high bits determine its shard. They depend on at most the n-gram's last two tokens.
_SHARD_BITS = 16
_SHARD_MASK = -1 << 64 - _SHARD_BITS
_SEED = 0x1E3779B97F4A7C15
# All other messages use the n-gram length as their kind, negated for totals that stay on the owning shard.
_GRAMS_KIND = _CENSUS = 0
# Count statistics per length and class: the total count, then the number of n-grams with count 1, 2, 3, 4 and 5+.
_CENSUS_COLUMNS = 6
_FILES_SCHEMA = pa.schema(
    {"shard": pa.int32(), "file": pa.string(), "grams": pa.int64()}
)
_WEIGHTS_SCHEMA = pa.schema(
    {"gram": pa.int64(), "weight": pa.int64(), "occurrences": pa.int64()}
)
_WEIGHT_ENCODINGS = {
    "use_dictionary": ["occurrences"],
    "column_encoding": dict.fromkeys(["gram", "weight"], "DELTA_BINARY_PACKED"),
}


def encode_tokens(
    kinds: np.ndarray | int, hashes: np.ndarray | int = 0
) -> np.ndarray | int:
    """Pack word kinds and hashes into tokens, leaving the fold bit unset."""
    return hashes << _CLASS_BITS | kinds << 1


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes n-grams as `order` token columns, last token first."""

    order: int

    def of_texts(
        self, tokens: np.ndarray, lengths: np.ndarray, folds: np.ndarray
    ) -> list[np.ndarray]:
        """Return `length + 2` n-grams per text.

        One contains only start markers, one ends in each token, and one ends in the end marker.
        """
        offsets = lengths_to_offsets(lengths + self.order + 1)
        padded = np.full(offsets[-1], encode_tokens(START))
        padded[concat_ranges(offsets[:-1] + self.order, lengths)] = tokens
        padded[offsets[1:] - 1] = encode_tokens(END)
        padded |= np.repeat(folds, np.diff(offsets))
        end_positions = concat_ranges(offsets[:-1] + self.order - 1, lengths + 2)
        return [padded[end_positions - lag] for lag in range(self.order)]


def suffix_keys(grams: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the lookup keys of the n-grams' suffixes, shortest first. A unigram's key is the token itself."""
    yield grams[0]
    state = splitmix64(grams[0] + _SEED).view(np.int64)
    folds = grams[0] & 1
    for length, tokens in enumerate(grams[1:], 2):
        state = splitmix64(state + tokens).view(np.int64)
        if length == 2:
            shard_and_fold_bits = state & _SHARD_MASK | folds
        yield state & ~(_SHARD_MASK | 1) | shard_and_fold_bits


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each key. Keys are range-partitioned, so shard ids follow key order."""
    return (
        (keys >> 64 - _SHARD_BITS) + (1 << _SHARD_BITS - 1)
    ) * n_shards >> _SHARD_BITS


@dataclass(frozen=True)
class KneserNey:
    """A Kneser-Ney model trained on `n_tokens` tokens.

    `weights` holds each `gram` with its `weight` and its `occurrences` in the training text.
    In addition to the weights, each token adds its class's `floors` entry to the score (0 for the start marker).
    `files` holds the weights file for each fold and shard, or None for an empty shard.
    """

    code: NgramEncoder
    weights: DataFrame
    floors: tuple[int, ...]
    n_tokens: int
    files: tuple[Sequence[str | None], Sequence[str | None]]


def estimate(
    texts: DataFrame,
    size: int,
    extract_ngrams: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    encoder: NgramEncoder,
    unseen_by_kind: Mapping[int, int],
    min_count: int,
) -> KneserNey:
    """Estimate a model from rows containing about `size` bytes of `text` in total.

    `extract_ngrams` converts a batch to the encoder's token columns. `unseen_by_kind` maps each token kind to its
    assumed number of out-of-vocabulary tokens. Highest-order n-grams that occur fewer than `min_count` times are
    pruned and their probability mass goes to the backoff. They still contribute to the discounts and lower orders.
    """
    spark = texts.sparkSession
    min_shards = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    n_shards = min(
        max(min_shards, math.ceil(size / _TEXT_BYTES_PER_SHARD)), 1 << _SHARD_BITS
    )
    model_folder = Folder(spark, create_scratch_folder(spark, "model")).address()

    def emit_ngrams(batches: Batches) -> Batches:
        for tokens in coalesce_tables(map(extract_ngrams, slice_text_batches(batches))):
            yield from serialize_messages(_build_ngram_messages(tokens, n_shards))

    def write_counts(shard: int, messages: Iterable[ShardMessage]) -> Batches:
        grams = np.empty((encoder.order + 1, 0), np.int64)
        for chunk in coalesce_tables(
            _dictionary_decode(*message.columns) for message in messages
        ):
            _, grams = _aggregate_ngram_counts(np.hstack([grams, chunk]))
        table = pa.Table.from_batches(
            serialize_messages(
                [ShardMessage(shard, _GRAMS_KIND, _dictionary_encode(grams))]
            )
        )
        file = write_parquet_file(
            f"{counts_folder}/{shard}",
            table,
            use_dictionary=False,
            write_statistics=False,
        )
        yield rows_to_batch([(shard, file, grams.shape[1])], _FILES_SCHEMA)

    def emit_subtotals(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            yield from serialize_messages(
                _build_subtotal_messages(
                    shard,
                    _load_ngram_levels(count_files.get(shard), min_count),
                    n_shards,
                )
            )

    def emit_totals(shard: int, messages: Iterable[ShardMessage]) -> Batches:
        return serialize_messages(_totals(shard, messages, encoder.order))

    def write_weights(shard: int, messages: Iterable[ShardMessage]) -> Batches:
        totals_by_kind = {
            kind: np.hstack([message.columns for message in group])
            for kind, group in group_by_kind(messages)
        }
        keys, weights, occurrences = np.hstack(
            [
                *_terms(
                    _load_ngram_levels(count_files.get(shard), min_count),
                    totals_by_kind,
                    smoothing,
                )
            ]
        )
        grams = Groups(keys)
        table = pa.table(
            [grams.keys, grams.sums(weights), grams.maxima(occurrences)],
            schema=_WEIGHTS_SCHEMA,
        )
        yield rows_to_batch(
            [
                (
                    shard,
                    write_parquet_file(model_folder, table, **_WEIGHT_ENCODINGS),
                    len(table),
                )
            ],
            _FILES_SCHEMA,
        )

    with ExitStack() as stack:
        temp_folder = ManagedFolder(get_shared_folder(spark), "counts")
        stack.callback(temp_folder.remove)
        counts_folder = temp_folder.address()
        count_manifest = _files(
            map_batches(texts, emit_ngrams, MESSAGE_SCHEMA), n_shards, write_counts
        )
        count_files = {row.shard: row.file for row in count_manifest}
        subtotals = map_batches(
            spark.range(n_shards, numPartitions=n_shards),
            emit_subtotals,
            MESSAGE_SCHEMA,
        )
        totals = stack.enter_context(
            materialized(map_shards(subtotals, n_shards, emit_totals, MESSAGE_SCHEMA))
        )
        is_count_stats = col("kind") == _CENSUS
        smoothing = _SmoothingParams(
            deserialize_messages(totals.where(is_count_stats).toArrow().to_batches()),
            encoder.order,
            {END: 0, **unseen_by_kind},
        )
        n_parts = min(
            sum(row.grams for row in count_manifest) // _GRAMS_PER_PART + 1, _MAX_PARTS
        )
        files = [None] * n_shards
        for part in range(n_parts):
            for row in _files(
                totals.where(~is_count_stats & (col("shard") % n_parts == part)),
                n_shards,
                write_weights,
            ):
                files[row.shard] = row.file
            for shard in range(part, n_shards, n_parts):
                temp_folder.remove_entry(str(shard))

    weights = spark.read.schema(from_arrow_schema(_WEIGHTS_SCHEMA)).parquet(
        *filter(None, files)
    )
    return KneserNey(
        encoder, weights, smoothing.floors(), smoothing.n_tokens, (files, files)
    )


def merge_fold_models(first: KneserNey, second: KneserNey) -> KneserNey:
    """Merge a model estimated only on fold 0 with one estimated only on fold 1."""
    floors = tuple(
        pair[token_class & 1]
        for token_class, pair in enumerate(
            zip(first.floors, second.floors, strict=True)
        )
    )
    files = first.files[0], second.files[1]
    return KneserNey(
        first.code,
        first.weights.union(second.weights),
        floors,
        first.n_tokens + second.n_tokens,
        files,
    )


@dataclass(frozen=True)
class _NgramLevel:
    """A shard's n-grams of one length, sorted by key. `kept` marks those that are not pruned."""

    tokens: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    occurrences: np.ndarray
    kept: np.ndarray
    by_suffix: Groups | None

    def by_context(self) -> Groups:
        return Groups(_keys(self.tokens[1:]))


class _SmoothingParams:
    """Discounts and the base distribution for unigram backoff, derived from the count statistics of all shards."""

    def __init__(
        self,
        stats_messages: Iterable[ShardMessage],
        order: int,
        unseen_by_kind: Mapping[int, int],
    ) -> None:
        count_stats = np.zeros((order, CLASS_MASK + 1, _CENSUS_COLUMNS), np.int64)
        for message in stats_messages:
            count_stats += message.columns[0].reshape(count_stats.shape)
        by_fold = count_stats.reshape(order, -1, 2, _CENSUS_COLUMNS).sum(axis=1)
        self.n_tokens = int(by_fold[-1, :, 0].sum())
        self._discounts = np.array(
            [[_discounts(n[:5].tolist()) for n in level] for level in by_fold]
        )
        self._base = np.array(
            _base_probabilities(
                count_stats[0, :, 1:].sum(axis=1).tolist(), unseen_by_kind
            )
        )
        self._totals, n1, n2, *n3_plus = by_fold[0].T
        context_stats = [np.maximum(self._totals, 1), 0, n1, n2, sum(n3_plus)]
        self._backoffs = np.where(
            self._totals > 0, self.backoffs(1, np.arange(2), context_stats), 1
        )

    def backoffs(
        self, length: int, contexts: np.ndarray, context_stats: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return each context's backoff weight: the fraction of its total count freed by discounting and pruning.

        `context_stats` holds the summed `_context_contributions` of each context's n-grams.
        """
        total, pruned, *counts_of_counts = context_stats
        return (
            pruned
            + sum(
                n * self._discounts[length - 1, :, k][contexts & 1]
                for k, n in enumerate(counts_of_counts)
            )
        ) / total

    def interpolated(
        self,
        length: int,
        keys: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        backoffs: np.ndarray,
        lower: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram probabilities and weights, interpolated with the lower-order probabilities `lower`."""
        scaled_probs = (
            counts - self._discounts[length - 1, keys & 1, np.minimum(counts, 3) - 1]
        ) / totals / backoffs + lower
        return backoffs * scaled_probs, _to_log_units(scaled_probs / lower)

    def of_tokens(
        self, tokens: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unigram probabilities and weights, interpolated with the base distribution."""
        folds = tokens & 1
        lower = self._base[tokens & CLASS_MASK]
        return self.interpolated(
            1, tokens, counts, self._totals[folds], self._backoffs[folds], lower
        )

    def floors(self) -> tuple[int, ...]:
        """Return the log-probability of an unseen token of each class."""
        probs = (
            1 if token_class >> 1 == START else self._backoffs[token_class & 1] * prob
            for token_class, prob in enumerate(self._base)
        )
        return tuple(round(math.log(prob) * UNITS_PER_NAT) for prob in probs)


def _files(
    messages: DataFrame,
    n_shards: int,
    store: Callable[[int, Iterable[ShardMessage]], Batches],
) -> list[Row]:
    """Write one file per shard and collect the file list. Materializing the list frees the shuffle storage."""
    with materialized(
        map_shards(messages, n_shards, store, from_arrow_schema(_FILES_SCHEMA))
    ) as files:
        return files.collect()


def _keys(grams: Sequence[np.ndarray]) -> np.ndarray:
    *_, keys = suffix_keys(grams)
    return keys


def _aggregate_ngram_counts(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts per n-gram, given token columns and a count column. Return the sorted keys and aggregated columns."""
    groups = Groups(_keys(grams[:-1]))
    return groups.keys, np.vstack(
        [grams[:-1].take(groups.member, axis=1), groups.sums(grams[-1])]
    )


def _build_ngram_messages(
    tokens: Sequence[np.ndarray], n_shards: int
) -> Iterator[ShardMessage]:
    """Yield n-gram counts by shard, skipping n-grams that end in the start marker, which is never predicted."""
    keys, grams = _aggregate_ngram_counts(
        np.stack([*tokens, np.ones_like(tokens[0])]).compress(
            tokens[0] >> 1 != START, axis=1
        )
    )
    for message in split_by_shard(assign_shards(keys, n_shards), _GRAMS_KIND, grams):
        yield message._replace(columns=_dictionary_encode(message.columns))


def _dictionary_encode(grams: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Encode counted n-grams as a token vocabulary, indices into that vocabulary, and counts."""
    indices, vocabulary = pd.factorize(np.concatenate(grams[:-1]), sort=True)
    return [vocabulary, indices, grams[-1]]


def _dictionary_decode(
    vocabulary: np.ndarray, indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return np.vstack([vocabulary[indices].reshape(-1, len(counts)), counts])


def _load_ngram_levels(file: str | None, min_count: int) -> list[_NgramLevel]:
    """Load a shard's n-gram counts and derive one level per suffix length, shortest first.

    Suffixes use continuation counts: the number of distinct preceding tokens. Nothing precedes the start marker, so
    n-grams that begin with it keep their raw count. Unigram counts are partial and cover only this shard.
    """
    if file is None:
        return []
    (message,) = deserialize_messages(read_parquet_file(file).to_batches())
    grams = _dictionary_decode(*message.columns)
    tokens, counts = grams[:-1], grams[-1]
    levels = []
    keys = _keys(tokens)
    occurrences = counts
    keep_mask = counts >= min_count
    while len(tokens) > 1:
        suffixes = Groups(_keys(tokens[:-1]))
        levels.insert(
            0, _NgramLevel(tokens, keys, counts, occurrences, keep_mask, suffixes)
        )
        tokens = tokens[:-1].take(suffixes.member, axis=1)
        keys = suffixes.keys
        occurrences = suffixes.sums(occurrences)
        counts = np.where(tokens[-1] >> 1 == START, occurrences, suffixes.sizes)
        keep_mask = counts > 0
    return [_NgramLevel(tokens, keys, counts, occurrences, keep_mask, None), *levels]


def _context_contributions(level: _NgramLevel) -> list[np.ndarray]:
    """Return each n-gram's contribution to its context: count, pruned count and, if unpruned, discount indicators."""
    counts, keep_mask = level.counts, level.kept
    return [
        counts,
        counts * ~keep_mask,
        keep_mask & (counts == 1),
        keep_mask & (counts == 2),
        keep_mask & (counts > 2),
    ]


def _build_count_stats_message(
    shard: int, order: int, length: int, last_tokens: np.ndarray, counts: np.ndarray
) -> ShardMessage:
    count_stats = np.zeros((order, (CLASS_MASK + 1) * _CENSUS_COLUMNS), np.int64)
    class_offsets = (last_tokens & CLASS_MASK) * _CENSUS_COLUMNS
    np.add.at(count_stats[length - 1], class_offsets, counts)
    np.add.at(
        count_stats[length - 1],
        class_offsets + np.minimum(counts, _CENSUS_COLUMNS - 1),
        1,
    )
    return ShardMessage(shard, _CENSUS, [count_stats.ravel()])


def _build_subtotal_messages(
    shard: int, levels: Sequence[_NgramLevel], n_shards: int
) -> Iterator[ShardMessage]:
    """Yield a shard's count statistics, plus its unigram and context subtotals for the shards that own those keys."""
    for length, level in enumerate(levels, 1):
        if length == 1:
            columns = [level.keys, level.counts, level.occurrences]
        else:
            yield _build_count_stats_message(
                shard, len(levels), length, level.tokens[0], level.counts
            )
            contexts = level.by_context()
            columns = [
                contexts.keys,
                *map(contexts.sums, _context_contributions(level)),
            ]
        yield from split_by_shard(
            assign_shards(columns[0], n_shards), length, columns, shard
        )


def _totals(
    shard: int, subtotals: Iterable[ShardMessage], order: int
) -> Iterator[ShardMessage]:
    """Sum subtotals by key. Each sender receives the totals in its own key order, so keys need not be resent."""
    for kind, messages in group_by_kind(subtotals):
        if kind == _CENSUS:
            yield from messages
            continue
        with_sender = [
            [np.full_like(message.columns[0], message.sender), *message.columns]
            for message in messages
        ]
        senders, keys, *columns = np.hstack(with_sender)
        groups = Groups(keys)
        totals, group_ids = [
            groups.sums(column) for column in columns
        ], groups.numbers()
        yield ShardMessage(shard, -kind, [groups.keys, *totals])
        yield from split_by_shard(
            senders, kind, [total[group_ids] for total in totals], shard
        )
        if kind == 1:
            yield _build_count_stats_message(shard, order, 1, groups.keys, totals[0])


def _terms(
    levels: Sequence[_NgramLevel],
    totals: Mapping[int, np.ndarray],
    smoothing: _SmoothingParams,
) -> Iterator[np.ndarray]:
    """Yield key, weight and occurrence columns. A key appears at most once as an n-gram and once as a context."""
    for length in (-kind for kind in totals if kind < 0):
        keys, *sums = totals[-length]
        if length == 1:
            yield np.stack([keys, smoothing.of_tokens(keys, sums[0])[1], sums[1]])
        else:
            backoffs = smoothing.backoffs(length, keys, sums)
            # A context's total is at most its occurrence count, and equals it if the context is all start markers.
            yield np.stack([keys, _to_log_units(backoffs), sums[0]]).compress(
                backoffs < 1, axis=1
            )
    for length, level in enumerate(levels, 1):
        if length == 1:
            probs, _ = smoothing.of_tokens(level.keys, totals[1][0])
            continue
        contexts = level.by_context()
        context_ids = contexts.numbers()
        lower = probs[level.by_suffix.numbers()]
        total = totals[length][0][context_ids]
        backoffs = smoothing.backoffs(length, contexts.keys, totals[length])[
            context_ids
        ]
        probs, weights = smoothing.interpolated(
            length, level.keys, level.counts, total, backoffs, lower
        )
        yield np.stack([level.keys, weights, level.occurrences]).compress(
            level.kept, axis=1
        )


def _base_probabilities(
    distinct_counts: Sequence[int], unseen_by_kind: Mapping[int, int]
) -> list[float]:
    """Return the base probability for unigram backoff, by token class.

    Each kind's share of the distinct tokens is split uniformly among its seen and unseen tokens.
    """
    base_probs = [1.0] * (CLASS_MASK + 1)
    for fold in (0, 1):
        seen_by_kind = {
            kind: distinct_counts[encode_tokens(kind) | fold] for kind in unseen_by_kind
        }
        for kind, n in seen_by_kind.items():
            base_probs[encode_tokens(kind) | fold] = (
                (n + 1)
                / (sum(seen_by_kind.values()) + len(seen_by_kind))
                / max(n + unseen_by_kind[kind], 1)
            )
    return base_probs


def _discounts(n: list[int]) -> list[float]:
    """Estimate Chen and Goodman's discounts from `n[k]`, the number of n-grams with count k.

    Fall back to fixed discounts if any of these numbers is zero or any estimate is not positive.
    """
    if all(n[1:]):
        estimated = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        if min(estimated) > 0:
            return estimated
    return list(_FALLBACK_DISCOUNTS)


def _to_log_units(ratios: np.ndarray) -> np.ndarray:
    return np.rint(np.log(ratios) * UNITS_PER_NAT).astype(np.int64)
