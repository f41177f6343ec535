"""Join per-document n-gram counts with a model that is too large for a single task.

A bounded set of frequent n-grams is shipped in the task closure and summed map-side to avoid hot keys. All other
n-grams, including rare unigrams, are routed to a shard by key for lookup. Each shard's task reads its own model
file, so the model is never shuffled, and emits one partial sum per document.

Each word in the corpus needs one or two lookups. Folds are processed sequentially, and for a large model each fold's
documents are split into several passes, so only one pass's lookups are on disk at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from roadpace.llm.arrays import (
    Groups,
    lengths_to_offsets,
    owners,
    segment_sums,
    run_offsets,
    splitmix64,
    slice_text_batches,
)
from roadpace.llm.corpus import Batches, map_batches
from roadpace.llm.kneser_ney import CLASS_MASK, KneserNey, assign_shards, suffix_keys
from roadpace.llm.parcels import (
    MESSAGE_SCHEMA,
    ShardMessage,
    group_by_kind,
    map_shards,
    split_by_shard,
    coalesce_tables,
    serialize_messages,
    read_parquet_file,
)
from roadpace.sources.scratch import materialize

FREQUENT_GRAMS_PER_ORDER = 1 << 20
# Each pass rereads the documents and its fold's weights, so cap the number of passes.
_SMALL_MODEL_TOKENS = 3_000_000
_MAX_TURNS_PER_FOLD = 5
# Message kinds, with columns (document, n-gram, count) and (document, weight, tokens) respectively.
_COUNTS, _SUMS = range(2)


@dataclass(frozen=True)
class EncodedDocuments:
    """A batch of model input: concatenated `tokens`, plus each document's length, fold and extra log-probability."""

    tokens: np.ndarray
    lengths: np.ndarray
    folds: np.ndarray
    extra: np.ndarray


def compute_log_probabilities(
    docs: DataFrame,
    model: KneserNey,
    encode: Callable[[pa.RecordBatch], EncodedDocuments],
) -> DataFrame:
    """Compute `n_tokens` and `log_probability` (in model units) per `key`. `docs` needs `key`, `text` and `fold`."""
    num_passes = min(
        model.n_tokens // (_SMALL_MODEL_TOKENS + 1) + 1, _MAX_TURNS_PER_FOLD
    )
    is_frequent = col("occurrences") > model.n_tokens // FREQUENT_GRAMS_PER_ORDER + 1
    frequent_weights = _columns(
        model.weights.where(is_frequent).select("gram", "weight").toArrow()
    )
    buckets = [
        docs.where(pmod(xxhash64("key"), lit(num_passes)) == pass_index)
        for pass_index in range(num_passes)
    ]
    partial_scores = [
        materialize(
            _score_fold(
                bucket,
                model,
                encode,
                fold,
                frequent_weights[:, frequent_weights[0] & 1 == fold],
            )
        )
        for fold in (0, 1)
        for bucket in buckets
    ]
    sum_exprs = (F.sum(name).alias(name) for name in partial_scores[0].columns[1:])
    return reduce(DataFrame.union, partial_scores).groupBy("key").agg(*sum_exprs)


def _score_fold(
    docs: DataFrame,
    model: KneserNey,
    encode: Callable[[pa.RecordBatch], EncodedDocuments],
    fold: int,
    frequent_weights: np.ndarray,
) -> DataFrame:
    gram_encoder = model.code
    floors = np.array(model.floors)
    shard_files = model.files[fold]
    num_shards = len(shard_files)

    def emit_counts(batches: Batches) -> Batches:
        frequent_lookup = _WeightLookup(frequent_weights)
        for batch in slice_text_batches(batches):
            keys = batch["key"].to_numpy()
            encoded = encode(batch)
            columns = gram_encoder.of_texts(
                encoded.tokens, encoded.lengths, encoded.folds
            )
            offsets = lengths_to_offsets(encoded.lengths + 2)
            doc_indices = owners(encoded.lengths + 2)
            local_sums = encoded.extra + segment_sums(
                floors[columns[0] & CLASS_MASK], offsets
            )
            unmatched_doc_indices, unmatched_grams = [], []
            for grams in suffix_keys(columns):
                weights, is_missing = frequent_lookup.look_up(grams)
                local_sums += segment_sums(weights, offsets)
                unmatched_doc_indices.append(doc_indices.compress(is_missing))
                unmatched_grams.append(grams.compress(is_missing))
            sums_message = ShardMessage(
                int(_hash_partition(keys, num_shards)[0]),
                _SUMS,
                [keys, local_sums, encoded.lengths],
            )
            yield from serialize_messages(
                [
                    sums_message,
                    *_build_count_messages(
                        keys,
                        np.concatenate(unmatched_doc_indices),
                        np.concatenate(unmatched_grams),
                        num_shards,
                    ),
                ]
            )

    def score_shard(shard: int, parcels: Iterable[ShardMessage]) -> Batches:
        shard_weights = (
            _columns(read_parquet_file(shard_files[shard], ["gram", "weight"]))
            if shard_files[shard]
            else np.empty((2, 0), np.int64)
        )
        shard_lookup = _WeightLookup(shard_weights)
        for kind, messages in group_by_kind(parcels):
            for table in coalesce_tables(message.columns for message in messages):
                partial_sums = shard_lookup.sums(*table) if kind == _COUNTS else table
                target_shards = _hash_partition(partial_sums[0], num_shards)
                order = np.argsort(target_shards, kind="stable")
                yield from serialize_messages(
                    split_by_shard(
                        target_shards[order],
                        _SUMS,
                        [column[order] for column in partial_sums],
                    )
                )

    counts = map_batches(docs.where(col("fold") == fold), emit_counts, MESSAGE_SCHEMA)
    return (
        map_shards(
            map_shards(counts, num_shards, score_shard, MESSAGE_SCHEMA),
            num_shards,
            _aggregate_partial_sums,
            "key long, weight long, tokens long",
        )
        .groupBy("key")
        .agg(
            F.sum("tokens").alias("n_tokens"), F.sum("weight").alias("log_probability")
        )
    )


class _WeightLookup:
    """In-memory lookup table for a subset of the model's n-gram weights."""

    def __init__(self, table: np.ndarray) -> None:
        self._grams = pd.Index(table[0])
        # Missing n-grams get index -1, which selects this trailing zero.
        self._weights = np.append(table[1], 0)

    def look_up(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's weight and a mask of the n-grams that were not found."""
        indices = self._grams.get_indexer(grams)
        return self._weights[indices], indices < 0

    def sums(
        self, keys: np.ndarray, grams: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sum n-gram weights, multiplied by their counts, over each run of equal keys."""
        offsets = run_offsets(keys)
        totals = segment_sums(self.look_up(grams)[0] * counts, offsets)
        return keys[offsets[:-1]], totals, 0 * totals


def _columns(table: pa.Table) -> np.ndarray:
    return np.stack([column.to_numpy() for column in table.columns])


def _hash_partition(values: np.ndarray, num_shards: int) -> np.ndarray:
    return (splitmix64(values) % np.uint64(num_shards)).view(np.int64)


def _build_count_messages(
    keys: np.ndarray, doc_indices: np.ndarray, grams: np.ndarray, num_shards: int
) -> Iterator[ShardMessage]:
    """Count n-grams per document and emit one message per shard. `doc_indices` indexes into `keys`.

    The sort key packs each row's shard, document index, some n-gram bits and row position into one integer. If two
    n-grams collide on those bits, a count may be split across rows, but the total is unchanged.
    """
    position_mask = (1 << len(grams).bit_length()) - 1
    shard_doc_keys = assign_shards(grams, num_shards) * len(keys) + doc_indices
    order = (
        np.sort(
            shard_doc_keys << 32
            | grams & 0xFFFFFFFF & ~position_mask
            | np.arange(len(grams))
        )
        & position_mask
    )
    doc_indices = doc_indices[order]
    grams = grams[order]
    is_run_start = np.ones(len(grams), bool)
    is_run_start[1:] = (grams[1:] != grams[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts = np.flatnonzero(is_run_start)
    columns = [
        keys[doc_indices[starts]],
        grams[starts],
        np.diff(starts, append=len(grams)),
    ]
    return split_by_shard(assign_shards(columns[1], num_shards), _COUNTS, columns)


def _aggregate_partial_sums(shard: int, parcels: Iterable[ShardMessage]) -> Batches:
    for keys, *partial_sums in coalesce_tables(message.columns for message in parcels):
        doc_groups = Groups(keys)
        yield pa.record_batch(
            [doc_groups.keys, *map(doc_groups.sums, partial_sums)],
            ["key", "weight", "tokens"],
        )
