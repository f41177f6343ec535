"""Mix sources to target weights when a document may belong to several of them.

Word counts are aggregated by membership pattern (a document's set of sources), and a minimum-cost flow determines how
many words each pattern contributes to each source. A seeded hash then assigns a pattern's documents to sampling
buckets (the `lot` column), stratified by size class, and each flow takes a range of buckets from every class. This
preserves the length distribution without sorting or grouping the documents themselves: even a heavily skewed source
is only handled as an aggregate.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadpace.llm.arrays import rows_to_batch, lengths_to_offsets
from roadpace.llm.corpus import (
    broadcast_if_small,
    document_key,
    read_corpus,
    word_count,
)
from roadpace.llm.quota_flow import (
    Pattern,
    Source,
    allocate_capped_targets,
    solve_min_cost_flow,
)
from roadpace.sources.scratch import materialize, materialized

SAMPLING_BUCKETS = 4096
MAX_PATTERNS = 100_000
DEFAULT_WEIGHTS = (5, 2, 1)
_DRAWS_SCHEMA = pa.schema(
    [
        ("pattern", pa.string()),
        ("size_class", pa.int32()),
        ("drawn_for", pa.string()),
        ("epoch", pa.int32()),
        ("first_lot", pa.int32()),
        ("last_lot", pa.int32()),
    ]
)
_QUOTAS_SCHEMA = pa.schema(
    [("source", pa.string()), ("source_size", pa.int64()), ("target", pa.float64())]
)


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`.

    `decisions` holds each input row as the struct `row`, its `size` in words, and its `draws`: one (`drawn_for`,
    `epoch`) entry for each time it is sampled. `quotas` holds each `source` with its `source_size` and `target`.
    """

    decisions: DataFrame
    quotas: DataFrame

    def documents(self) -> DataFrame:
        """Return the mixed corpus, one row per draw. `drawn_for` and `epoch` overwrite same-named input columns."""
        sampled = self.decisions.select("row", inline("draws"))
        row = (
            col("row")
            .withField("drawn_for", col("drawn_for"))
            .withField("epoch", col("epoch"))
        )
        return sampled.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    sources: Column | None = None,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample whole documents to reach `fraction` of the total word count, split among sources by weight.

    `sources` is an array of the sources a row belongs to and defaults to just its `source`. Null is treated as a
    regular source. Each document is sampled at most `max_epochs` times, so a target is capped at `max_epochs` times
    its source's size and the excess is redistributed; overlapping sources can still miss their combined target.

    Rows with no words, no sources or only unweighted sources are never sampled. Duplicate rows are each counted and
    are sampled together. The result depends on `seed`, but not on row order or partitioning. Raises `ValueError` if
    there are more than `MAX_PATTERNS` distinct sets of sources.
    """
    source_array = array(col("source")) if sources is None else sources
    bucketed = docs.select(
        struct("*").alias("row"),
        word_count().alias("size"),
        to_json(array_sort(array_distinct(source_array.cast("array<string>")))).alias(
            "pattern"
        ),
        pmod(xxhash64(lit(seed), document_key()), lit(SAMPLING_BUCKETS))
        .cast("int")
        .alias("lot"),
    ).withColumn("size_class", length(F.bin("size")))
    with materialized(
        bucketed.groupBy("pattern", "size_class", "lot").agg(
            F.sum("size").alias("words")
        )
    ) as bucket_sizes:
        patterns = _collect_pattern_sizes(bucket_sizes)
        source_sizes = Counter()
        for pattern, n_words in patterns.values():
            source_sizes.update(dict.fromkeys(pattern, n_words))
        caps = {
            source: max_epochs * n_words for source, n_words in source_sizes.items()
        }
        targets = allocate_capped_targets(
            weights, caps, fraction * sum(n_words for _, n_words in patterns.values())
        )
        flows = solve_min_cost_flow(
            dict(patterns.values()),
            {source: round(n_words) for source, n_words in targets.items()},
            max_epochs,
        )
        bucket_ranges = materialize(
            _build_bucket_ranges(
                bucket_sizes,
                {key: flows[pattern] for key, (pattern, _) in patterns.items()},
            )
        )
    matching_ranges = F.filter(
        "ranges",
        lambda r: col("lot").between(r["first_lot"], r["last_lot"]) & (col("size") > 0),
    )
    draws = coalesce(
        transform(matching_ranges, lambda r: r.dropFields("first_lot", "last_lot")),
        array(),
    )
    decisions = bucketed.join(
        broadcast_if_small(bucket_ranges), ["pattern", "size_class"], "left"
    )
    quotas = pa.table(
        rows_to_batch(
            [(source, source_sizes[source], targets[source]) for source in targets],
            _QUOTAS_SCHEMA,
        )
    )
    return MixResult(
        decisions.select("row", "size", draws.alias("draws")),
        docs.sparkSession.createDataFrame(quotas),
    )


def _collect_pattern_sizes(bucket_sizes: DataFrame) -> dict[str, tuple[Pattern, int]]:
    """Collect each pattern's sources and word count, keyed and sorted by the pattern's JSON string."""
    totals = (
        bucket_sizes.where(col("pattern").isNotNull())
        .groupBy("pattern")
        .agg(F.sum("words").alias("words"))
    )
    rows = _collect_sorted(
        totals.select("pattern", from_json("pattern", "array<string>"), "words"),
        "pattern",
    )
    return {key: (tuple(pattern), n_words) for key, pattern, n_words in rows}


def _collect_sorted(df: DataFrame, column: str) -> list:
    rows = df.orderBy(asc_nulls_last(column)).take(MAX_PATTERNS + 1)
    if len(rows) > MAX_PATTERNS:
        raise ValueError(
            f"more than {MAX_PATTERNS} distinct values of {column}; group the sources more coarsely"
        )
    return rows


def _build_bucket_ranges(
    bucket_sizes: DataFrame, flows: Mapping[str, Mapping[Source, int]]
) -> DataFrame:
    """Return the bucket `ranges` to sample for each pattern and size class.

    A pattern has at most 32 * `SAMPLING_BUCKETS` buckets.
    """

    def allocate_pattern(table: pa.Table) -> pa.Table:
        pattern_key = table["pattern"][0].as_py()
        buckets_by_class = {
            size_class: (
                buckets.values.field("lot").to_numpy(),
                lengths_to_offsets(buckets.values.field("words").to_numpy()),
            )
            for size_class, buckets in zip(
                table["size_class"].to_pylist(), table["lots"], strict=True
            )
        }
        rows = [
            (pattern_key, *allocation)
            for allocation in _allocate_buckets(
                dict(sorted(buckets_by_class.items(), reverse=True)), flows[pattern_key]
            )
        ]
        return pa.table(rows_to_batch(rows, _DRAWS_SCHEMA))

    return (
        bucket_sizes.where(col("pattern").isNotNull() & (col("words") > 0))
        .groupBy("pattern", "size_class")
        .agg(sort_array(collect_list(struct("lot", "words"))).alias("lots"))
        .groupBy("pattern")
        .applyInArrow(allocate_pattern, from_arrow_schema(_DRAWS_SCHEMA))
        .groupBy("pattern", "size_class")
        .agg(
            sort_array(
                collect_list(struct("epoch", "drawn_for", "first_lot", "last_lot"))
            ).alias("ranges")
        )
    )


def _allocate_buckets(
    buckets_by_class: dict[int, tuple[np.ndarray, np.ndarray]],
    flow: Mapping[Source, int],
) -> Iterator[tuple]:
    """Allocate a pattern's buckets to its sources, one epoch at a time.

    `buckets_by_class` holds the bucket ids and cumulative word counts of each size class, longest documents first.
    Each class contributes proportionally to the remaining target, so short documents offset the rounding error of
    long ones.
    """
    total = sum(int(offsets[-1]) for _, offsets in buckets_by_class.values())
    epoch, capacity, cursors = 0, 0, {}
    for source, demand in flow.items():
        while demand > 0:
            if capacity == 0:
                epoch, capacity, cursors = (
                    epoch + 1,
                    total,
                    dict.fromkeys(buckets_by_class, 0),
                )
            target = min(demand, capacity)
            demand = demand - target
            capacity = capacity - target
            available = sum(
                int(offsets[-1] - offsets[cursors[size_class]])
                for size_class, (_, offsets) in buckets_by_class.items()
            )
            for size_class, (bucket_ids, offsets) in buckets_by_class.items():
                start = cursors[size_class]
                cumulative_words = offsets[start:] - offsets[start]
                count = _choose_bucket_count(cumulative_words, target, available)
                if count:
                    yield size_class, source, epoch, int(bucket_ids[start]), int(
                        bucket_ids[start + count - 1]
                    )
                cursors[size_class] += count
                target = target - int(cumulative_words[count])
                available = available - int(cumulative_words[-1])


def _choose_bucket_count(
    cumulative_words: np.ndarray, target: int, available: int
) -> int:
    """Return the number of buckets to take from a size class.

    Prefer counts that keep `target` reachable with the later classes, then the one closest to a proportional share.
    """
    target_error = np.maximum(
        0,
        np.maximum(
            cumulative_words - target,
            target - cumulative_words - (available - cumulative_words[-1]),
        ),
    )
    proportion_error = np.abs(
        cumulative_words - target * (cumulative_words[-1] / max(available, 1))
    )
    return int(np.lexsort((proportion_error, target_error))[0])


def assign_round_robin_weights(
    docs: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS
) -> dict[Source, float]:
    """Assign `weights` round-robin to the distinct `source` values, ordered by code point with null last."""
    source_rows = _collect_sorted(
        docs.select(col("source").cast("string")).distinct(), "source"
    )
    return {
        row.source: weight
        for row, weight in zip(source_rows, cycle(weights), strict=False)
    }


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target, for a mix the same size as the corpus."""
    docs = read_corpus(spark, data_dir)
    mix = mix_sources(docs, assign_round_robin_weights(docs))
    return mix.decisions.join(
        broadcast(mix.quotas), col("row.source").eqNullSafe(col("source"))
    ).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("draws")).alias("taken"),
        "source",
    )
