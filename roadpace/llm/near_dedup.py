"""Find near duplicates with SetSketch registers, and verify every link against the full shingle sets.

Documents with identical sets are deduplicated first. The rest are grouped into locality-sensitive hashing (LSH)
buckets, one per band of registers, where the joint likelihood of their sketches filters out clearly dissimilar pairs.
The remaining candidate pairs form clusters, and `near_links` finds the exact links within each. The false negative
rate is about one in a million at exactly 75% Jaccard similarity, and falls steeply as similarity rises.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
    substring,
    xxhash64,
)

from roadpace.llm.arrays import slice_text_batches
from roadpace.llm.corpus import (
    broadcast_if_small,
    document_key,
    map_batches,
    read_corpus,
    text_or_empty,
    drop_rejected,
)
from roadpace.llm.linking import PairPredicate, components, link_cells
from roadpace.llm.near_links import SimilarityCriteria, verify_links
from roadpace.llm.setsketch import REGISTERS, JointLikelihood, build_sketches
from roadpace.llm.shingles import build_shingle_sets
from roadpace.sources.scratch import materialize, materialized

CROWDED_BUCKET = 512
_MAX_FALSE_NEGATIVE_RATE = 2e-6
_STANDARD_ERRORS = 5


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold_percent: int = 75
) -> DataFrame:
    """Return `key`, `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Two documents are linked if their sets of `shingle_size`-word shingles have a Jaccard similarity of at least
    `threshold_percent`. `component_id` is the smallest id in the connected component, and that document is `kept`.
    A text without words is never linked. Rows that share a `doc_id` are treated as one document with all their links.
    A row without an id is identified by its `document_key`, so any near duplicate that has an id takes precedence.
    """
    criteria = SimilarityCriteria(shingle_size, threshold_percent)
    texts = docs.select(
        "doc_id",
        document_key().alias("node"),
        xxhash64(text_or_empty()).alias("text_hash"),
        "text",
    )
    sketches = materialize(_compute_sketches(texts, shingle_size))
    non_empty = sketches.filter(col("n_shingles") > 0)
    representative = F.min(
        struct("node", "text_hash", "n_shingles", "registers")
    ).alias("first")
    with materialized(
        non_empty.groupBy("set_digest")
        .agg(representative)
        .select("set_digest", "first.*")
    ) as sets:
        clusters = components(
            _plausible_links(sets, threshold_percent / 100)
        ).withColumnRenamed("component", "cluster")
        candidates = materialize(
            sets.select("node", "text_hash", "n_shingles").join(clusters, "node")
        )
        with materialized(
            texts.join(broadcast_if_small(candidates), ["node", "text_hash"]).distinct()
        ) as members:
            identical_sets = non_empty.join(
                sets.select("set_digest", col("node").alias("root")), "set_digest"
            )
            groups = components(
                verify_links(members, criteria).union(
                    identical_sets.select("node", "root")
                )
            )
    component = coalesce("component", "node")
    return sketches.join(groups, "node", "left").select(
        col("node").alias("key"),
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (col("node") == component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold_percent: int = 75
) -> DataFrame:
    """Filter `docs` to one document per group, as selected by `find_near_duplicates`. Retained rows are unchanged."""
    return drop_rejected(
        docs,
        find_near_duplicates(docs, shingle_size, threshold_percent).filter(
            ~col("kept")
        ),
    )


def choose_band_width(threshold: float) -> int:
    """Return the most registers per band that keep the false negative rate at `threshold` within the limit."""
    valid_widths = (
        r
        for r in range(1, REGISTERS + 1)
        if (1 - threshold**r) ** (REGISTERS // r) <= _MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def _compute_sketches(texts: DataFrame, shingle_size: int) -> DataFrame:
    def sketch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = build_shingle_sets(batch["text"], shingle_size)
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(sets.sizes))
                .append_column("set_digest", pa.array(sets.digests()))
                .append_column(
                    "registers",
                    pa.array(
                        row.tobytes() for row in build_sketches(sets.hashes, sets.sizes)
                    ),
                )
            )

    sketch_ddl = "n_shingles long, set_digest binary, registers binary"
    return map_batches(
        texts, sketch_partition, f"{texts.drop('text').schema.toDDL()}, {sketch_ddl}"
    )


def _plausible_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Return candidate links connecting sets that share a bucket and whose sketches may meet the threshold.

    Sets in a hot bucket are not compared here. They are all connected to the bucket itself and left to exact
    verification, which distributes a large cluster across many tasks.
    """
    width = choose_band_width(threshold)
    bands = sets.select(
        "text_hash",
        "registers",
        explode(lit(list(range(REGISTERS // width)))).alias("band"),
    )
    bucket = xxhash64("band", substring("registers", col("band") * width + 1, width))
    banded = bands.select("text_hash", bucket.alias("bucket"))
    # Near duplicates share many buckets, so deduplicate buckets that have the same members.
    shared_buckets = materialize(
        banded.groupBy("bucket")
        .agg(count("*").alias("size"), bit_xor("text_hash").alias("members"))
        .filter(col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )
    members = materialize(banded.join(broadcast_if_small(shared_buckets), "bucket"))
    is_hot = col("size") > CROWDED_BUCKET
    cells = (
        members.filter(~is_hot)
        .join(sets, "text_hash")
        .withColumns({"cell": col("bucket"), "side": lit(0)})
    )
    sketch_links = link_cells(
        cells,
        ["registers", "n_shingles"],
        lambda rows: _build_sketch_predicate(rows, threshold),
    )
    return sketch_links.union(_link_hot_buckets(members.filter(is_hot), sets))


def _link_hot_buckets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Link each set, and each of its hot buckets, to the largest of those buckets.

    A near duplicate in a large cluster falls into a hot bucket in nearly every band. The links between these buckets
    repeat across sets, so the cluster has about one distinct link per member instead of one per member and band.
    """
    return (
        members.groupBy("text_hash")
        .agg(collect_list(struct("size", "bucket")).alias("buckets"))
        .join(sets.select("text_hash", "node"), "text_hash")
        .select(
            explode(array_append("buckets.bucket", col("node"))),
            array_max("buckets")["bucket"],
        )
    )


def _build_sketch_predicate(rows: pa.RecordBatch, threshold: float) -> PairPredicate:
    """Build a predicate that selects candidate pairs.

    A pair is rejected if its size ratio is below the threshold, or if its registers put its similarity more than five
    standard errors below it.
    """
    sizes = rows["n_shingles"].to_numpy()
    registers = np.frombuffer(
        b"".join(rows["registers"].to_pylist()), np.uint8
    ).reshape(-1, REGISTERS)
    min_equal_registers = REGISTERS * threshold - (_STANDARD_ERRORS + 1) * math.sqrt(
        REGISTERS * threshold * (1 - threshold)
    )

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = (
            np.minimum(sizes[left], sizes[right])
            / np.maximum(sizes[left], sizes[right])
            >= threshold
        )
        mask[mask] = (registers[left[mask]] == registers[right[mask]]).sum(
            axis=1
        ) >= min_equal_registers
        if mask.any():
            left, right = left[mask], right[mask]
            likelihood = JointLikelihood(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            estimate = likelihood.estimate()
            log_likelihood_ratio = likelihood.at(estimate) - likelihood.at(
                np.maximum(estimate, threshold)
            )
            mask[mask] = log_likelihood_ratio <= _STANDARD_ERRORS**2 / 2
        return mask

    return is_candidate


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a 75% Jaccard threshold."""
    return find_near_duplicates(read_corpus(spark, data_dir)).drop("key")
