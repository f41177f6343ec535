"""Link documents by exact Jaccard similarity within candidate clusters of any size.

A cluster that fits in one tile is verified in a single task. A larger cluster is split into tiles, with the same few
pivots replicated to each, which connects a large group of near-duplicates in linear time. Members outside that
dominant component are then compared with all others, one pair of tiles at a time. Members with too many unique
shingles to match any other document are pruned from this second pass.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from roadpace.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    splitmix64,
    slice_text_batches,
)
from roadpace.llm.corpus import broadcast_if_small, map_batches
from roadpace.llm.linking import PairPredicate, link_cells
from roadpace.llm.shingles import build_shingle_sets
from roadpace.sources.scratch import materialize

TILE_ROWS = 512
TILE_SHINGLES = 1 << 20
ROWS_PER_PIVOT = 32


@dataclass(frozen=True)
class SimilarityCriteria:
    """Jaccard threshold: two sets of `words`-word shingles match if they share at least `percent`% of their union."""

    words: int
    percent: int

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the similarity must lie between 1 and 100"
            )

    def test(self, rows: pa.RecordBatch) -> PairPredicate:
        """Build an exact Jaccard predicate over rows of `cell` and `text`.

        Within one call to the predicate, all pairs in a cell must have the same left row.
        """
        shingle_sets = build_shingle_sets(rows["text"], self.words)
        sizes = shingle_sets.sizes
        shingle_ids, uniques = pd.factorize(
            shingle_sets.hashes + np.repeat(splitmix64(rows["cell"].to_numpy()), sizes)
        )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left_rows = np.unique(left)
            in_left = np.zeros(len(uniques), bool)
            in_left[
                shingle_ids[
                    concat_ranges(shingle_sets.offsets[left_rows], sizes[left_rows])
                ]
            ] = True
            is_shared = in_left[
                shingle_ids[concat_ranges(shingle_sets.offsets[right], sizes[right])]
            ]
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[right])[:-1], dtype=np.int64
            )
            return 100 * n_shared >= self.percent * (
                sizes[left] + sizes[right] - n_shared
            )

        return is_similar


def verify_links(members: DataFrame, similarity: SimilarityCriteria) -> DataFrame:
    """Return (`node`, `root`) edges with the same connected components as all similar pairs within the clusters.

    `members` must be a materialized table of `cluster`, `node`, `text`, `text_hash` and `n_shingles` (at least 1).
    """
    tile_counts = materialize(
        members.groupBy("cluster")
        .agg(_tile_count(lit(True)).alias("tiles"))
        .where("tiles > 1")
    )
    n_tiles = coalesce("tiles", lit(1))
    is_pivot = (n_tiles > 1) & (
        pmod(xxhash64("text_hash"), n_tiles * ROWS_PER_PIVOT) == 0
    )
    tile_ids = when(is_pivot, sequence(lit(0), n_tiles - 1)).otherwise(
        array(pmod("text_hash", n_tiles))
    )
    members_with_counts = members.join(
        broadcast_if_small(tile_counts), "cluster", "left"
    )
    cells = members_with_counts.withColumn("tile", explode(tile_ids)).withColumns(
        {"cell": xxhash64("cluster", "tile"), "side": when(is_pivot, -1).otherwise(0)}
    )
    links = link_cells(cells, ["text"], similarity.test)
    if tile_counts.isEmpty():
        return links
    links = materialize(links)
    large_clusters = members_with_counts.where(n_tiles > 1).drop("tiles")
    return links.union(
        link_cells(
            _cells_across_tiles(large_clusters, links, similarity),
            ["text"],
            similarity.test,
        )
    )


def _tile_count(condition: Column) -> Column:
    """Return an aggregate for the number of tiles needed by the cluster members that satisfy `condition`."""
    tile_fraction = greatest(col("n_shingles") / TILE_SHINGLES, lit(1 / TILE_ROWS))
    return ceil(F.sum(when(condition, tile_fraction).otherwise(0)))


def _cells_across_tiles(
    crowds: DataFrame, links: DataFrame, similarity: SimilarityCriteria
) -> DataFrame:
    """Build comparison cells that pair each tile of `loose` members with every tile in its cluster.

    `crowds` holds the members of multi-tile clusters. Members in the dominant component are `settled` and are never
    compared with each other; the rest are `loose`.
    """
    candidates = materialize(
        _prune_by_unique_shingles(crowds, similarity)
        .join(
            _find_dominant_component_nodes(crowds, links).withColumn(
                "settled", lit(True)
            ),
            "node",
            "left",
        )
        .select(
            "cluster",
            "node",
            "text_hash",
            "n_shingles",
            col("settled").isNull().alias("loose"),
        )
    )
    is_loose = col("loose")
    n_loose = col("loose_tiles")
    n_settled = col("settled_tiles")
    tile_counts = candidates.groupBy("cluster").agg(
        _tile_count(is_loose).alias("loose_tiles"),
        _tile_count(~is_loose).alias("settled_tiles"),
    )
    tile_id = when(is_loose, pmod("text_hash", n_loose)).otherwise(
        n_loose + pmod("text_hash", n_settled)
    )
    partner_tiles = sequence(
        lit(0), when(is_loose, n_loose + n_settled).otherwise(n_loose) - 1
    )
    return (
        candidates.join(
            broadcast_if_small(materialize(tile_counts.where(n_loose > 0))), "cluster"
        )
        .join(crowds.select("node", "text_hash", "text"), ["node", "text_hash"])
        .withColumn("tile", tile_id)
        .withColumn("partner", explode(partner_tiles))
        .withColumn(
            "cell",
            xxhash64("cluster", least("tile", "partner"), greatest("tile", "partner")),
        )
        .withColumn("side", signum(col("tile") - col("partner")).cast("int"))
    )


def _find_dominant_component_nodes(crowds: DataFrame, links: DataFrame) -> DataFrame:
    """Return the nodes that the first pass linked to the most frequent root in their cluster."""
    dominant_roots = (
        links.groupBy("root")
        .count()
        .join(crowds.select("cluster", col("node").alias("root")), "root")
        .groupBy("cluster")
        .agg(F.max(struct("count", "root"))["root"].alias("root"))
    )
    return (
        links.join(broadcast_if_small(materialize(dominant_roots)), "root", "left_semi")
        .select("node")
        .distinct()
    )


def _prune_by_unique_shingles(
    crowds: DataFrame, similarity: SimilarityCriteria
) -> DataFrame:
    """Drop members that cannot have a match, based on the shingles found in no other member of their cluster.

    At threshold t, a set of n shingles, u of them unique, can only match a set of size at most (n - u - t u) / t.
    This bound is the `reach` column. In a similar pair, the smaller set's `reach` is therefore at least its own size,
    and the larger set's `reach` must be at least the size of such a set.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], similarity.words)
            row_indices = owners(shingle_sets.sizes)
            salted_hashes = (
                shingle_sets.hashes
                + splitmix64(batch["cluster"].to_numpy())[row_indices]
            )
            shingles, first_indices, counts = np.unique(
                salted_hashes, return_index=True, return_counts=True
            )
            text_hashes = batch["text_hash"].take(row_indices[first_indices])
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "text_hash": text_hashes,
                    "holders": counts,
                }
            )

    unique_counts = (
        crowds.select("cluster", "text_hash", "text")
        .transform(
            map_batches, count_shingles, "shingle long, text_hash long, holders long"
        )
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("text_hash").alias("text_hash"))
        .where(col("holders") == 1)
        .groupBy("text_hash")
        .agg(count("*").alias("own"))
    )
    numerator = 100 * col("n_shingles") - (100 + similarity.percent) * zeroifnull("own")
    size_bounds = materialize(
        crowds.drop("text")
        .join(unique_counts, "text_hash", "left")
        .withColumn("reach", numerator / similarity.percent)
    )
    min_sizes = (
        size_bounds.where("reach >= n_shingles")
        .groupBy("cluster")
        .agg(F.min("n_shingles").alias("smallest"))
    )
    return size_bounds.join(
        broadcast_if_small(materialize(min_sizes)), "cluster"
    ).where("reach >= smallest")
