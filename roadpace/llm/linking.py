"""Link matching rows within bounded-size cells (blocks), without materializing candidate pairs as rows."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from roadpace.llm.arrays import (
    SLICE_BYTES,
    concat_ranges,
    run_offsets,
    slice_text_batches,
)
from roadpace.llm.corpus import map_batches
from roadpace.operators.components import connected_components
from roadpace.sources.scratch import materialize, materialized

# Takes two arrays of row indices and returns a boolean mask of the matching pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

LINKS_PER_TASK = 1_000_000


def link_cells(
    rows: DataFrame,
    payload_cols: Sequence[str],
    build_predicate: Callable[[pa.RecordBatch], PairPredicate],
) -> DataFrame:
    """Return each row's `node` and the `root` of its connected component within its cell.

    `rows` must contain `cell`, `side`, `node` and `payload_cols`. Rows in a cell are compared unless they have the same
    nonzero `side` or are already connected. The root is the component's first row, ordered by side and node.
    `build_predicate` receives a batch of complete cells and returns the match predicate for its rows. The first
    payload column must be string or binary, and its size determines how many cells are held in memory at once.
    """

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_cell(slice_text_batches(batches, payload_cols[0])):
            roots = _find_cell_roots(
                run_offsets(batch["cell"].to_numpy()),
                batch["side"].to_numpy(),
                build_predicate(batch),
            )
            yield pa.record_batch(
                {"node": batch["node"], "root": batch["node"].take(roots)}
            )

    partitioned = rows.select("cell", "side", "node", *payload_cols).repartition("cell")
    return map_batches(
        partitioned.sortWithinPartitions("cell", "side", "node"),
        link_partition,
        "node long, root long",
    )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        last_cell_start = run_offsets(batch["cell"].to_numpy())[-2]
        if (
            last_cell_start
            and sum(part.nbytes for part in buffer) + batch.nbytes >= SLICE_BYTES
        ):
            yield pa.concat_batches([*buffer, batch.slice(0, last_cell_start)])
            buffer, batch = [], batch.slice(last_cell_start)
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _find_cell_roots(
    offsets: np.ndarray, sides: np.ndarray, predicate: PairPredicate
) -> np.ndarray:
    """Return the index of each row's root.

    Vectorized across cells: each iteration compares one row of every cell with the later rows of that cell.
    """
    indices = np.arange(len(sides))
    labels = indices
    current = offsets[:-1]
    ends = offsets[1:]
    while len(current):
        n_remaining = ends - current - 1
        left = np.repeat(current, n_remaining)
        right = concat_ranges(current + 1, n_remaining)
        is_candidate = (labels[left] != labels[right]) & (
            (sides[left] != sides[right]) | (sides[left] == 0)
        )
        if is_candidate.any():
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = predicate(left, right)
            label_map = indices.copy()
            label_map[labels[right[is_match]]] = labels[left[is_match]]
            labels = label_map[labels]
        current = current[n_remaining > 1] + 1
        ends = ends[n_remaining > 1]
    _, first_indices, group_ids = np.unique(
        labels, return_index=True, return_inverse=True
    )
    return first_indices[group_ids]


def components(edges: DataFrame) -> DataFrame:
    """Compute connected components from an edge list of two integer columns.

    Return each `node` that has an edge to another node, with the smallest connected node as its `component`.
    Each task first contracts its own edges into stars, which reduces the work for the general algorithm. Edges are
    range-partitioned, so neighbours stay together while a high-degree node is still split across partitions.
    """
    ordered = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    with materialized(
        ordered.filter(col("node") != col("root")).distinct()
    ) as distinct_edges:
        n_partitions = max(1, math.ceil(distinct_edges.count() / LINKS_PER_TASK))
        stars = materialize(
            distinct_edges.repartitionByRange(n_partitions, "root", "node").mapInArrow(
                _contract_to_stars, distinct_edges.schema
            )
        )
    return connected_components(stars)


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[parents] != nodes
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[parents[is_leaf]]})
