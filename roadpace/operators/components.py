"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains take a logarithmic number of
iterations in practice, and no step collects all of a node's neighbours in a single task.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least

from roadpace.sources.scratch import materialize, materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table that labels each `node` with the smallest node in its `component`.

    `edges` is a two-column undirected edge list without self-loops. It is read several times and should be
    materialized.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("other")
    )
    with ExitStack() as scratch_stack:
        while True:
            min_neighbours = materialize(
                _find_min_neighbours(_symmetrize_edges(oriented_edges))
            )
            # The graph has converged to stars once every node with a smaller neighbour has no other neighbour.
            if min_neighbours.filter(
                (col("smallest") < col("node")) & col("has_several")
            ).isEmpty():
                return min_neighbours.select("node", col("smallest").alias("component"))
            large_star_edges = _large_star(oriented_edges, min_neighbours)
            with scratch_stack.pop_all(), materialized(
                _find_min_neighbours(large_star_edges)
            ) as large_star_minima:
                oriented_edges = scratch_stack.enter_context(
                    materialized(_small_star(large_star_edges, large_star_minima))
                )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find the `smallest` of each node and its neighbours.

    Callers materialize the result so that a skewed join can split the edges of a high-degree node.
    """
    return edges.groupBy("node").agg(
        least("node", F.min("other")).alias("smallest"),
        (F.min("other") < F.max("other")).alias("has_several"),
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        edges.toDF("larger", "node")
        .join(min_neighbours, "node")
        .select("larger", "smallest")
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    rewired_edges = (
        edges.join(min_neighbours, "node")
        .select(explode(array("node", "other")), "smallest")
        .toDF("node", "other")
    )
    return rewired_edges.filter(col("node") != col("other")).distinct()
