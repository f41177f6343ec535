"""Community detection on a weighted, undirected graph by greedy modularity optimization.

As in the Louvain method (Blondel et al., "Fast unfolding of communities in large networks", 2008), individual nodes
move while modularity improves, and then whole communities merge. Here moves are applied in parallel batches, chosen
so that each batch still increases modularity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    desc,
    first,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from roadpace.sources.scratch import materialize


def improve_communities(
    edges: DataFrame, initial_assignments: DataFrame, tolerance: float
) -> DataFrame:
    """Return each `node` and its `community` once no move or merge improves modularity by more than `tolerance`.

    `edges` (`node`, `other`, `weight`) must list every edge in both directions, have no self-loops and should be
    materialized. `initial_assignments` gives each node a starting `community`; modularity never decreases from there.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    normalized_edges = edges.withColumn("weight", col("weight") / total_weight)
    assignments = materialize(initial_assignments.select("node", "community"))
    while True:
        for unit_col in ("node", "community"):
            proposals = _assign_destinations(
                normalized_edges,
                assignments.withColumn("unit", col(unit_col)),
                tolerance,
            )
            if not proposals.filter(col("destination").isNotNull()).isEmpty():
                assignments = proposals.select(
                    "node", coalesce("destination", "community").alias("community")
                )
                break
        else:
            return assignments


def _assign_destinations(
    edges: DataFrame, assignments: DataFrame, tolerance: float
) -> DataFrame:
    """Add each node's `destination` community, or null if its `unit` (a set of nodes that move together) stays."""
    moves = _select_compatible_moves(
        _find_best_moves(edges, assignments).filter(col("gain") > tolerance)
    )
    return materialize(
        assignments.join(moves.select("unit", "destination"), "unit", "left")
    )


def _find_best_moves(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Find each unit's best `destination` and its modularity `gain`. A non-adjacent community is never the best."""
    neighbour_assignments = assignments.select(
        *(col(name).alias(f"far_{name}") for name in assignments.columns)
    )
    unit_window = Window.partitionBy("unit")
    is_current_community = col("destination") == col("community")
    community_weights = (
        edges.join(assignments, "node")
        .join(neighbour_assignments, col("other") == col("far_node"))
        .groupBy("unit", "community", col("far_community").alias("destination"))
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(
                when(col("unit") != col("far_unit"), col("weight")).otherwise(0)
            ).alias("tie"),
        )
        .withColumn(
            "destination_size", F.sum("weight").over(Window.partitionBy("destination"))
        )
        .withColumn("home_size", F.sum("weight").over(Window.partitionBy("community")))
        .withColumn("size", F.sum("weight").over(unit_window))
        .withColumn(
            "home_tie",
            F.sum(when(is_current_community, col("tie")).otherwise(0)).over(
                unit_window
            ),
        )
    )
    expected_weight_delta = col("size") * (
        col("destination_size") - col("home_size") + col("size")
    )
    return (
        community_weights.filter(~is_current_community)
        .withColumn("gain", 2 * (col("tie") - col("home_tie") - expected_weight_delta))
        .withColumn(
            "rank", row_number().over(unit_window.orderBy(desc("gain"), "destination"))
        )
        .filter(col("rank") == 1)
        .select("unit", "community", "destination", "size", "gain")
    )


def _select_compatible_moves(moves: DataFrame) -> DataFrame:
    """Select moves that increase modularity when applied together, always including the best move.

    Each community is either a source or a destination, as decided by the best move involving it, so no move loses edge
    weight that its gain depends on. Each gain must also stay positive after higher-ranked moves change community sizes.
    """

    def build_endpoint(community_col: str, is_source: bool) -> Column:
        return struct(
            col(community_col).alias("touched"), lit(is_source).alias("gives")
        )

    gain_window = Window.partitionBy("touched").orderBy(desc("gain"), "unit")
    preceding_window = gain_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        moves.select(
            "*",
            inline(
                array(
                    build_endpoint("community", True),
                    build_endpoint("destination", False),
                )
            ),
        )
        .withColumn("allowed", col("gives") == first("gives").over(gain_window))
        .withColumn(
            "shifted", F.sum(when(col("allowed"), col("size"))).over(preceding_window)
        )
        .groupBy("unit", "destination", "size", "gain")
        .agg(
            bool_and("allowed").alias("allowed"),
            coalesce(F.sum("shifted"), lit(0)).alias("shifted"),
        )
        .filter(col("allowed") & (col("gain") > 2 * col("size") * col("shifted")))
    )
