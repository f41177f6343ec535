"""PageRank on a weighted, directed graph: the stationary distribution of a random walk with teleportation."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from roadpace.sources.scratch import materialize, materialized

_STEPS_PER_PLAN = 6


def compute_pagerank(
    edges: DataFrame, damping: float, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank `score` of each `node`. Scores sum to 1.

    The walk follows an edge (`source`, `target`, `weight`) with probability `damping`. Otherwise, or from a dangling
    node, it teleports to a random node. Teleportation is uniform, so a score is proportional to the expected visits of
    walks that start once at every node and end at their first teleport. Each step is one join with the edges, and
    iteration stops once the residual bounds the scores' L1 error by `tolerance`. `edges` should be materialized.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    transition_prob = (damping * col("weight") / col("leaving")).alias("chance")
    transitions = materialize(
        edges.join(out_weights, "source").select("source", "target", transition_prob)
    )
    nodes = materialize(
        edges.select(explode(array("source", "target")).alias("node")).distinct()
    )
    visits = initial_visits = nodes.withColumn("visits", lit(1.0))
    with ExitStack() as scratch_stack:
        while True:
            for _ in range(_STEPS_PER_PLAN - 1):
                visits = _propagate_visits(visits, transitions, initial_visits)
            with scratch_stack.pop_all():
                updated_visits = scratch_stack.enter_context(
                    materialized(
                        _propagate_with_previous(visits, transitions, initial_visits)
                    )
                )
            delta = col("visits") - col("before")
            node_count, total_visits, net_delta, residual = updated_visits.agg(
                count("*"), F.sum("visits"), F.sum(delta), F.sum(F.abs(delta))
            ).first()
            # Each step shrinks the error by a factor of `damping`, and normalizing can at most double it.
            if (
                not node_count
                or 2 * residual * damping / (1 - damping) <= tolerance * total_visits
            ):
                return materialize(
                    updated_visits.select(
                        "node", (col("visits") / total_visits).alias("score")
                    )
                )
            # The total converges slowest, so rescale it directly to the steady state where as many walks end as start.
            visits = updated_visits.select(
                "node",
                (col("visits") * (node_count / (node_count - net_delta))).alias(
                    "visits"
                ),
            )


def _propagate_visits(
    visits: DataFrame, transitions: DataFrame, initial_visits: DataFrame
) -> DataFrame:
    contributions = visits.join(transitions, col("node") == col("source")).select(
        "target", col("visits") * col("chance")
    )
    return (
        initial_visits.union(contributions)
        .groupBy("node")
        .agg(F.sum("visits").alias("visits"))
    )


def _propagate_with_previous(
    visits: DataFrame, transitions: DataFrame, initial_visits: DataFrame
) -> DataFrame:
    return _propagate_visits(visits, transitions, initial_visits).join(
        visits.toDF("node", "before"), "node"
    )
