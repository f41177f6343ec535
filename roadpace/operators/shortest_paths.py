"""All-pairs shortest paths in a directed graph, computed by path doubling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from roadpace.sources.scratch import materialize

_SOURCES_PER_TASK = 32


def shortest_paths(edges: DataFrame, node_count: int) -> DataFrame:
    """Return the shortest path's `length` and edge count (`links`) from each `source` to each other reachable `target`.

    `edges` has one row per `source` and `target`, with a positive integer `length`. Ties are broken by fewest edges.
    Every prefix of a shortest path is itself a shortest path, so it is enough to extend the paths of exactly
    1, 2, 4, ... edges by all known paths. Iteration stops when no shortest path has that many edges.
    """
    # Encode (length, edge count) as one sortable number so that the minimum stays a hash aggregate.
    radix = 2 * node_count + 1
    cost = (col("length") * radix + 1).alias("cost")
    edge_count = col("cost") % radix
    is_not_loop = col("source") != col("target")
    num_partitions = min(
        int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        node_count // _SOURCES_PER_TASK + 1,
    )

    best_paths = materialize(edges.filter(is_not_loop).select("source", "target", cost))
    frontier_depth = 1
    while not (frontier := best_paths.filter(edge_count == frontier_depth)).isEmpty():
        # The join fans out, so its parallelism must not be derived from its input size.
        extended_paths = (
            frontier.toDF("source", "via", "head")
            .repartition(num_partitions, "source")
            .join(best_paths.toDF("via", "target", "tail"), "via")
            .select("source", "target", (col("head") + col("tail")).alias("cost"))
        )
        candidate_paths = best_paths.unionByName(extended_paths.filter(is_not_loop))
        best_paths = materialize(
            candidate_paths.groupBy("source", "target").agg(F.min("cost").alias("cost"))
        )
        frontier_depth *= 2
    return best_paths.select(
        "source",
        "target",
        expr(f"cost div {radix}").alias("length"),
        edge_count.cast("int").alias("links"),
    )
