"""Graph analysis of the road network, with radar sites as nodes and the legs between them as edges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from roadpace.operators.communities import improve_communities
from roadpace.operators.ordered import build_ordered_groups
from roadpace.operators.proportional_fit import fit_to_totals
from roadpace.operators.random_walk import compute_pagerank
from roadpace.plans.readings import filter_identified_vehicles, read_readings
from roadpace.plans.tracks import leg_counts
from roadpace.sources.scratch import materialize
from roadpace.sources.tables import read_table

DAMPING = 0.85
BALANCING_ITERATIONS = 20
MIN_MODULARITY_GAIN = 0.0005


def build_observed_network(readings: DataFrame) -> DataFrame:
    """Materialize `leg_counts` for readable plates so that iterative algorithms do not recompute it."""
    return materialize(leg_counts(filter_identified_vehicles(readings)))


def compute_site_degrees(network: DataFrame) -> DataFrame:
    """Compute the weighted in-degree (`legs_in`) and out-degree (`legs_out`) of each site in the network."""
    inbound = network.select("to_site", "legs", lit(0))
    outbound = network.select("from_site", lit(0), "legs")
    return (
        inbound.union(outbound)
        .toDF("site_id", "legs_in", "legs_out")
        .groupBy("site_id")
        .agg(F.sum("legs_in").alias("legs_in"), F.sum("legs_out").alias("legs_out"))
    )


def rank_sites(network: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute each site's degrees and PageRank score, using leg counts as edge weights."""
    scores = compute_pagerank(network.toDF("source", "target", "weight"), damping)
    return compute_site_degrees(network).join(
        scores.withColumnRenamed("node", "site_id"), "site_id"
    )


def balance_flows(
    readings: DataFrame, iterations: int = BALANCING_ITERATIONS
) -> DataFrame:
    """Return the leg count between sites and the estimated `flow` after correcting for unread plates.

    A site's departures and arrivals are scaled by its ratio of counted vehicles to sightings of readable plates.
    """
    network = build_observed_network(readings)
    vehicles = (
        build_ordered_groups(readings, ["lane_id", "seen_at"], ["site_id"])
        .distinct()
        .rows()
    )
    sightings = (
        build_ordered_groups(
            filter_identified_vehicles(readings), ["plate"], ["seen_at", "site_id"]
        )
        .distinct()
        .rows()
    )
    vehicle_counts = vehicles.groupBy("site_id").count()
    sighting_counts = sightings.groupBy("site_id").agg(count("*").alias("read"))
    scale_factor = col("count") / col("read")
    sites = materialize(
        compute_site_degrees(network)
        .join(vehicle_counts, "site_id")
        .join(sighting_counts, "site_id")
    )
    seed_matrix = (
        network.withColumn("flow", col("legs").cast("double"))
        .join(
            sites.select("site_id", scale_factor * col("legs_out")).toDF(
                "from_site", "departures"
            ),
            "from_site",
        )
        .join(
            sites.select("site_id", scale_factor * col("legs_in")).toDF(
                "to_site", "arrivals"
            ),
            "to_site",
        )
    )
    fitted = fit_to_totals(
        seed_matrix,
        "flow",
        {"from_site": "departures", "to_site": "arrivals"},
        iterations,
    )
    return fitted.select("from_site", "to_site", "legs", "flow")


def assign_zones(
    network: DataFrame, sites: DataFrame, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Assign sites to zones by improving modularity, starting from the regions. A zone's ID is its lowest site ID."""
    symmetric_edges = network.union(
        network.select("to_site", "from_site", "legs")
    ).toDF("node", "other", "legs")
    edges = materialize(
        symmetric_edges.groupBy("node", "other").agg(F.sum("legs").alias("weight"))
    )
    nodes = edges.groupBy("node").agg(F.sum("weight").alias("site_legs"))
    regions = nodes.join(sites.withColumnRenamed("id", "node"), "node", "left")
    initial_communities = regions.withColumn(
        "community", F.min("node").over(Window.partitionBy("regiao_id"))
    )
    return (
        improve_communities(edges, initial_communities, min_gain)
        .withColumn("zone_id", F.min("node").over(Window.partitionBy("community")))
        .join(nodes, "node")
        .select(col("node").alias("site_id"), "site_legs", "zone_id")
    )


def site_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = DAMPING
) -> DataFrame:
    """Score radar sites by their centrality in the observed flow of vehicles."""
    return rank_sites(build_observed_network(read_readings(spark, data_dir)), damping)


def flow_matrix_balancing(
    spark: SparkSession, data_dir: str, iterations: int = BALANCING_ITERATIONS
) -> DataFrame:
    """Scale the site-to-site flows of readable plates up to all counted traffic by iterative proportional fitting."""
    return balance_flows(read_readings(spark, data_dir), iterations)


def traffic_zones(
    spark: SparkSession, data_dir: str, min_gain: float = MIN_MODULARITY_GAIN
) -> DataFrame:
    """Cluster radar sites into zones with mostly internal traffic, as an alternative to administrative regions."""
    return assign_zones(
        build_observed_network(read_readings(spark, data_dir)),
        read_table(spark, data_dir, "sites"),
        min_gain,
    )
