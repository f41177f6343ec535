"""Cluster vehicles by road usage pattern."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lit,
    struct,
    to_date,
)

from roadpace.functions import clock
from roadpace.plans.readings import filter_identified_vehicles, read_readings, sightings
from roadpace.sources.scratch import materialize

log = logging.getLogger(__name__)

NUM_CLUSTERS = 5
MIN_SIGHTINGS = 10
RUSH_HOURS = (6, 7, 8, 17, 18, 19)
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4)
FEATURES = ("log_per_day", "rush_share", "night_share", "weekend_share")


def build_usage_profiles(
    readings: DataFrame, min_sightings: int = MIN_SIGHTINGS
) -> DataFrame:
    """Compute the `FEATURES` for each plate with at least `min_sightings` sightings."""

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    return (
        sightings(readings)
        .groupBy("plate")
        .agg(
            count("*").alias("sightings"),
            F.log(count("*") / count_distinct(to_date("seen_at"))).alias("log_per_day"),
            fraction_where(hour("seen_at").isin(*RUSH_HOURS)).alias("rush_share"),
            fraction_where(hour("seen_at").isin(*NIGHT_HOURS)).alias("night_share"),
            fraction_where(clock.is_weekend("seen_at")).alias("weekend_share"),
        )
        .filter(col("sightings") >= min_sightings)
        .drop("sightings")
    )


def cluster_profiles(profiles: DataFrame, clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add a `cluster_id` using k-means on the standardised features, and log each cluster's size and centroid."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=clusters, maxIter=50, tol=1e-3, seed=1, predictionCol="cluster_id"),
    ]
    clustered = (
        Pipeline(stages=stages)
        .fit(profiles)
        .transform(profiles)
        .drop("raw", "features")
    )
    feature_means = struct(*(avg(name).alias(name) for name in FEATURES))
    for cluster_id, size, centroid in sorted(
        clustered.groupBy("cluster_id").agg(count("*"), feature_means).collect()
    ):
        log.info(
            "cluster %d: %d vehicles around %s", cluster_id, size, centroid.asDict()
        )
    return clustered


def vehicle_usage_clusters(
    spark: SparkSession, data_dir: str, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster vehicles by usage pattern, such as commuting, commercial fleets, night and weekend traffic."""
    return cluster_profiles(
        build_usage_profiles(
            filter_identified_vehicles(read_readings(spark, data_dir))
        ),
        clusters,
    )
