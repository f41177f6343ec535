"""Distance matrix quality checks: conflicting distances, missing pairs and site coverage."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    when,
)

from roadpace.functions.coordinates import are_numeric, are_in_valid_range
from roadpace.operators.shortest_paths import shortest_paths
from roadpace.plans.distances import (
    FROM_COORDINATES,
    MATRIX_PAIR_KEYS,
    COORDINATE_PAIR_KEYS,
    TO_COORDINATES,
    road_distances,
    get_site_coordinates,
)
from roadpace.plans.speeds import measure_passages
from roadpace.sources.scratch import materialize
from roadpace.sources.tables import Tables, read_parquet_tables, read_table

log = logging.getLogger(__name__)


def audit_pairs(site_distances: DataFrame) -> DataFrame:
    """Return one row per directed location pair, with its row count, conflict flag and reverse distance."""
    pairs = (
        site_distances.dropna(subset=MATRIX_PAIR_KEYS)
        .groupBy(*MATRIX_PAIR_KEYS)
        .agg(
            count("*").alias("row_count"),
            F.min("distanciavalor").alias("metres"),
            F.max("distanciavalor").alias("max_metres"),
        )
        .withColumn("conflicting", ~col("metres").eqNullSafe(col("max_metres")))
    )
    reverse_pairs = pairs.select(
        *MATRIX_PAIR_KEYS[2:], *MATRIX_PAIR_KEYS[:2], "metres"
    ).toDF(*MATRIX_PAIR_KEYS, "reverse_metres")
    return pairs.join(reverse_pairs, list(MATRIX_PAIR_KEYS), "left")


def check_sites(tables: Tables) -> DataFrame:
    """Return each site with its first failed coordinate check as `status`, and the passage count across its lanes."""
    passage_counts = (
        tables["passages"]
        .groupBy(col("faixa_id").alias("id"))
        .count()
        .join(tables["lanes"], "id")
        .groupBy(col("local_id").alias("site_id"))
        .agg(F.sum("count").alias("passage_rows"))
    )
    origins = (
        tables["site_distances"]
        .select(*MATRIX_PAIR_KEYS[:2], lit(True))
        .toDF("latitude", "longitude", "known")
    )
    status = (
        when(col("latitude").isNull() | col("longitude").isNull(), "missing")
        .when(~are_numeric("latitude", "longitude"), "not_numeric")
        .when(~are_in_valid_range("latitude", "longitude"), "out_of_range")
        .when(col("known").isNull(), "not_in_matrix")
        .otherwise("ok")
    )
    return (
        get_site_coordinates(tables["sites"])
        .join(origins.distinct(), ["latitude", "longitude"], "left")
        .join(passage_counts, "site_id", "left")
        .select(
            "site_id", "latitude", "longitude", status.alias("status"), "passage_rows"
        )
        .fillna({"passage_rows": 0})
    )


def find_failed_lookups(tables: Tables) -> DataFrame:
    """Return location pairs of consecutive passages that have no matrix distance, with lookup and plate counts."""
    known_distances = road_distances(tables["site_distances"]).dropna(subset="metres")
    reverse_pairs = known_distances.select(
        *TO_COORDINATES, *FROM_COORDINATES, lit(True)
    ).toDF(*COORDINATE_PAIR_KEYS, "reverse_known")
    return (
        measure_passages(tables["passages"], tables)
        .filter(col("after").isNotNull() & col("forward_metres").isNull())
        .select(
            "latitude",
            "longitude",
            "after.latitude",
            "after.longitude",
            "placa_veiculo",
        )
        .toDF(*COORDINATE_PAIR_KEYS, "plate")
        .groupBy(*COORDINATE_PAIR_KEYS)
        .agg(count("*").alias("lookups"), count_distinct("plate").alias("plates"))
        .join(reverse_pairs, list(COORDINATE_PAIR_KEYS), "left")
        .fillna({"reverse_known": False})
    )


def fill_missing_distances(site_distances: DataFrame) -> DataFrame:
    """Return the shortest path over positive-length edges, if any, for each location pair without a distance."""
    known_distances = road_distances(site_distances).dropna(subset="metres")
    endpoints = (
        known_distances.select(*FROM_COORDINATES)
        .union(known_distances.select(*TO_COORDINATES))
        .distinct()
    )
    nodes = materialize(endpoints.withColumn("node", monotonically_increasing_id()))
    sources = nodes.toDF(*FROM_COORDINATES, "source")
    targets = nodes.toDF(*TO_COORDINATES, "target")
    edges = (
        known_distances.filter(col("metres") > 0)
        .join(sources, list(FROM_COORDINATES))
        .join(targets, list(TO_COORDINATES))
        .withColumnRenamed("metres", "length")
    )
    return (
        shortest_paths(edges, nodes.count())
        .join(sources, "source")
        .join(targets, "target")
        .join(known_distances, list(COORDINATE_PAIR_KEYS), "left_anti")
        .select(*COORDINATE_PAIR_KEYS, col("length").alias("metres"), "links")
    )


def distance_matrix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw matrix by directed pair, reporting duplicates and conflicts. Logs the raw row count."""
    site_distances = read_table(spark, data_dir, "site_distances")
    log.info("the distance matrix has %d rows", site_distances.count())
    return audit_pairs(site_distances)


def coordinate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before a load that site coordinates are numeric and in the matrix, with each site's passage count."""
    return check_sites(read_parquet_tables(spark, data_dir))


def missing_distance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report radar pairs that have traffic but no matrix distance, so that the busiest can be measured next."""
    return find_failed_lookups(read_parquet_tables(spark, data_dir))


def distance_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing matrix distances from shortest paths over known ones, so that fewer passages are dropped."""
    return fill_missing_distances(read_table(spark, data_dir, "site_distances"))
