"""Approximate aggregations using mergeable, bounded-size sketches to avoid shuffling raw plates and speeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    to_date,
)

from roadpace.functions import clock
from roadpace.plans.readings import (
    detections,
    filter_identified_vehicles,
    read_readings,
    filter_with_plate,
    filter_valid_speeds,
)
from roadpace.sources.scratch import materialize, create_scratch_folder
from roadpace.sources.tables import read_table

# 2**14 entries give both HyperLogLog and theta sketches a standard error of about 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = {"p50": 0.5, "p85": 0.85, "p95": 0.95}
_SITE_BLOCKS = 4


def build_plate_summaries(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the exact `row_count` and a HyperLogLog `sketch` of the plates per region and day."""
    regions = sites.select(
        col("id").alias("site_id"), col("regiao_id").alias("region_id")
    ).dropna()
    return (
        readings.join(regions, "site_id")
        .groupBy("region_id", to_date("seen_at").alias("passage_day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("plate", _SKETCH_BITS).alias("sketch"),
        )
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Sum row counts and estimate distinct `vehicles` per region and day. Null keys mark subtotals and the total."""
    keys = ["region_id", "passage_day"]
    row_count = coalesce(F.sum("row_count"), lit(0)).alias("row_count")
    vehicle_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("vehicles")
    subtotals = summaries.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        row_count, vehicle_count
    )
    return subtotals.unionByName(
        summaries.agg(row_count, vehicle_count), allowMissingColumns=True
    )


def estimate_monthly_percentiles(readings: DataFrame) -> DataFrame:
    """Count detections with a valid speed and estimate their p50, p85 and p95 speeds per site and month."""
    percentiles = percentile_approx(
        "speed", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        detections(filter_valid_speeds(readings))
        .groupBy("site_id", clock.start_of_month("seen_at").alias("month_start"))
        .agg(
            count("*").alias("detections"),
            *(percentiles[i].alias(name) for i, name in enumerate(_PERCENTILES)),
        )
    )


def estimate_site_similarities(readings: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the plates seen at each pair of sites, using theta sketches.

    The result has one row per site pair, so the block-partitioned self-join uses only one sketch per site. The cost
    after the first aggregation does not grow with traffic volume.
    """
    sketches = materialize(
        readings.groupBy("site_id").agg(theta_sketch_agg("plate", _SKETCH_BITS))
    )
    site_block = pmod(F.hash("site_id"), _SITE_BLOCKS)
    replicated = sketches.select(
        "*", site_block, explode(sequence(lit(0), lit(_SITE_BLOCKS - 1)))
    )
    left = replicated.toDF("site_a", "plates_a", "row", "column").repartition(
        _SITE_BLOCKS**2, "row", "column"
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("plates_a", "plates_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("plates_a", "plates_b", _SKETCH_BITS)
    )
    return (
        left.join(
            replicated.toDF("site_b", "plates_b", "column", "row"), ["row", "column"]
        )
        .filter(col("site_a") < col("site_b"))
        .select(
            "site_a",
            "site_b",
            least(intersection_size / union_size, lit(1.0)).alias("similarity"),
        )
    )


def approx_distinct_vehicles(
    spark: SparkSession, data_dir: str, summary_path: str | None = None
) -> DataFrame:
    """Estimate distinct vehicles per region and day from persisted sketches, which can be merged over longer periods."""
    summaries = build_plate_summaries(
        filter_with_plate(read_readings(spark, data_dir)),
        read_table(spark, data_dir, "sites"),
    )
    path = summary_path or f"{create_scratch_folder(spark, 'summaries')}/plates"
    summaries.write.parquet(path)
    return combine_summaries(spark.read.schema(summaries.schema).parquet(path))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 85th and 95th percentile of spot speed per site and month, for setting speed limits."""
    return estimate_monthly_percentiles(read_readings(spark, data_dir))


def approx_site_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vehicle overlap between each pair of sites, to find redundant radars."""
    return estimate_site_similarities(
        filter_identified_vehicles(read_readings(spark, data_dir))
    )
