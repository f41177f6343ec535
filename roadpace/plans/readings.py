"""Passages by site, for analyses that need neither the other dimensions nor complete rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpace.functions import plates, speed
from roadpace.sources.tables import read_table

# Deduplication key for retransmitted passages. Nulls compare as equal, and any plate value is accepted.
DETECTION_KEYS = ("seen_at", "plate", "lane_id", "speed")


def site_readings(passages: DataFrame, lanes: DataFrame) -> DataFrame:
    """Build *readings*: passages with a timestamp and a site, looked up by lane. Duplicates are kept."""
    lane_sites = lanes.select(
        col("id").alias("lane_id"), col("local_id").alias("site_id")
    )
    return (
        passages.select(
            col("datahorapassagem").alias("seen_at"),
            col("placaveiculo").alias("plate"),
            col("faixa_id").alias("lane_id"),
            col("velocidademedida").alias("speed"),
            col("velocidadeconsiderada").alias("considered_speed"),
            col("classificacaoveiculo_id").alias("class_id"),
        )
        .join(lane_sites, "lane_id")
        .filter(col("seen_at").isNotNull() & col("site_id").isNotNull())
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read passages and lanes from `data_dir` and apply `site_readings`."""
    return site_readings(
        read_table(spark, data_dir, "passages"), read_table(spark, data_dir, "lanes")
    )


def filter_with_plate(readings: DataFrame) -> DataFrame:
    """Keep readings that have a plate, including the placeholder plate."""
    return readings.filter(plates.is_present("plate"))


def filter_identified_vehicles(readings: DataFrame) -> DataFrame:
    """Keep readings whose plate identifies a single vehicle."""
    return readings.filter(plates.is_readable("plate"))


def filter_valid_speeds(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid speed, excluding stationary vehicles and radar faults."""
    return readings.filter(speed.is_valid_reading("speed"))


def detections(readings: DataFrame) -> DataFrame:
    """Deduplicate retransmitted passages into *detections*, the unit of traffic volume."""
    return readings.select("site_id", *DETECTION_KEYS).distinct()


def sightings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by plate, timestamp and site into *sightings*, the unit of movement."""
    return readings.select("plate", "seen_at", "site_id").distinct()
