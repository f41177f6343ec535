"""Lookups in the directed road distance matrix. Locations are joined on exact latitude and longitude strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadpace.functions.coordinates import normalize_decimal_separator

FROM_COORDINATES = ("from_latitude", "from_longitude")
TO_COORDINATES = ("to_latitude", "to_longitude")
COORDINATE_PAIR_KEYS = (*FROM_COORDINATES, *TO_COORDINATES)
MATRIX_PAIR_KEYS = (
    "latitudebase",
    "longitudebase",
    "latitudecomparacao",
    "longitudecomparacao",
)


def road_distances(site_distances: DataFrame) -> DataFrame:
    """Deduplicate the matrix to one row per origin and destination, taking the minimum of conflicting values."""
    return (
        site_distances.dropna(subset=MATRIX_PAIR_KEYS)
        .groupBy(*MATRIX_PAIR_KEYS)
        .agg(F.min("distanciavalor"), F.min("duracaovalor"))
        .toDF(*COORDINATE_PAIR_KEYS, "metres", "expected_seconds")
    )


def get_site_coordinates(sites: DataFrame) -> DataFrame:
    """Return each `site_id` with its `latitude` and `longitude`, normalized to the matrix's format."""
    return sites.select(
        col("id").alias("site_id"),
        *(
            normalize_decimal_separator(name).alias(name)
            for name in ("latitude", "longitude")
        )
    )


def with_metres(
    rows: DataFrame, roads: DataFrame, origin: Column, destination: Column, name: str
) -> DataFrame:
    """Add the road distance between two structs with `latitude` and `longitude` as column `name`; null if unknown.

    `roads` is the output of `road_distances`.
    """
    coordinates = (
        origin.latitude,
        origin.longitude,
        destination.latitude,
        destination.longitude,
    )
    return (
        rows.withColumns(dict(zip(COORDINATE_PAIR_KEYS, coordinates, strict=True)))
        .join(
            roads.select(*COORDINATE_PAIR_KEYS, col("metres").alias(name)),
            list(COORDINATE_PAIR_KEYS),
            "left",
        )
        .drop(*COORDINATE_PAIR_KEYS)
    )


def with_road(
    rows: DataFrame, sites: DataFrame, site_distances: DataFrame
) -> DataFrame:
    """Add the `metres` and `expected_seconds` from `from_site` to `to_site`; null if unknown.

    Joining each table separately lets Spark decide whether to broadcast it based on its file size.
    """
    site_coordinates = get_site_coordinates(sites)
    return (
        rows.join(
            site_coordinates.toDF("from_site", *FROM_COORDINATES), "from_site", "left"
        )
        .join(site_coordinates.toDF("to_site", *TO_COORDINATES), "to_site", "left")
        .join(road_distances(site_distances), list(COORDINATE_PAIR_KEYS), "left")
        .select(*rows.columns, "metres", "expected_seconds")
    )


def site_roads(sites: DataFrame, site_distances: DataFrame) -> DataFrame:
    """Return `from_site`, `to_site` and `metres` for each pair of sites with a known distance."""
    site_coordinates = get_site_coordinates(sites)
    return (
        road_distances(site_distances)
        .dropna(subset="metres")
        .join(
            site_coordinates.toDF("from_site", *FROM_COORDINATES),
            list(FROM_COORDINATES),
        )
        .join(site_coordinates.toDF("to_site", *TO_COORDINATES), list(TO_COORDINATES))
        .select("from_site", "to_site", "metres")
    )
