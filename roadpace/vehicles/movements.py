"""Legs, trips and routes computed over the full history, regardless of load window boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    hour,
    lit,
    reverse,
    row_number,
    size,
    struct,
    when,
)

from roadpace.functions import clock, speed
from roadpace.operators.scans import last_n
from roadpace.plans.distances import with_road
from roadpace.plans.readings import (
    filter_identified_vehicles,
    read_readings,
    sightings,
    filter_with_plate,
)
from roadpace.plans.tracks import continues_trip, build_legs, build_tracks, trips
from roadpace.sources.tables import Tables, read_parquet_tables, read_table

ROUTE_LENGTHS = (3, 4, 5)
TOP_ROUTES = 50


def with_speed(driven: DataFrame, tables: Tables) -> DataFrame:
    """Add each leg's `metres` and uncapped `speed_kmh`; both are null if the distance matrix lacks that direction."""
    return (
        with_road(driven, tables["sites"], tables["site_distances"])
        .drop("expected_seconds")
        .withColumn("speed_kmh", speed.average_speed_kmh("metres", "travel_seconds"))
    )


def measure_trips(readings: DataFrame, tables: Tables) -> DataFrame:
    """Return trips with the total `known_metres` of their steps and the number of `unknown_steps`."""
    steps = build_tracks(readings).transform(
        lambda df: with_road(df, tables["sites"], tables["site_distances"])
    )
    return trips(
        steps,
        coalesce(F.sum(when(continues_trip(), col("metres"))), lit(0)).alias(
            "known_metres"
        ),
        count_if(continues_trip() & col("metres").isNull()).alias("unknown_steps"),
    )


def count_trips_between_regions(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Count multi-site trips by origin region, destination region and start hour. Unknown regions are null."""
    site_regions = sites.select("id", "regiao_id")
    return (
        trips(
            build_tracks(readings),
            (F.min("to_site") != F.max("to_site")).alias("moved"),
        )
        .filter("moved")
        .join(site_regions.toDF("first_site", "from_region"), "first_site", "left")
        .join(site_regions.toDF("last_site", "to_region"), "last_site", "left")
        .groupBy("from_region", "to_region", hour("start_time").alias("start_hour"))
        .agg(
            count("*").alias("trips"),
            count_distinct("plate").alias("plates"),
            avg(clock.seconds_between("start_time", "end_time")).alias("mean_seconds"),
        )
    )


def find_top_routes(readings: DataFrame, top: int = TOP_ROUTES) -> DataFrame:
    """Return the most frequent 3-, 4- and 5-visit sequences in trips. Consecutive sightings at a site are one visit."""

    def build_trailing_route(length: int) -> Column:
        is_same_trip = ~array_contains(
            F.slice("visits.starts_trip", 1, length - 1), True
        )
        return when(is_same_trip, reverse(F.slice("visits.to_site", 1, length)))

    routes = explode(array(*map(build_trailing_route, ROUTE_LENGTHS)))
    rank_window = Window.partitionBy("route_length").orderBy(
        desc("occurrences"), "sites"
    )
    return (
        build_tracks(readings)
        .transform(
            lambda steps: steps.filter(
                ~continues_trip() | (col("from_site") != col("to_site"))
            )
        )
        .scan(
            visits=last_n(
                struct("to_site", (~continues_trip()).alias("starts_trip")),
                max(ROUTE_LENGTHS),
            )
        )
        .transform(
            lambda visits: visits.withColumn("sites", routes).dropna(subset="sites")
        )
        .aggregate(["sites"], count("*").alias("occurrences"))
        .groupBy("sites")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("plates"))
        .withColumn("route_length", size("sites"))
        # Spark applies the rank limit in every task before the shuffle, so no task receives all routes of one length.
        .withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= top)
        .withColumn("route", array_join(col("sites").cast("array<string>"), ">"))
        .select("route_length", "route_rank", "route", "occurrences", "plates")
    )


def summarise_fleet_by_active_days(readings: DataFrame) -> DataFrame:
    """Return the plate count, new plate count and share of sightings by month and number of active days."""
    day_bit = expr("shiftleft(1, dayofmonth(seen_at) - 1)")
    return (
        sightings(readings)
        .groupBy("plate", clock.start_of_month("seen_at").alias("month_start"))
        .agg(
            bit_count(bit_or(day_bit)).alias("active_days"),
            count("*").alias("sightings"),
        )
        .withColumn(
            "is_new",
            col("month_start")
            == F.min("month_start").over(Window.partitionBy("plate")),
        )
        .groupBy("month_start", "active_days")
        .agg(
            count("*").alias("plates"),
            count_if("is_new").alias("new_plates"),
            F.sum("sightings").alias("sightings"),
        )
        .withColumn(
            "traffic_share",
            col("sightings")
            / F.sum("sightings").over(Window.partitionBy("month_start")),
        )
    )


def vehicle_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every radar-to-radar movement with its time, distance and speed."""
    return with_speed(
        build_legs(filter_with_plate(read_readings(spark, data_dir))),
        read_parquet_tables(spark, data_dir),
    )


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each plate's sightings into trips, with their endpoints, length and known distance."""
    return measure_trips(
        filter_with_plate(read_readings(spark, data_dir)),
        read_parquet_tables(spark, data_dir),
    )


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between city regions by departure hour, the basic input for transport planning."""
    return count_trips_between_regions(
        filter_identified_vehicles(read_readings(spark, data_dir)),
        read_table(spark, data_dir, "sites"),
    )


def frequent_routes(
    spark: SparkSession, data_dir: str, top: int = TOP_ROUTES
) -> DataFrame:
    """Find the city's main corridors: the most frequent sequences of three, four and five radars."""
    return find_top_routes(
        filter_identified_vehicles(read_readings(spark, data_dir)), top
    )


def fleet_visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active vehicles, broken down by their number of active days."""
    return summarise_fleet_by_active_days(
        filter_identified_vehicles(read_readings(spark, data_dir))
    )
