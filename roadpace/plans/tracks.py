"""Order each plate's sightings and derive steps, legs and trips, all of which can span midnight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from roadpace.functions import clock
from roadpace.operators.ordered import OrderedGroups, build_ordered_groups
from roadpace.operators.scans import lag

# A longer gap between a vehicle's sightings is treated as a stop.
MAX_GAP_SECONDS = 1800
MIN_LEG_SECONDS = 1

LEG_COLUMNS = (
    "plate",
    "from_time",
    "from_site",
    "to_time",
    "to_site",
    "travel_seconds",
)


def build_tracks(readings: DataFrame, **aggregates: Column) -> OrderedGroups:
    """Build one *step* per sighting by pairing it with the plate's previous sighting, ordered by time and then site.

    A step has the `LEG_COLUMNS`; the `from_` columns are null for a plate's first sighting. Each of `aggregates` is
    computed over a sighting's readings and appears as `from_<name>` and `to_<name>`.
    """
    field_names = ("time", "site", *aggregates)
    renamed = readings.withColumnsRenamed({"seen_at": "to_time", "site_id": "to_site"})

    def with_step_columns(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(
                {f"from_{name}": col(f"_before.to_{name}") for name in field_names}
            )
            .withColumn("travel_seconds", clock.seconds_between("from_time", "to_time"))
            .drop("_before")
        )

    return (
        build_ordered_groups(renamed, ["plate"], ["to_time", "to_site"])
        .distinct(
            *(aggregate.alias(f"to_{name}") for name, aggregate in aggregates.items())
        )
        .scan(_before=lag(struct(*(f"to_{name}" for name in field_names))))
        .transform(with_step_columns)
    )


def is_leg() -> Column:
    """Check whether a step is a *leg*: a drive from one site to another without a stop."""
    site_changed = col("from_site") != col("to_site")
    return site_changed & col("travel_seconds").between(
        MIN_LEG_SECONDS, MAX_GAP_SECONDS
    )


def continues_trip() -> Column:
    """Check whether a step continues a *trip*: consecutive sightings at most `MAX_GAP_SECONDS` apart."""
    return coalesce(col("travel_seconds") <= MAX_GAP_SECONDS, lit(False))


def build_legs(readings: DataFrame) -> DataFrame:
    """Return one row per leg in the output of `build_tracks`."""
    return build_tracks(readings).rows().filter(is_leg()).select(*LEG_COLUMNS)


def leg_counts(readings: DataFrame) -> DataFrame:
    """Count the `legs` per `from_site` and `to_site`, giving the observed road network."""
    return (
        build_legs(readings)
        .groupBy("from_site", "to_site")
        .agg(count("*").alias("legs"))
    )


def trips(steps: OrderedGroups, *extra_aggregates: Column) -> DataFrame:
    """Sessionize the steps from `build_tracks` into one row per trip, numbered per plate.

    Each row has the trip's start and end times and sites, its sighting count and any `extra_aggregates`.
    """
    return steps.number_runs("trip_no", continues_trip()).aggregate(
        ["trip_no"],
        F.min("to_time").alias("start_time"),
        F.max("to_time").alias("end_time"),
        F.min(struct("to_time", "to_site")).to_site.alias("first_site"),
        F.max(struct("to_time", "to_site")).to_site.alias("last_site"),
        count("*").alias("sightings"),
        *extra_aggregates,
    )
