"""Detect incidents: traffic that is much slower than normal at several neighbouring radars at once.

Spot speeds and travel times are converted to log-scale *slowness* observations, and a model learns the baseline
slowness of each site and segment by hour. A site's time slot is *anomalous* if its slowness exceeds the baseline by a
large, statistically significant margin. Anomalous slots adjacent in space and time form one incident. Single-site
anomalies are excluded because they are just as likely to be a faulty radar or a stopped vehicle.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    exp,
    explode,
    hour,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev,
    struct,
    try_divide,
    when,
    window,
)

from roadpace.functions import clamp, clock, plates
from roadpace.models.learners import AdditiveEffectsRegressor
from roadpace.models.travel_time import with_features
from roadpace.operators.components import connected_components
from roadpace.plans.distances import site_roads
from roadpace.plans.readings import (
    DETECTION_KEYS,
    detections,
    filter_identified_vehicles,
    read_readings,
    filter_valid_speeds,
)
from roadpace.plans.tracks import build_legs
from roadpace.sources.scratch import materialize
from roadpace.sources.tables import Tables, read_parquet_tables

_DEFAULT_SPEED_KMH = 45
# For spot speeds, `from_site` equals `site_id`; for travel times, it is the previous site.
_LOCATION_KEYS = ["from_site", "site_id"]
_FEATURE_GROUPS = (
    _LOCATION_KEYS,
    ["is_spot", "weekend", "hour"],
    [*_LOCATION_KEYS, "weekend", "hour"],
)
# Clip each observation to about 2.7 times slower or faster than the baseline.
_MAX_EXCESS = 1.0


@dataclass(frozen=True)
class IncidentThresholds:
    """Thresholds for flagging a slot as anomalous and treating two sites as neighbours.

    min_slowdown: minimum slowdown factor relative to the baseline.
    min_score:    minimum number of standard errors above the baseline, given the vehicle count.
    """

    slot_minutes: int = 30
    min_slowdown: float = 1.6
    min_score: float = 3.5
    min_vehicles: int = 2
    neighbour_metres: int = 2000


def compute_excess_slowness(readings: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per spot speed and per leg, with the log slowdown factor relative to the baseline as `excess`.

    `vehicle` is the plate. Each detection with an unreadable plate is treated as a separate vehicle.
    """
    vehicle_key = when(plates.is_readable("plate"), col("plate")).otherwise(
        concat_ws(" ", *DETECTION_KEYS)
    )
    spot_slowness = detections(filter_valid_speeds(readings)).select(
        vehicle_key,
        "seen_at",
        "site_id",
        "site_id",
        F.log(_DEFAULT_SPEED_KMH / col("speed")),
    )
    leg_slowness = with_features(
        build_legs(filter_identified_vehicles(readings)), tables
    ).select(
        "plate",
        "to_time",
        "from_site",
        "to_site",
        col("log_seconds") - col("log_expected"),
    )
    observations = materialize(
        spot_slowness.union(leg_slowness).toDF(
            "vehicle", "seen_at", *_LOCATION_KEYS, "slowness"
        )
    ).withColumns(
        {
            "is_spot": col("from_site") == col("site_id"),
            "weekend": clock.is_weekend("seen_at"),
            "hour": hour("seen_at"),
            "unremarkable": lit(0.0),
        }
    )
    model = AdditiveEffectsRegressor.fit(
        observations,
        "slowness",
        "unremarkable",
        _FEATURE_GROUPS,
        _MAX_EXCESS,
        shrinkage=5,
    )
    excess = clamp(col("slowness") - col("prediction"), -_MAX_EXCESS, _MAX_EXCESS)
    return model.predict(observations).select(
        "vehicle", "seen_at", "site_id", excess.alias("excess")
    )


def find_anomalous_slots(
    observations: DataFrame, thresholds: IncidentThresholds
) -> DataFrame:
    """Return site time slots whose `excess` (see `compute_excess_slowness`) is large and statistically significant."""
    excess_stddev = observations.agg(stddev("excess")).scalar()
    return (
        observations.groupBy(
            "site_id", window("seen_at", f"{thresholds.slot_minutes} minutes")
        )
        .agg(
            avg("excess").alias("excess"),
            count_distinct("vehicle").alias("vehicles"),
            F.min(
                when(col("excess") >= log(thresholds.min_slowdown), col("seen_at"))
            ).alias("first_slowed"),
        )
        .withColumn(
            "score", try_divide(col("excess") * sqrt("vehicles"), excess_stddev)
        )
        .filter(col("vehicles") >= thresholds.min_vehicles)
        .filter(
            (col("excess") >= log(thresholds.min_slowdown))
            & (col("score") >= thresholds.min_score)
        )
        .withColumn(
            "slot",
            clock.time_bucket("window.start", thresholds.slot_minutes * clock.MINUTE),
        )
    )


def find_incidents(
    readings: DataFrame, tables: Tables, thresholds: IncidentThresholds
) -> DataFrame:
    """Return one row per incident with its time range, first and worst affected sites, extent and severity."""
    slots = materialize(
        find_anomalous_slots(compute_excess_slowness(readings, tables), thresholds)
    )
    slots = slots.withColumn("node", struct("slot", "site_id"))
    neighbours = site_roads(tables["sites"], tables["site_distances"]).filter(
        col("metres") <= thresholds.neighbour_metres
    )
    site_adjacency = (
        neighbours.select("from_site", "to_site")
        .union(slots.select("site_id", "site_id"))
        .distinct()
    )
    edges = (
        slots.join(site_adjacency, col("site_id") == col("from_site"))
        .withColumn("near_slot", explode(sequence(col("slot") - 1, col("slot") + 1)))
        .select(
            "node",
            struct(
                col("near_slot").alias("slot"), col("to_site").alias("site_id")
            ).alias("other"),
        )
        .filter(col("node") != col("other"))
        .join(slots.select(col("node").alias("other")), "other")
    )
    return (
        slots.join(connected_components(materialize(edges)), "node")
        .groupBy("component")
        .agg(
            F.min("window.start").alias("start_time"),
            F.max("window.end").alias("end_time"),
            min_by("site_id", struct("first_slowed", "site_id")).alias("first_site"),
            max_by("site_id", struct("score", "site_id")).alias("worst_site"),
            sort_array(collect_set("site_id")).alias("sites"),
            F.sum("vehicles").alias("slowed_passages"),
            exp(F.sum(col("excess") * col("vehicles")) / F.sum("vehicles")).alias(
                "slowdown"
            ),
            F.max("score").alias("peak_score"),
        )
        .withColumns(
            {
                "site_count": size("sites"),
                "sites": array_join(col("sites").cast("array<string>"), ","),
            }
        )
        .filter(col("site_count") > 1)
        .drop("component")
    )


def incident_detection(
    spark: SparkSession,
    data_dir: str,
    min_slowdown: float = IncidentThresholds.min_slowdown,
    neighbour_metres: int = IncidentThresholds.neighbour_metres,
) -> DataFrame:
    """Fit baseline speeds and travel times by location and hour, and flag slowdowns spanning neighbouring radars."""
    thresholds = IncidentThresholds(
        min_slowdown=min_slowdown, neighbour_metres=neighbour_metres
    )
    return find_incidents(
        read_readings(spark, data_dir), read_parquet_tables(spark, data_dir), thresholds
    )
