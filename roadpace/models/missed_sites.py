"""Infer the radar sites that a vehicle passed without its plate being read.

If many vehicles are seen at A, B and C in sequence, and B fails to read one plate in eight, then some vehicles must
appear to go directly from A to C. Comparing that expected count with the other legs observed from A to C gives the
probability that such a leg passed B. The same holds for any number of consecutive missed sites. Each route is weighted
by how well its observed travel times fit the leg's, so a leg that is too fast or too slow is not matched to it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_prepend,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    hypot,
    lit,
    log,
    percentile,
    posexplode,
    product,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
    zip_with,
)

from roadpace.functions import clock, plates
from roadpace.operators.ordered import build_ordered_groups
from roadpace.plans.distances import with_road
from roadpace.plans.readings import filter_identified_vehicles, read_readings
from roadpace.plans.tracks import (
    LEG_COLUMNS,
    MAX_GAP_SECONDS,
    MIN_LEG_SECONDS,
    is_leg,
    build_tracks,
)
from roadpace.sources.scratch import materialize, materialized
from roadpace.sources.tables import Tables, read_parquet_tables

MIN_CONFIDENCE = 0.5
# Minimum distinct vehicles per route, so a route is never supported only by the vehicle being scored.
MIN_ROUTE_SUPPORT = 2
# Maximum ratio of route length to direct distance. Longer routes are treated as side trips, not travel from A to C.
MAX_DETOUR = 2.0

_SEGMENT_KEYS = ["from_site", "to_site"]
# Pseudo-count of legs attributed to a direct road without radars, even when missed reads explain all other legs.
_DIRECT_ROAD_PRIOR = 0.25
# Missed reads are correlated. These are the fraction of hard-to-read plates and their miss probability per radar.
_HARD_PLATES, _HARD_PLATE_MISS = 0.02, 0.8
# Bucket width for log durations, and the prior standard deviation assumed for small samples.
_PACE_WIDTH, _USUAL_SCATTER = 0.05, 0.3


def estimate_missed_read_odds(readings: DataFrame) -> DataFrame:
    """Estimate each site's `odds` of a missed read from its readings without a readable plate."""
    readable_count = count_if(plates.is_readable("plate"))
    return readings.groupBy("site_id").agg(
        ((F.count("*") - readable_count + 1) / (readable_count + 1)).alias("odds")
    )


def find_longest_runs(legs: DataFrame) -> DataFrame:
    """Find the longest run of two or more legs, starting at each leg, that would be one leg without its inner sites.

    A run has no repeated site and holds its legs' end `sites`, end `times` and `lengths`. It is otherwise limited only
    by the maximum leg duration. Legs are grouped by plate, contiguous `chain` and two adjacent half-hour buckets, which
    bounds a group at 3,600 legs for any plate.
    """
    start_bucket = clock.time_bucket("from_time", MAX_GAP_SECONDS)
    leg_struct = struct("from_time", "from_site", "to_time", "to_site", "metres")
    bucketed_legs = (
        build_ordered_groups(legs, ["plate"], ["from_time"])
        .dealt()
        .transform(
            lambda df: df.withColumn(
                "half_hour", explode(array(start_bucket, start_bucket - 1))
            )
        )
        .aggregate(
            ["chain", "half_hour"], sort_array(collect_list(leg_struct)).alias("legs")
        )
        .filter(size("legs") > 1)
    )
    sites = array_prepend("legs.to_site", col("from_site"))
    # An array matches its deduplicated version element-wise up to the first repeated site, and never after it.
    unique_prefix_length = size(
        array_compact(
            zip_with(sites, array_distinct(sites), lambda a, b: when(a == b, 1))
        )
    )
    run = F.filter(
        F.slice("legs", 1, unique_prefix_length - 1),
        lambda leg: leg.to_time - col("from_time") <= clock.interval(MAX_GAP_SECONDS),
    )
    return (
        bucketed_legs.select("*", posexplode("legs").alias("skipped", "first"))
        .select(
            "plate",
            "half_hour",
            "first.from_time",
            "first.from_site",
            _drop_first("legs", col("skipped")),
        )
        .filter(col("half_hour") == start_bucket)
        # Wrapping the run in a generator stops Catalyst from evaluating it again for the filter.
        .withColumn("run", explode(array(run)))
        .filter(size("run") > 1)
        .select(
            "plate",
            "from_time",
            "from_site",
            "run.to_site",
            "run.to_time",
            "run.metres",
        )
        .toDF("plate", "from_time", "from_site", "sites", "times", "lengths")
    )


def build_observed_routes(runs: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per intermediate site of each observed route, with travel time statistics.

    Routes are the prefixes, of two or more legs, of the materialized output of `find_longest_runs`. Runs are shuffled
    by their first three sites before being exploded into routes and sites, because exploding multiplies the row count.
    `time_share` is the mean fraction of the route's duration elapsed on passing the site at `position` in `via`.
    """

    def explode_route_sites(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        length = col("length")
        route_metres = aggregate(
            F.slice("lengths", 1, length), lit(0.0), lambda acc, metres: acc + metres
        )
        vehicle_route_window = Window.partitionBy(
            *partition_cols, "plate", "to_site", "via"
        ).orderBy("from_time")
        return (
            df.withColumn("length", explode(sequence(lit(2), size("sites"))))
            .withColumn("to_site", element_at("sites", length))
            .transform(with_road, tables["sites"], tables["site_distances"])
            .filter(coalesce(route_metres <= MAX_DETOUR * col("metres"), lit(True)))
            .withColumn("via", F.slice("sites", 1, length - 1))
            .withColumn(
                "route_seconds",
                clock.seconds_between("from_time", element_at("times", length)),
            )
            .withColumn("new_witness", row_number().over(vehicle_route_window) == 1)
            .select(
                "*",
                posexplode(F.slice("times", 1, length - 1)).alias(
                    "position", "passed_at"
                ),
            )
        )

    keyed_runs = runs.withColumns(
        {"second_site": get("sites", 0), "third_site": get("sites", 1)}
    )
    return (
        build_ordered_groups(
            keyed_runs, ["from_site", "second_site", "third_site"], ["plate"]
        )
        .locally(explode_route_sites)
        .aggregate(
            ["to_site", "via", "position"],
            F.count("*").alias("times_driven"),
            count_if("new_witness").alias("witnesses"),
            avg(
                clock.seconds_between("from_time", "passed_at") / col("route_seconds")
            ).alias("time_share"),
            _log_duration_stats("route_seconds").alias("on_route"),
        )
        .drop("second_site", "third_site")
        .filter(col("witnesses") >= MIN_ROUTE_SUPPORT)
        .withColumn("site_id", get("via", "position"))
    )


def select_most_likely_routes(
    routes: DataFrame, legs: DataFrame, missed_read_odds: DataFrame
) -> DataFrame:
    """Select the most likely `via` and its `confidence` for each segment and duration bucket (`pace`)."""
    segment_stats = legs.groupBy(*_SEGMENT_KEYS).agg(
        F.count("*").alias("seen"),
        _log_duration_stats("travel_seconds").alias("on_segment"),
        collect_set(_duration_bucket()).alias("paces"),
    )
    all_missed_odds = product("odds") + _HARD_PLATES * F.pow(
        _HARD_PLATE_MISS, F.count("*")
    )
    candidates = materialize(
        routes.join(missed_read_odds, "site_id")
        .groupBy(*_SEGMENT_KEYS, "via", "times_driven")
        .agg(
            (col("times_driven") * all_missed_odds).alias("expected"),
            F.min("on_route").alias("on_route"),
        )
        .join(segment_stats, _SEGMENT_KEYS)
        .withColumn(
            "explained", F.sum("expected").over(Window.partitionBy(*_SEGMENT_KEYS))
        )
    )
    # Radars also miss vehicles without recording a row. Correct with the weighted median observed-to-expected ratio.
    median_ratio = candidates.agg(
        percentile(col("seen") / col("explained"), 0.5, col("times_driven"))
    ).first()[0]
    scale = max(median_ratio or 1, 1)
    direct_leg_count = (
        greatest(col("seen") - 1 - scale * col("explained"), lit(0))
        + _DIRECT_ROAD_PRIOR
    )
    uniform_density = 1 / math.log(MAX_GAP_SECONDS / MIN_LEG_SECONDS)
    return (
        candidates.withColumn("pace", explode("paces"))
        .withColumn(
            "weight", scale * col("expected") * _duration_likelihood("on_route")
        )
        .groupBy(*_SEGMENT_KEYS, "pace")
        .agg(
            F.max(struct("weight", "via")).alias("best"),
            (
                F.sum("weight")
                + F.max(
                    direct_leg_count
                    * (_duration_likelihood("on_segment") + uniform_density)
                    / 2
                )
            ).alias("total"),
        )
        .select(
            *_SEGMENT_KEYS,
            "pace",
            "best.via",
            (col("best.weight") / col("total")).alias("confidence"),
        )
    )


def infer_missed_sites(
    readings: DataFrame, tables: Tables, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return one row per leg and likely missed site, with its `position` on the route and estimated passage time."""
    chained_legs = (
        build_tracks(filter_identified_vehicles(readings))
        .number_runs("chain", is_leg())
        .rows()
        .filter(is_leg())
    )
    legs = materialize(
        with_road(
            chained_legs.select(*LEG_COLUMNS, "chain"),
            tables["sites"],
            tables["site_distances"],
        )
    )
    with materialized(find_longest_runs(legs)) as runs:
        routes = materialize(build_observed_routes(runs, tables))
    likely_routes = select_most_likely_routes(
        routes, legs, estimate_missed_read_odds(readings)
    ).filter(col("confidence") >= min_confidence)
    route_sites = materialize(likely_routes.join(routes, [*_SEGMENT_KEYS, "via"]))
    estimated_time = col("from_time") + clock.interval(
        col("time_share") * col("travel_seconds")
    )
    return (
        legs.withColumn("pace", _duration_bucket())
        .join(route_sites, [*_SEGMENT_KEYS, "pace"])
        .select(
            *LEG_COLUMNS[:-1],
            (col("position") + 1).alias("position"),
            col("site_id").alias("missed_site"),
            estimated_time.alias("estimated_time"),
            "confidence",
            "witnesses",
        )
    )


def _drop_first(array_col: str, count: Column) -> Column:
    return F.slice(array_col, count + 1, size(array_col)).alias(array_col)


def _duration_bucket() -> Column:
    return F.round(log("travel_seconds") / _PACE_WIDTH).cast("int")


def _log_duration_stats(seconds_col: str) -> Column:
    """Aggregate log durations to a `mean` and a standard deviation (`scatter`) smoothed by two pseudo-observations."""
    count = F.count("*")
    stddev = sqrt(
        (count * var_pop(log(seconds_col)) + 2 * _USUAL_SCATTER**2) / (count + 2)
    )
    return struct(
        avg(log(seconds_col)).alias("mean"),
        hypot(stddev, 2 * _PACE_WIDTH).alias("scatter"),
    )


def _duration_likelihood(stats_col: str) -> Column:
    """Return the density of `pace` under Student's t with four degrees of freedom, which tolerates outliers."""
    scale = col(f"{stats_col}.scatter")
    z_score = (col("pace") * _PACE_WIDTH - col(f"{stats_col}.mean")) / scale
    return 0.375 * F.pow(1 + z_score**2 / 4, -2.5) / scale


def missed_site_inference(
    spark: SparkSession, data_dir: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Infer which radars missed a vehicle between two sightings, and when, from other vehicles' routes."""
    return infer_missed_sites(
        read_readings(spark, data_dir),
        read_parquet_tables(spark, data_dir),
        min_confidence,
    )
