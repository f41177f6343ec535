"""Detect vehicles that travel together.

A *meeting* is two plates seen at the same site within a few seconds. Sightings are bucketed into *cells*, keyed by
site and a time bucket of that length, so the self-join compares each sighting only with nearby ones.

Clock resets can still skew many plates into a few hot cells, where pair generation would be quadratic. Partners must
meet at n sites, though, so each plate can be pruned from the hot cells of its n - 1 hottest sites: if all of a pair's
n sites are hot, neither plate is pruned from the least hot one. This is the prefix filter of set-similarity joins,
and it applies equally to days. Pruned meetings are recovered only for the remaining candidate pairs. Plates with too
few sites or days are filtered out, and any cell that is still hot is salted into tiles to spread it across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roadpace.functions import clock
from roadpace.operators.components import connected_components
from roadpace.plans.readings import filter_identified_vehicles, read_readings, sightings
from roadpace.sources.scratch import materialize

# More vehicles than this cannot realistically pass a site within seconds. Affects the join strategy, never the result.
HOT_CELL_THRESHOLD = 100

_CELL_KEYS = ["site_id", "cell"]
_PAIR_KEYS = ["plate_a", "plate_b"]


@dataclass(frozen=True)
class PartnerCriteria:
    """Two plates are partners if they pass within `seconds` of each other at `sites` sites and on `days` days."""

    seconds: float = 3
    sites: int = 3
    days: int = 3


def find_partners(
    readings: DataFrame, criteria: PartnerCriteria, crowd: int = HOT_CELL_THRESHOLD
) -> DataFrame:
    """Return one row per partner pair, with its meeting, site and day counts and its first and last meeting times."""
    members = _filter_eligible_members(
        _assign_to_cells(materialize(sightings(readings)), criteria.seconds), criteria
    )
    hot_cells = _find_hot_cells(members, crowd)
    min_counts = {
        column: count
        for column, count in (("site_id", criteria.sites), ("day", criteria.days))
        if count > 1
    }
    if min_counts and not hot_cells.isEmpty():
        prune_col = max(
            min_counts,
            key=lambda column: _estimate_pruned_pairs(
                hot_cells, column, min_counts[column] - 1
            ),
        )
        meetings = _find_meetings_with_pruning(
            members,
            hot_cells,
            prune_col,
            min_counts[prune_col],
            criteria.seconds,
            crowd,
        )
    else:
        meetings = _find_meetings_tiled(members, hot_cells, criteria.seconds)
    # Nearly all pairs meet once, by chance. Filter them out before the aggregation, which reuses the window's shuffle.
    return (
        meetings.withColumn(
            "meetings", F.count("*").over(Window.partitionBy(*_PAIR_KEYS))
        )
        .filter(col("meetings") >= max(criteria.sites, criteria.days))
        .groupBy(*_PAIR_KEYS, "meetings")
        .agg(
            *_site_and_day_counts(),
            F.min("met_at").alias("first_meeting"),
            F.max("met_at").alias("last_meeting"),
        )
        .filter(_has_enough_sites_and_days(criteria))
    )


def group_partners(pairs: DataFrame) -> DataFrame:
    """Return each plate that has a partner, with the smallest plate and the size of its connected component."""
    edges = materialize(pairs.select(*_PAIR_KEYS))
    groups = connected_components(edges).toDF("plate", "group_plate")
    group_sizes = materialize(
        groups.groupBy("group_plate").agg(F.count("*").alias("group_size"))
    )
    endpoints = edges.select(explode(array(*_PAIR_KEYS)).alias("plate"))
    return (
        groups.join(group_sizes, "group_plate")
        .join(endpoints.groupBy("plate").agg(F.count("*").alias("partners")), "plate")
        .select("plate", "group_plate", "group_size", "partners")
    )


def _assign_to_cells(sightings_df: DataFrame, seconds: float) -> DataFrame:
    """Assign each sighting to its own cell (`leads` is true) and to the previous cell (`leads` is false).

    Cells never span midnight, so a cell's `day` number applies to every meeting in it.
    """
    width = next(
        width
        for width in range(1, clock.DAY + 1)
        if width >= seconds and clock.DAY % width == 0
    )
    return (
        sightings_df.withColumn("leads", explode(array(lit(True), lit(False))))
        .withColumn(
            "cell", clock.time_bucket("seen_at", width) - (~col("leads")).cast("int")
        )
        .withColumn("day", floor(col("cell") * width / clock.DAY))
    )


def _prefix_other_columns(members: DataFrame) -> DataFrame:
    return members.toDF(
        *(name if name in _CELL_KEYS else f"other_{name}" for name in members.columns)
    )


def _comes_first() -> Column:
    time = col("seen_at")
    other_time = col("other_seen_at")
    return (time < other_time) | (
        (time == other_time) & (col("plate") < col("other_plate"))
    )


def _filter_meetings(sighting_pairs: DataFrame, seconds: float) -> DataFrame:
    """Filter same-cell sighting pairs to meetings, keeping each meeting only in its earlier sighting's own cell."""
    return sighting_pairs.filter(
        (col("plate") != col("other_plate"))
        & when(_comes_first(), col("leads")).otherwise(col("other_leads"))
        & (F.abs(clock.seconds_between("seen_at", "other_seen_at")) <= seconds)
    ).select(
        least("plate", "other_plate").alias("plate_a"),
        greatest("plate", "other_plate").alias("plate_b"),
        least("seen_at", "other_seen_at").alias("met_at"),
        "site_id",
        "day",
    )


def _site_and_day_counts() -> list[Column]:
    """Count distinct sites and days with sets: cardinality is low, and `count_distinct` would duplicate every row."""
    columns_by_alias = {"site_count": "site_id", "day_count": "day"}
    return [
        size(collect_set(column)).cast("long").alias(name)
        for name, column in columns_by_alias.items()
    ]


def _has_enough_sites_and_days(criteria: PartnerCriteria) -> Column:
    return (col("site_count") >= criteria.sites) & (col("day_count") >= criteria.days)


def _filter_eligible_members(
    members: DataFrame, criteria: PartnerCriteria
) -> DataFrame:
    """Keep the cell members whose plate appears at enough sites and on enough days to have a partner."""
    eligible_plates = (
        members.groupBy("plate")
        .agg(*_site_and_day_counts())
        .filter(_has_enough_sites_and_days(criteria))
        .select("plate")
    )
    return materialize(members.join(materialize(eligible_plates), "plate", "left_semi"))


def _find_hot_cells(members: DataFrame, crowd: int) -> DataFrame:
    """Return the cells with more than `crowd` members, with their member `count` and the number of `tiles` needed."""
    hot_cells = members.groupBy(*_CELL_KEYS, "day").count().filter(col("count") > crowd)
    return materialize(hot_cells.withColumn("tiles", ceil(col("count") / crowd)))


def _find_meetings_tiled(
    members: DataFrame, hot_cells: DataFrame, seconds: float
) -> DataFrame:
    """Find meetings with a salted self-join: hash each leading sighting to one tile and replicate members to all."""
    tiled = members.join(
        hot_cells.select(*_CELL_KEYS, "tiles"), _CELL_KEYS, "left"
    ).fillna({"tiles": 1})
    leading = tiled.filter("leads").withColumn(
        "tile", pmod(xxhash64("plate", "seen_at"), "tiles")
    )
    replicated = _prefix_other_columns(tiled).withColumn(
        "tile", explode(sequence(lit(0), col("other_tiles") - 1))
    )
    return _filter_meetings(
        leading.join(replicated, [*_CELL_KEYS, "tile"]).filter(_comes_first()), seconds
    )


def _estimate_hot_cell_pairs(hot_cells: DataFrame, prune_col: str) -> DataFrame:
    """Estimate the number of pairs that hot cells would generate for each site or day."""
    return hot_cells.groupBy(prune_col).agg(F.sum(F.pow("count", 2)).alias("pressure"))


def _estimate_pruned_pairs(
    hot_cells: DataFrame, prune_col: str, num_pruned: int
) -> float:
    """Estimate the pairs avoided by pruning every plate from the `num_pruned` hottest sites or days."""
    return sum(
        row.pressure
        for row in _estimate_hot_cell_pairs(hot_cells, prune_col)
        .orderBy(desc("pressure"))
        .take(num_pruned)
    )


def _find_meetings_with_pruning(
    members: DataFrame,
    hot_cells: DataFrame,
    prune_col: str,
    min_distinct: int,
    seconds: float,
    crowd: int,
) -> DataFrame:
    """Return all meetings of pairs that meet in at least `min_distinct` values of `prune_col`, and some of others."""
    cell_costs = materialize(
        hot_cells.join(
            _estimate_hot_cell_pairs(hot_cells, prune_col), prune_col
        ).select(*_CELL_KEYS, "pressure")
    )
    members_with_cost = members.join(cell_costs, _CELL_KEYS, "left")
    prune_key = struct("pressure", prune_col)
    hottest_keys = F.slice(
        sort_array(collect_set(prune_key), asc=False), 1, min_distinct - 1
    ).alias("worst")
    pruned_keys = materialize(
        members_with_cost.dropna(subset="pressure").groupBy("plate").agg(hottest_keys)
    )
    is_pruned = coalesce(array_contains("worst", prune_key), lit(False)).alias(
        "sits_out"
    )
    members = materialize(
        members_with_cost.join(pruned_keys, "plate", "left").select(
            *members.columns, is_pruned
        )
    )

    unpruned_members = members.filter(~col("sits_out"))
    initial_meetings = materialize(
        _find_meetings_tiled(
            unpruned_members, _find_hot_cells(unpruned_members, crowd), seconds
        )
    )
    # Pruning can only drop a meeting in a hot cell that contains both plates.
    pruned_counts = pruned_keys.select("plate", size("worst"))
    candidate_pairs = (
        initial_meetings.join(pruned_counts.toDF("plate_a", "spared_a"), "plate_a")
        .join(pruned_counts.toDF("plate_b", "spared_b"), "plate_b")
        .groupBy(*_PAIR_KEYS, least("spared_a", "spared_b").alias("spared"))
        .agg(size(collect_set(prune_col)).alias("spread"))
        .filter(col("spread") + col("spared") >= min_distinct)
    )
    symmetric_pairs = (
        candidate_pairs.select(*_PAIR_KEYS)
        .union(candidate_pairs.select(*reversed(_PAIR_KEYS)))
        .toDF("plate", "other_plate")
    )
    recovered_pairs = (
        members.filter("sits_out")
        .join(materialize(symmetric_pairs), "plate")
        .join(_prefix_other_columns(members), [*_CELL_KEYS, "other_plate"])
        # If both sightings were pruned, the join matches in both directions; keep one to avoid duplicates.
        .filter(~col("other_sits_out") | (col("plate") < col("other_plate")))
    )
    return initial_meetings.unionByName(_filter_meetings(recovered_pairs, seconds))


def convoy_pairs(
    spark: SparkSession,
    data_dir: str,
    seconds: float = 3,
    sites: int = 3,
    days: int = 3,
) -> DataFrame:
    """Find pairs of vehicles that pass radars together at several sites and on several days."""
    return find_partners(
        filter_identified_vehicles(read_readings(spark, data_dir)),
        PartnerCriteria(seconds, sites, days),
    )


def convoy_groups(
    spark: SparkSession,
    data_dir: str,
    seconds: float = 3,
    sites: int = 3,
    days: int = 3,
) -> DataFrame:
    """Find groups of vehicles linked by repeatedly travelling together, such as fleets."""
    return group_partners(convoy_pairs(spark, data_dir, seconds, sites, days))
