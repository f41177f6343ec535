"""Reject sightings that a vehicle could not have reached from its last accepted sighting, the *anchor*.

While every step is plausible, the anchor is the previous sighting and a window function is enough. After an
implausible step, each verdict depends on the earlier ones, so tasks scan the track sequentially up to the next time
gap that is long enough to travel from any site. Tracks with no implausible steps never leave the JVM.

An oversized track is split into slices that are scanned in parallel, each starting from an assumed anchor. Slices
whose assumed anchor was wrong are rescanned. A scan converges as soon as it accepts a sighting that a scan of the
full track also accepts, so two passes are usually enough; in the worst case each pass resolves one more slice.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lit,
    pmod,
    struct,
    to_date,
    when,
)

from roadpace.functions import clock
from roadpace.functions.speed import MAX_AVERAGE
from roadpace.operators.slicing import SLICE, split_oversized
from roadpace.plans.distances import site_roads
from roadpace.plans.readings import read_readings, filter_with_plate
from roadpace.sources.scratch import materialize
from roadpace.sources.tables import read_table

# Each task processes a bundle of tracks with its own copy of the road distances; smaller bundles are not worth that.
_MIN_BUNDLE_ROWS = 75_000

_TRACK_KEYS = ["plate", "day"]
_SLICE_KEYS = [*_TRACK_KEYS, SLICE]
_SIGHTING_COLUMNS = ["seen_at", "site_id"]
_ROW_COLUMNS = [*_SLICE_KEYS, *_SIGHTING_COLUMNS, "inherited"]
_VALIDATED_SCHEMA = (
    f"plate string, day date, {SLICE} int, seen_at timestamp_ntz, site_id bigint, inherited boolean, "
    "verdict struct<accepted:boolean, anchor_time:timestamp_ntz, anchor_site:bigint>"
)
_MICROS_PER_METRE_AT_ONE_KMH = 3_600_000
_VERDICT_TYPE = pa.struct(
    [
        ("accepted", pa.bool_()),
        ("anchor_time", pa.timestamp("us")),
        ("anchor_site", pa.int64()),
    ]
)


def validate_sightings(
    readings: DataFrame, roads: DataFrame, max_kmh: float = MAX_AVERAGE
) -> DataFrame:
    """Return each sighting with `accepted` and its anchor. A plate's first of the day is accepted with no anchor.

    `roads` is the output of `site_roads`. A sighting at an unknown distance from its anchor is accepted.
    """
    sightings = readings.select(
        "plate",
        to_date("seen_at").alias("day"),
        *_SIGHTING_COLUMNS,
        lit(False).alias("inherited"),
    )
    split = split_oversized(sightings, _TRACK_KEYS, _SIGHTING_COLUMNS)
    shuffle_partitions = int(
        sightings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_bundles = min(shuffle_partitions, split.estimated_rows // _MIN_BUNDLE_ROWS + 1)
    validate = partial(
        _compute_verdicts,
        roads=materialize(roads),
        bundles=num_bundles,
        max_kmh=max_kmh,
    )

    track_slices = split.whole.withColumn(SLICE, lit(0))
    if split.sliced is not None:
        sliced = materialize(split.sliced.distinct())
        track_slices = track_slices.unionByName(
            _with_inherited_anchors(sliced, _resolve_slice_anchors(sliced, validate))
        )
    return (
        validate(track_slices)
        .filter(~col("inherited"))
        .select("plate", *_SIGHTING_COLUMNS, "accepted", "anchor_time", "anchor_site")
    )


def _resolve_slice_anchors(
    sliced: DataFrame, validate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Iterate to convergence and return one row per slice with the anchor it `inherits` from the preceding slices."""
    null_anchor = lit(None).cast("struct<seen_at:timestamp_ntz, site_id:bigint>")
    slices = (
        sliced.select(*_SLICE_KEYS)
        .distinct()
        .withColumns({"inherits": null_anchor, "leaves": null_anchor})
    )
    inherited_anchor = lag("leaves").over(
        Window.partitionBy(*_TRACK_KEYS).orderBy(SLICE)
    )
    unresolved = slices
    while not unresolved.isEmpty():
        validated = validate(
            _with_inherited_anchors(
                sliced.join(unresolved, _SLICE_KEYS, "left_semi"), unresolved
            )
        )
        last_accepted = (
            validated.filter("accepted")
            .groupBy(*_SLICE_KEYS)
            .agg(F.max(struct(*_SIGHTING_COLUMNS)).alias("last_accepted"))
        )
        slices = materialize(
            slices.join(last_accepted, _SLICE_KEYS, "left")
            .withColumn("leaves", coalesce("last_accepted", "leaves"))
            .select(
                *_SLICE_KEYS,
                "leaves",
                inherited_anchor.alias("inherits"),
                col("inherits").alias("assumed"),
            )
        )
        unresolved = slices.filter(~col("inherits").eqNullSafe(col("assumed")))
    return slices


def _with_inherited_anchors(sightings: DataFrame, slices: DataFrame) -> DataFrame:
    """Add each slice's inherited anchor as an extra sighting, which sorts first and so initializes the scan."""
    anchors = slices.dropna(subset="inherits").select(
        *_SLICE_KEYS, "inherits.*", lit(True).alias("inherited")
    )
    return sightings.unionByName(anchors)


def _flag_certain_steps(
    pieces: DataFrame, roads: DataFrame, max_kmh: float
) -> DataFrame:
    """Deduplicate sightings and flag whether each is certain to be accepted and to have `before` as its anchor."""
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy(*_SIGHTING_COLUMNS)
    elapsed_micros = clock.to_micros(clock.seconds_between("before.seen_at", "seen_at"))

    def exceeds_max_speed(distance_col: str) -> Column:
        return (
            col(distance_col).cast("double") * _MICROS_PER_METRE_AT_ONE_KMH
            > max_kmh * elapsed_micros
        )

    # An uncertain segment starts at an implausible step and ends at a sighting that is plausible from any anchor.
    certainty_marker = when(exceeds_max_speed("metres"), False).when(
        ~exceeds_max_speed("longest").eqNullSafe(True), True
    )
    max_distances = roads.groupBy(col("to_site").alias("site_id")).agg(
        F.max("metres").alias("longest")
    )
    return (
        pieces.repartition(*_SLICE_KEYS)
        .distinct()
        .withColumn("before", lag(struct(*_SIGHTING_COLUMNS)).over(slice_window))
        .join(
            roads,
            (col("from_site") == col("before.site_id"))
            & (col("to_site") == col("site_id")),
            "left",
        )
        .join(max_distances, "site_id", "left")
        .withColumn(
            "surely_accepted",
            last(certainty_marker, ignorenulls=True).over(slice_window),
        )
        .withColumn(
            "surely_anchor", lag("surely_accepted", default=True).over(slice_window)
        )
        .select(*_ROW_COLUMNS, "before", "surely_accepted", "surely_anchor")
    )


def _compute_verdicts(
    pieces: DataFrame, roads: DataFrame, bundles: int, max_kmh: float
) -> DataFrame:
    """Compute the verdicts for every track slice, scanning only the uncertain sightings sequentially."""
    steps = materialize(_flag_certain_steps(pieces, roads, max_kmh))
    is_certain = col("surely_accepted") & col("surely_anchor")
    scanned = _walk(steps.filter(~is_certain), roads, bundles, max_kmh)
    return scanned.union(
        steps.filter(is_certain).select(*_ROW_COLUMNS, "surely_accepted", "before.*")
    )


def _walk(
    doubtful: DataFrame, roads: DataFrame, bundles: int, max_kmh: float
) -> DataFrame:
    """Validate the uncertain track segments with a sequential scan.

    Within each bundle, the road distances to its sites sort before the sightings, and a task streams through both.
    This avoids a broadcast, and a task holds one batch and one anchor regardless of track length.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_rows(records: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
            return zip(
                *(records[name].cast("int64").to_numpy().tolist() for name in columns),
                strict=True,
            )

        distances, anchor = {}, None
        for batch in batches:
            road_rows = batch.select(["from_site", "site_id", "metres"]).drop_null()
            distances.update(
                ((src, dst), metres)
                for src, dst, metres in iter_rows(road_rows, *road_rows.column_names)
            )
            sightings = batch.filter(batch["plate"].is_valid())
            verdicts = []
            for micros, site, starts_segment, *previous in iter_rows(
                sightings,
                *_SIGHTING_COLUMNS,
                "surely_anchor",
                "time_before",
                "from_site",
            ):
                anchor = previous if starts_segment else anchor
                distance = distances.get((anchor[1], site), 0)
                accepted = distance * _MICROS_PER_METRE_AT_ONE_KMH <= max_kmh * (
                    micros - anchor[0]
                )
                verdicts.append((accepted, *anchor))
                anchor = (micros, site) if accepted else anchor
            yield sightings.select(_ROW_COLUMNS).append_column(
                "verdict", pa.array(verdicts, _VERDICT_TYPE)
            )

    bundled = doubtful.select(
        *_ROW_COLUMNS,
        "surely_anchor",
        col("before.seen_at").alias("time_before"),
        col("before.site_id").alias("from_site"),
        pmod(F.hash(*_SLICE_KEYS), bundles).alias("bundle"),
    )
    # Do not add anything between the repartition and the scan that could trigger another shuffle.
    return (
        bundled.select("bundle", "site_id")
        .distinct()
        .join(roads.withColumnRenamed("to_site", "site_id"), "site_id")
        .unionByName(bundled, allowMissingColumns=True)
        .repartitionById(bundles, "bundle")
        .sortWithinPartitions("bundle", *_SLICE_KEYS, *_SIGHTING_COLUMNS)
        .mapInArrow(scan_partition, _VALIDATED_SCHEMA)
        .select(*_ROW_COLUMNS, "verdict.*")
    )


def implausible_sighting_filter(
    spark: SparkSession, data_dir: str, max_kmh: float = MAX_AVERAGE
) -> DataFrame:
    """Clean each plate's daily track by rejecting the sightings it could not have reached in time."""
    roads = site_roads(
        read_table(spark, data_dir, "sites"),
        read_table(spark, data_dir, "site_distances"),
    )
    return validate_sightings(
        filter_with_plate(read_readings(spark, data_dir)), roads, max_kmh
    )
