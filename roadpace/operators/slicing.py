"""Detect skewed groups that are too large for one task and split them into consecutive slices.

Slice boundaries are sampled, as in range partitioning, and then fixed. A row's slice is therefore a pure function
of its values and is deterministic across task retries. The boundaries affect only how work is distributed, never
the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from roadpace.operators.sizing import get_rows_per_task, estimate_task_count

SLICE = "_slice"

# Session config key for the minimum slice size that justifies a task. Groups are split from about twice this size.
MIN_SLICE_ROWS_SETTING = "spark.roadpace.minSliceRows"
MIN_SLICE_ROWS = 50_000
# Large inputs use larger slices, targeting this many per average shuffle partition.
SLICES_PER_PARTITION = 4
# Caps the number of boundaries, since they are collected and broadcast.
MAX_SLICES = 200_000

# With this many sampled rows per slice, slice sizes vary by about 25%.
_SAMPLES_PER_SLICE = 16
# Boundaries use only the leading sort columns. Rows that tie on those share a slice.
_BOUNDARY_COLUMNS = 3
_MAX_LISTED_KEYS = 10


@dataclass(frozen=True)
class SkewSplit:
    """The rows of non-skewed groups (`whole`) and the rows and keys of any skewed groups (`sliced`, `sliced_keys`).

    `estimated_rows` is the estimated total row count, of which about `sliced_rows` are sliced.
    """

    estimated_rows: int
    whole: DataFrame
    sliced: DataFrame | None = None
    sliced_keys: DataFrame | None = None
    sliced_rows: int = 0


def split_oversized(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample_source: DataFrame | None = None,
) -> SkewSplit:
    """Separate the skewed groups and number their slices so that `SLICE` increases with `order_by`.

    Pass a table scan or a materialized table. Shuffle output would be recomputed for the sample, and if it were
    already partitioned by the keys, Spark would not redistribute the slices. If given, `sample_source` is sampled
    instead of `rows`. It should be cheaper to compute and have similar keys and leading `order_by` columns.
    """
    source = rows if sample_source is None else sample_source
    position = struct(
        *takewhile(lambda name: name in source.columns, order_by[:_BOUNDARY_COLUMNS])
    )
    positions = source.select(*keys, position.alias("_cut"))
    boundaries, estimated_rows, rows_per_slice = _choose_slice_boundaries(
        positions, keys
    )
    if not boundaries:
        return SkewSplit(estimated_rows, rows)

    boundaries_df = rows.sparkSession.createDataFrame(
        boundaries, positions.select(*keys, array("_cut").alias("_cuts")).schema
    )
    if keys:
        non_skewed = rows.join(
            broadcast(boundaries_df.select(*keys)), list(keys), "left_anti"
        )
        skewed = rows.filter(_build_pushdown_filter(keys[0], boundaries[keys[0]])).join(
            broadcast(boundaries_df), list(keys)
        )
    else:
        non_skewed = rows.filter(lit(False))
        skewed = rows.withColumn("_cuts", boundaries_df.scalar())
    sliced = _with_slice(skewed, position, max(map(len, boundaries["_cuts"])))
    num_slices = sum(map(len, boundaries["_cuts"])) + len(boundaries)
    return SkewSplit(
        estimated_rows,
        non_skewed,
        sliced,
        boundaries_df.select(*keys),
        num_slices * rows_per_slice,
    )


def split_periods(
    rows: DataFrame,
    period: str,
    key: str,
    order_by: Sequence[str],
    sample_source: DataFrame | None = None,
) -> SkewSplit:
    """Split groups keyed by `key` and `period` like `split_oversized`, but also assign a `SLICE` to non-skewed groups.

    Within a period, `SLICE` increases with `key` and then `order_by`. A slice holds either part of one skewed group
    or a range of complete non-skewed groups.
    """
    source = rows if sample_source is None else sample_source
    position = struct(
        *takewhile(
            lambda name: name in source.columns, [key, *order_by][:_BOUNDARY_COLUMNS]
        )
    )
    positions = source.select(period, position.alias("_cut"))
    boundaries, estimated_rows, rows_per_slice = _choose_slice_boundaries(
        positions, [period]
    )
    if not boundaries:
        # Catalyst would drop a constant from the grouping keys but not from the shuffle, causing a second shuffle.
        return SkewSplit(estimated_rows, rows.withColumn(SLICE, explode(array(lit(0)))))

    spark = rows.sparkSession
    max_boundaries = max(map(len, boundaries["_cuts"]))
    boundaries_df = spark.createDataFrame(
        boundaries, positions.select(period, array("_cut").alias("_cuts")).schema
    )
    boundaries_df = broadcast(boundaries_df.withColumn("_keys", col("_cuts")[key]))

    # Two boundaries enclose up to three slices: the end of a skewed group, non-skewed groups, and the start of the
    # next skewed group.
    def assign_range_slices(df: DataFrame) -> DataFrame:
        joined = df.join(
            boundaries_df.select(period, col("_keys").alias("_cuts")), period, "left"
        )
        return _with_slice(joined, col(key), max_boundaries).withColumn(
            SLICE, 3 * col(SLICE) + 1
        )

    skewed_groups = _find_groups_with_multiple_boundaries(boundaries, period, key)
    if not skewed_groups:
        return SkewSplit(estimated_rows, assign_range_slices(rows))
    sliced_keys = spark.createDataFrame(
        skewed_groups.select([key, period]), rows.select(key, period).schema
    )
    skewed = rows.filter(_build_pushdown_filter(key, skewed_groups[key])).join(
        broadcast(sliced_keys), [key, period], "left_semi"
    )
    matches_lower_boundary_key = get("_keys", col(SLICE) - 1) == col(key)
    sliced = (
        _with_slice(skewed.join(boundaries_df, period), position, max_boundaries)
        .withColumn(
            SLICE, 3 * col(SLICE) + when(matches_lower_boundary_key, 0).otherwise(2)
        )
        .drop("_keys")
    )
    non_skewed = assign_range_slices(
        rows.join(broadcast(sliced_keys), [key, period], "left_anti")
    )
    num_slices = pc.sum(skewed_groups["count_all"]).as_py() + len(skewed_groups)
    return SkewSplit(
        estimated_rows, non_skewed, sliced, sliced_keys, num_slices * rows_per_slice
    )


def _find_groups_with_multiple_boundaries(
    boundaries: pa.Table, period: str, key: str
) -> pa.Table:
    """Return the groups containing at least two of their period's boundaries, with the count as `count_all`."""
    boundary_lists = boundaries["_cuts"].combine_chunks()
    exploded = pa.table(
        {
            key: boundary_lists.flatten().field(key),
            period: boundaries[period].take(boundary_lists.value_parent_indices()),
        }
    )
    return (
        exploded.group_by([key, period])
        .aggregate([([], "count_all")])
        .filter(pc.field("count_all") >= 2)
    )


def _choose_slice_boundaries(
    positions: DataFrame, keys: Sequence[str]
) -> tuple[pa.Table | None, int, int]:
    """Return the slice boundaries of any skewed groups, the estimated total rows and the estimated rows per slice."""
    conf = positions.sparkSession.conf
    min_rows = min(
        int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
        get_rows_per_task(positions.sparkSession),
    )
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    samples_per_slice = min(_SAMPLES_PER_SLICE, min_rows)

    sample = positions.sample(samples_per_slice / min_rows, seed=1).persist()
    try:
        sample_count = sample.count()
        estimated_rows = sample_count * min_rows // samples_per_slice
        num_tasks = max(
            num_partitions, estimate_task_count(positions.sparkSession, estimated_rows)
        )
        max_slices = min(SLICES_PER_PARTITION * num_tasks, MAX_SLICES)
        downsampled = sample.sample(
            min(1.0, max_slices * samples_per_slice / max(sample_count, 1)), seed=2
        )
        boundaries = (
            _select_boundaries_from_sample(
                downsampled, keys, samples_per_slice
            ).toArrow()
            if sample_count >= 2 * samples_per_slice
            else None
        )
    finally:
        sample.unpersist()
    return boundaries, estimated_rows, max(min_rows, estimated_rows // max_slices)


def _build_pushdown_filter(key: str, skewed_values: pa.ChunkedArray) -> Column:
    """Build a filter on the skewed key values if there are few. Unlike the later join, it pushes down to the scan."""
    values = skewed_values.unique().to_pylist()
    can_push_down = len(values) <= _MAX_LISTED_KEYS and all(
        isinstance(value, str | int) for value in values
    )
    return col(key).isin(*values) if can_push_down else lit(True)


def _select_boundaries_from_sample(
    sample: DataFrame, keys: Sequence[str], samples_per_slice: int
) -> DataFrame:
    """Return the sorted boundaries (`_cuts`) of each group large enough for at least two slices."""
    return (
        sample.withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .filter(col("_rank") % samples_per_slice == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        .filter(size("_cuts") >= 2)
    )


def _with_slice(rows: DataFrame, position: Column, max_boundaries: int) -> DataFrame:
    """Add `SLICE`, the number of `_cuts` at or before each row, using binary search with one projection per bit."""
    rows = rows.withColumns({"_position": position, SLICE: lit(0)})
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = col(SLICE) + 2**bit
        boundary_reached = get("_cuts", candidate_slice - 1) <= col("_position")
        rows = rows.withColumn(
            SLICE, when(boundary_reached, candidate_slice).otherwise(col(SLICE))
        )
    # Catalyst traces join keys by inlining projections, which would triple the expression size with every bit. A
    # generator acts as an optimization barrier.
    return rows.drop("_cuts", "_position").withColumn(SLICE, explode(array(SLICE)))
