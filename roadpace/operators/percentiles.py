"""Exact percentiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in the memory of one task. Here the values are counted
and ranked in a distributed sort, and a percentile is a regular aggregate that selects the value at a given rank.

    rank_values(df, ["site"], "speed").aggregate([], percentile("speed", 0.85).alias("p85"))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, try_divide, when

from roadpace.functions import ColumnOrName, as_column
from roadpace.operators.ordered import OrderedGroups, build_ordered_groups
from roadpace.operators.scans import group_sum, running_sum


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, identity: Sequence[str] = ()
) -> OrderedGroups:
    """Rank each group's values for use with this module's aggregates. Nulls are kept but not ranked.

    If `identity` is given, rows are deduplicated on the keys, the value and those columns.
    """
    frequency = F.max(lit(1)) if identity else count("*")
    weight = when(col(value_col).isNotNull(), frequency).otherwise(0).cast("long")
    return (
        build_ordered_groups(df, keys, [value_col, *identity])
        .distinct(weight.alias("_weight"))
        .scan(_up_to=running_sum("_weight"), _total=group_sum("_weight"))
    )


def value_count(condition: Column | None = None) -> Column:
    """Count the non-null values, optionally only those that satisfy `condition`."""
    return F.sum(
        "_weight" if condition is None else when(condition, col("_weight")).otherwise(0)
    )


def value_mean(value_col: ColumnOrName) -> Column:
    """Return the mean of the values or of an expression over them, or null if there are no values."""
    return try_divide(F.sum(as_column(value_col) * col("_weight")), value_count())


def percentile(value_col: str, quantile: float) -> Column:
    """Interpolate linearly at position `quantile * (n - 1)` of the sorted values, or return null if there are none."""
    position = quantile * (col("_total") - 1)
    lower = _value_at_rank(value_col, floor(position) + 1)
    upper = _value_at_rank(value_col, ceil(position) + 1)
    return lower + (upper - lower) * F.max(position - floor(position))


def nearest_rank(value_col: str, quantile: float) -> Column:
    """Return the nearest-rank percentile: the `ceil(quantile * n)`-th smallest value."""
    return _value_at_rank(value_col, ceil(quantile * col("_total")))


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.min(when(col("_up_to") >= rank, col(value_col)))
