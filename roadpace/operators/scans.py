"""Window functions that can be computed slice by slice, for `OrderedGroups.scan`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    max_by,
    min_by,
    reverse,
)

from roadpace.functions import ColumnOrName

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function and the steps that merge its partial results across the slices of a group.

    within:  evaluates the function over the ordered rows of a group or slice.
    summary: aggregates a slice for use by other slices, given each row's position and `within` value.
    carry:   computes a slice's carry-over value from its group's summaries, over the ordered slices.
    merge:   combines a row's `within` value with its slice's carry-over value into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def lag(value: ColumnOrName) -> Scan:
    """Return the previous row's value, or null on a group's first row. Wrap nullable values in a struct."""
    return Scan(
        within=lambda row_window: F.lag(value).over(row_window),
        summary=lambda position, _: max_by(value, position),
        carry=lambda last_value, slice_window: F.lag(last_value).over(slice_window),
        merge=coalesce,
    )


def lead(value: ColumnOrName) -> Scan:
    """Return the next row's value, or null on a group's last row. Wrap nullable values in a struct."""
    return Scan(
        within=lambda row_window: F.lead(value).over(row_window),
        summary=lambda position, _: min_by(value, position),
        carry=lambda first_value, slice_window: F.lead(first_value).over(slice_window),
        merge=coalesce,
    )


def group_sum(value: ColumnOrName) -> Scan:
    """Return the sum over the entire group."""
    return Scan(
        within=lambda row_window: F.sum(value).over(
            row_window.rowsBetween(*_FULL_FRAME)
        ),
        summary=lambda *_: F.sum(value),
        carry=lambda subtotal, slice_window: F.sum(subtotal).over(
            slice_window.rowsBetween(*_FULL_FRAME)
        ),
        merge=lambda _, total: total,
    )


def running_sum(value: ColumnOrName) -> Scan:
    """Return the cumulative sum up to and including the current row. `value` must not be null."""
    return Scan(
        within=lambda row_window: F.sum(value).over(
            row_window.rowsBetween(*_RUNNING_FRAME)
        ),
        summary=lambda *_: F.sum(value),
        carry=lambda subtotal, slice_window: F.sum(subtotal).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=lambda local_sum, preceding_sum: local_sum
        + coalesce(preceding_sum, lit(0)),
    )


def running_max(value: ColumnOrName) -> Scan:
    """Return the cumulative maximum up to and including the current row."""
    return Scan(
        within=lambda row_window: F.max(value).over(
            row_window.rowsBetween(*_RUNNING_FRAME)
        ),
        summary=lambda *_: F.max(value),
        carry=lambda slice_max, slice_window: F.max(slice_max).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=greatest,
    )


def last_n(value: ColumnOrName, count: int) -> Scan:
    """Return an array of the last `count` non-null values, current row first. It is shorter at the start of a group."""

    def collect_reversed(column: ColumnOrName, window: WindowSpec) -> Column:
        return reverse(collect_list(column).over(window))

    return Scan(
        within=lambda row_window: collect_reversed(
            value, row_window.rowsBetween(1 - count, 0)
        ),
        summary=lambda position, local_values: max_by(local_values, position),
        carry=lambda tail, slice_window: flatten(
            collect_reversed(tail, slice_window.rowsBetween(-count, -1))
        ),
        merge=lambda local_values, preceding_values: F.slice(
            concat(local_values, preceding_values), 1, count
        ),
    )
