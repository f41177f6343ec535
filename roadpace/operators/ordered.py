"""Skew-tolerant window functions over ordered groups, which spread a hot key across multiple tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, struct, when

from roadpace.operators.scans import Scan, running_sum
from roadpace.operators.sizing import repartition_by_size
from roadpace.operators.slicing import SLICE, SkewSplit, split_oversized, split_periods


@dataclass(frozen=True)
class OrderedGroups:
    """An equivalent of `Window.partitionBy(keys).orderBy(order)` that scales to groups of any size.

    Regular groups use exactly that window, with one shuffle shared by all steps. Oversized groups, such as the
    placeholder plate, are windowed per slice, and the partial results are merged using one summary row per slice.
    The task count scales with the row count, so memory per task stays bounded.

        build_ordered_groups(df, ["plate"], ["time"]).distinct().scan(previous_time=lag("time")).rows()
    """

    keys: Sequence[str]
    order: Sequence[str]
    split: SkewSplit
    period: str | None = None
    is_dealt: bool = False

    def matching(self, filter_df: DataFrame | None) -> Self:
        """Semi-join with `filter_df`, if given. It must contain the keys and at most one row per group and day.

        This bounds its rows for the oversized groups, which are broadcast to avoid a shuffle join on a hot key.
        """
        if filter_df is None:
            return self

        def filter_sliced(df: DataFrame) -> DataFrame:
            hot_key_filter = filter_df.join(
                broadcast(self.split.sliced_keys), list(self.keys), "left_semi"
            )
            return df.join(broadcast(hot_key_filter), filter_df.columns, "left_semi")

        return self._map(
            lambda df: df.join(filter_df, filter_df.columns, "left_semi"), filter_sliced
        )

    def dealt(self) -> Self:
        """Repartition to co-locate each regular group and each slice, if not yet done. Call before widening rows."""
        return (
            self
            if self.is_dealt
            else replace(self._map(self._deal_whole, self._deal_sliced), is_dealt=True)
        )

    def distinct(
        self,
        *aggregates: Column,
        widen: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Self:
        """Deduplicate on the key and order columns, computing `aggregates` over each set of duplicates.

        Heavy duplication makes a group oversized, and those groups are pre-aggregated before any shuffle.
        `widen` is a row-wise step applied first, such as a lookup. Regular groups apply it after their shuffle.
        """

        def deduplicate(df: DataFrame, *dedup_cols: str) -> DataFrame:
            return (
                df.groupBy(*dedup_cols).agg(*aggregates)
                if aggregates
                else df.select(*dedup_cols).distinct()
            )

        deduplicated = self._map(
            lambda df: deduplicate(
                widen(self._deal_whole(df)), *self._group, *self.order
            ),
            lambda df: self._deal_sliced(
                deduplicate(widen(df), *self._slice, *self.order)
            ),
        )
        return replace(deduplicated, is_dealt=True)

    def scan(self, **scans: Scan) -> Self:
        """Add a column for each window function. Rows must be unique on `order` within each group."""
        return self.dealt()._map(
            lambda df: self._within(df, self._group, scans),
            lambda df: self._completed(self._within(df, self._slice, scans), scans),
        )

    def number_runs(self, output_col: str, continues_run: Column) -> Self:
        """Number each group's runs from 1. A row starts a new run unless `continues_run` is true for it."""
        return self.scan(
            **{output_col: running_sum(when(continues_run, 0).otherwise(1))}
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a filter, lookup or other row-wise transformation that preserves the existing columns."""
        return self._map(func, func)

    def locally(self, func: Callable[[DataFrame, Sequence[str]], DataFrame]) -> Self:
        """Apply `func`, passing the group or slice partition columns. Windows that include them need no shuffle."""
        return self.dealt()._map(
            lambda df: func(df, self._group), lambda df: func(df, self._slice)
        )

    def aggregate(self, extra_keys: Sequence[str], *aggregates: Column) -> DataFrame:
        """Aggregate by the group keys and `extra_keys`. Regular groups need no additional shuffle."""
        return self.transform(
            lambda df: df.groupBy(*self.keys, *extra_keys).agg(*aggregates)
        ).rows()

    def rows(self) -> DataFrame:
        """Return the rows of all groups as a single DataFrame."""
        unsliced = self.split.whole.drop(SLICE)
        sliced = self.split.sliced
        return unsliced if sliced is None else unsliced.unionByName(sliced.drop(SLICE))

    @property
    def _group(self) -> Sequence[str]:
        return self._slice if self.period else self.keys

    @property
    def _slice(self) -> Sequence[str]:
        return (
            [self.period, SLICE, self.keys[0]] if self.period else [*self.keys, SLICE]
        )

    def _map(
        self,
        unsliced_func: Callable[[DataFrame], DataFrame],
        sliced_func: Callable[[DataFrame], DataFrame],
    ) -> Self:
        sliced = None if self.split.sliced is None else sliced_func(self.split.sliced)
        return replace(
            self,
            split=replace(
                self.split, whole=unsliced_func(self.split.whole), sliced=sliced
            ),
        )

    def _deal_whole(self, df: DataFrame) -> DataFrame:
        return self._deal(df, self.keys, self.split.estimated_rows) if self.keys else df

    def _deal_sliced(self, df: DataFrame) -> DataFrame:
        return self._deal(df, self._slice, self.split.sliced_rows)

    def _deal(self, df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
        return (
            repartition_by_size(df, [self.period, SLICE], row_count, in_ranges=True)
            if self.period
            else repartition_by_size(df, keys, row_count)
        )

    def _within(
        self, df: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return df.withColumns(
            {name: scan.within(window) for name, scan in scans.items()}
        )

    def _completed(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        sort_key = struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carry_cols = {name: f"_carried_{name}" for name in scans}
        carry_values = (
            df.groupBy(*self.keys, SLICE)
            .agg(
                *(
                    scan.summary(sort_key, col(name)).alias(carry_cols[name])
                    for name, scan in scans.items()
                )
            )
            .withColumns(
                {
                    carry_cols[name]: scan.carry(col(carry_cols[name]), slice_window)
                    for name, scan in scans.items()
                }
            )
        )
        return (
            df.join(broadcast(carry_values), [*self.keys, SLICE], "left")
            .withColumns(
                {
                    name: scan.merge(col(name), col(carry_cols[name]))
                    for name, scan in scans.items()
                }
            )
            .drop(*carry_cols.values())
        )


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    proxy_df: DataFrame | None = None,
) -> OrderedGroups:
    """Group by the non-null columns `keys` (a single group if empty) and order ascending by `order_cols`.

    Eagerly samples `df`, or `proxy_df` if given as a cheaper, similarly distributed input; see `split_oversized`.
    """
    return OrderedGroups(
        keys, order_cols, split_oversized(df, keys, order_cols, proxy_df)
    )


def build_groups_by_period(
    df: DataFrame,
    period_col: str,
    key: str,
    order_cols: Sequence[str],
    proxy_df: DataFrame | None = None,
) -> OrderedGroups:
    """Build ordered groups by `key` and `period_col`, range-partitioned by key within a period; see `split_periods`.

    The output is clustered by period, so it can be numbered and written by day without another shuffle.
    """
    return OrderedGroups(
        [key, period_col],
        order_cols,
        split_periods(df, period_col, key, order_cols, proxy_df),
        period_col,
    )
