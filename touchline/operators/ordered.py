"""Ordered window functions for groups that may be too large for one task.

A window sorts each group on a single core. That works for most teams and seasons, but not for skewed keys such as a
very large league or a placeholder id. `OrderedGroups` first counts the rows per group. Small groups use a regular
window. Large ones are sorted across the cluster and split into slices. The window runs on each slice independently,
and the partial results are combined with carry-over values from the group's other slices, such as their total or
last row. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from touchline.functions.dates import floor_div
from touchline.operators.keyed import Order, skew_join
from touchline.sources.scratch import materialize

MAX_GROUP_ROWS = "spark.touchline.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the logic to combine its partial results across slices."""

    within: Callable[[WindowSpec], Column]
    slice_summary: Column
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def running_sum(value: Column | str) -> WindowMeasure:
    """Compute the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        slice_summary=F.sum(value),
        carried=lambda slice_sum, summary_window: F.sum(slice_sum).over(
            _cumulative_window(summary_window, -1)
        ),
        combine=lambda partial_sum, carry: partial_sum + coalesce(carry, lit(0)),
    )


def running_min(value: Column | str) -> WindowMeasure:
    """Compute the minimum non-null value up to and including the current row."""
    return WindowMeasure(
        within=lambda window: F.min(value).over(_cumulative_window(window, 0)),
        slice_summary=F.min(value),
        carried=lambda slice_min, summary_window: F.min(slice_min).over(
            _cumulative_window(summary_window, -1)
        ),
        combine=least,
    )


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within the group, as a bigint."""
    return replace(
        running_sum(lit(1)),
        within=lambda window: F.row_number().over(window).cast("bigint"),
    )


def lag(value: Column | str) -> WindowMeasure:
    """Get the previous row's value, which must be non-null. Wrap nullable columns in a struct."""
    return WindowMeasure(
        within=lambda window: F.lag(value).over(window),
        slice_summary=max_by(value, "_sequence"),
        carried=lambda last, summary_window: F.lag(last).over(summary_window),
    )


def lead(value: Column | str) -> WindowMeasure:
    """Get the next row's value, which must be non-null. Wrap nullable columns in a struct."""
    return WindowMeasure(
        within=lambda window: F.lead(value).over(window),
        slice_summary=min_by(value, "_sequence"),
        carried=lambda first, summary_window: F.lead(first).over(summary_window),
    )


def last_non_null(value: Column | str, before: bool = False) -> WindowMeasure:
    """Get the last non-null value up to the current row, which is included unless `before` is set."""
    return WindowMeasure(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_window(window, -1 if before else 0)
        ),
        slice_summary=max_by(value, when(isnotnull(value), col("_sequence"))),
        carried=lambda last, summary_window: F.last(last, ignorenulls=True).over(
            _cumulative_window(summary_window, -1)
        ),
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


class WindowScan(Protocol):
    def __call__(
        self, rows: DataFrame, order: Order, **measures: WindowMeasure
    ) -> DataFrame:
        """Add one column per measure, sorting each group by `order`, which must have no ties."""


class OrderedGroups:
    """Evaluates window measures over rows grouped by `keys`, treating null as a regular key value.

    The constructor eagerly counts the rows per group in `sized_by`. Pass either the input rows or a DataFrame that
    is cheaper to compute and has at least as many rows in each group.
    """

    def __init__(self, keys: Sequence[str], sized_by: DataFrame):
        self._keys = list(keys)
        self._max_rows = int(
            sized_by.sparkSession.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS))
        )
        self._hash = xxhash64(*keys)
        group_sizes = sized_by.groupBy(self._hash.alias("_hash")).count()
        large_groups = group_sizes.where(col("count") > self._max_rows).select("_hash")
        self._large = (
            materialize(large_groups) if large_groups.orderBy("_hash").take(1) else None
        )

    def subdivided(self, *keys: str) -> OrderedGroups:
        """Return a copy with additional grouping `keys`. Subgroups of a large group are still treated as large."""
        subgroups = copy(self)
        subgroups._keys = [*self._keys, *keys]
        return subgroups

    def apply(
        self, rows: DataFrame, transform: Callable[[DataFrame, WindowScan], DataFrame]
    ) -> DataFrame:
        """Run `transform` separately on small and large groups, each with the appropriate `WindowScan`.

        Small groups are shuffled only once, no matter how many per-group scans and aggregations are chained.
        """
        if self._large is None:
            return transform(rows, self._scan_whole)
        small_groups, large_groups = (
            skew_join(
                rows.withColumn("_hash", self._hash), self._large, ["_hash"], how
            ).drop("_hash")
            for how in ("left_anti", "left_semi")
        )
        return transform(small_groups, self._scan_whole).unionByName(
            transform(large_groups, self._scan_in_slices)
        )

    def scan(
        self, rows: DataFrame, order: Order, **measures: WindowMeasure
    ) -> DataFrame:
        """Run a single `WindowScan` over all groups."""
        return self.apply(rows, lambda df, scan: scan(df, order, **measures))

    def _scan_whole(
        self, rows: DataFrame, order: Order, **measures: WindowMeasure
    ) -> DataFrame:
        return _apply_window_measures(
            rows, Window.partitionBy(*self._keys).orderBy(*order), measures
        )

    def _scan_in_slices(
        self, rows: DataFrame, order: Order, **measures: WindowMeasure
    ) -> DataFrame:
        # Range partition boundaries are sampled, so materialize the sequence to keep it consistent in both branches.
        sorted_df = rows.orderBy(*self._keys, *order)
        sequenced = materialize(
            sorted_df.withColumn("_sequence", monotonically_increasing_id())
        )
        sliced = sequenced.withColumns(
            {
                "_group": struct(*self._keys),
                "_slice": floor_div(col("_sequence"), self._max_rows),
            }
        )
        slice_key = ["_group", "_slice"]

        summaries = sliced.groupBy(slice_key).agg(
            *(m.slice_summary.alias(name) for name, m in measures.items())
        )
        summary_window = Window.partitionBy("_group").orderBy("_slice")
        carry = struct(
            *(
                m.carried(col(name), summary_window).alias(name)
                for name, m in measures.items()
            )
        )
        with_carry = sliced.join(
            summaries.select(*slice_key, carry.alias("_carry")), slice_key
        )

        partial = _apply_window_measures(
            with_carry, Window.partitionBy(slice_key).orderBy("_sequence"), measures
        )
        combined_cols = (
            m.combine(col(name), col("_carry")[name]).alias(name)
            for name, m in measures.items()
        )
        return partial.select(*rows.columns, *combined_cols)


def _apply_window_measures(
    rows: DataFrame, window: WindowSpec, measures: dict[str, WindowMeasure]
) -> DataFrame:
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )
