"""Lags and running aggregates over groups that are too large for one task.

A regular window sends an entire group to one task. This module range-partitions the rows at sampled
boundaries into slices of similar size. Windows run within each slice, and only one row per boundary
is passed between slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lag,
    lit,
    sort_array,
    struct,
    when,
)

from gatemeter.scaling.reuse import with_pushdown_barrier, materialize
from gatemeter.scaling.sizing import sample_for_planning, get_shuffle_partitions

MAX_BOUNDARIES_PER_TASK = 32

SLICE_COLUMN = "_slice"
_IS_BOUNDARY = "_is_cut"
_IN_SPLIT_GROUP = "_in_cut_group"


@dataclass(frozen=True)
class RangePartitionedGroups:
    """Rows grouped on ``by``, ordered on ``order`` and tagged with a slice (range partition) ID."""

    sliced: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> RangePartitionedGroups:
        """Range-partition ``df``. The ``order_cols`` sort ascending and must be unique per group.

        The input is read more than once and must be deterministic, so materialize it first if it
        contains floating-point sums. An empty ``group_cols`` treats all rows as one group.
        """
        max_boundaries = MAX_BOUNDARIES_PER_TASK * get_shuffle_partitions(
            df.sparkSession
        )
        sample_df = sample_for_planning(
            df.select(*group_cols, *order_cols), max_boundaries
        )
        if sample_df is None:
            single_slice_cols = {
                SLICE_COLUMN: lit(0),
                _IS_BOUNDARY: lit(False),
                _IN_SPLIT_GROUP: lit(False),
            }
            return cls(
                df.withColumns(single_slice_cols), tuple(group_cols), tuple(order_cols)
            )
        sort_key = struct(struct(*group_cols).alias("group"), *order_cols)
        boundaries = materialize(
            sample_df.agg(sort_array(collect_list(sort_key)).alias("cuts"))
        ).scalar()
        sliced_df = _with_slice_id(
            df.withColumn("_place", sort_key), boundaries, max_boundaries
        )
        next_boundary = get(boundaries, col(SLICE_COLUMN))
        flags = {
            _IS_BOUNDARY: next_boundary == col("_place"),
            _IN_SPLIT_GROUP: next_boundary["group"] == col("_place.group"),
        }
        return cls(
            sliced_df.withColumns(flags).drop("_place"),
            tuple(group_cols),
            tuple(order_cols),
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with any added columns, excluding the internal slice columns."""
        return self.sliced.drop(SLICE_COLUMN, _IS_BOUNDARY, _IN_SPLIT_GROUP)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a group's rows within one slice."""
        return Window.partitionBy(*self.by, SLICE_COLUMN).orderBy(*self.order)

    def with_previous(self, **values: Column | str) -> RangePartitionedGroups:
        """Add the lag of each value within its group, which is null for the group's first row.

        Each boundary row is temporarily copied into the next slice to supply its first row's lag.
        """
        slice_offsets = when(col(_IS_BOUNDARY), lit([0, 1])).otherwise(lit([0]))
        lagged_df = (
            self.sliced.withColumn("_lent", explode(slice_offsets))
            .withColumn(SLICE_COLUMN, col(SLICE_COLUMN) + col("_lent"))
            .withColumns(
                {name: lag(value).over(self.window) for name, value in values.items()}
            )
        )
        return replace(self, sliced=lagged_df.filter(col("_lent") == 0).drop("_lent"))

    def with_running_sums(self, **values: Column | str) -> RangePartitionedGroups:
        """Add the running sum of each value within its group, including the current row."""
        return self._with_running(values, F.sum, lambda a, b: coalesce(a + b, a, b))

    def with_running_maxima(self, **values: Column | str) -> RangePartitionedGroups:
        """Add the running maximum of each value within its group, including the current row."""
        return self._with_running(values, F.max, greatest)

    def _with_running(
        self,
        values: dict[str, Column | str],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> RangePartitionedGroups:
        # Carry-over aggregates have one row per boundary, so the sample size bounds the broadcast.
        carry_window = Window.partitionBy("_group").orderBy(SLICE_COLUMN)
        carry_df = (
            self.sliced.filter(_IN_SPLIT_GROUP)
            .groupBy(struct(*self.by).alias("_group"), SLICE_COLUMN)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .select(
                "_group",
                (col(SLICE_COLUMN) + 1).alias("_into"),
                struct(
                    *(aggregate(name).over(carry_window).alias(name) for name in values)
                ).alias("_carried"),
            )
        )
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        join_condition = (col(SLICE_COLUMN) == col("_into")) & (
            struct(*self.by) == col("_group")
        )
        running_df = (
            self.sliced.withColumns(
                {
                    name: aggregate(value).over(running_window)
                    for name, value in values.items()
                }
            )
            .join(broadcast(carry_df), join_condition, "left")
            .withColumns(
                {name: combine(col("_carried")[name], col(name)) for name in values}
            )
        )
        return replace(self, sliced=running_df.drop("_group", "_into", "_carried"))


def _with_slice_id(df: DataFrame, boundaries: Column, max_boundaries: int) -> DataFrame:
    """Add the slice ID: the number of boundaries before ``_place``, found by binary search.

    Each boundary is the inclusive upper bound of its slice.
    """
    slice_id = col(SLICE_COLUMN)
    df = df.withColumn(SLICE_COLUMN, lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        is_past_boundary = get(boundaries, slice_id + (2**bit - 1)) < col("_place")
        df = df.withColumn(
            SLICE_COLUMN, slice_id + when(is_past_boundary, 2**bit).otherwise(0)
        )
    return with_pushdown_barrier(df, **{SLICE_COLUMN: slice_id})
