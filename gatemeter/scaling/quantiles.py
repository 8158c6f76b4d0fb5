"""Exact quantiles for groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile, struct, when

from gatemeter.scaling.joins import join_lookup
from gatemeter.scaling.ordering import SLICE_COLUMN, RangePartitionedGroups
from gatemeter.scaling.reuse import materialize_with_metrics
from gatemeter.scaling.sizing import get_single_task_threshold


def exact_quantiles(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return ``group_cols``, ``value_count`` and the named quantiles for each group.

    Groups with no non-null values are omitted. Quantile p is at zero-based position ``p * (n - 1)``
    in the sorted values, with linear interpolation. Values are first aggregated into frequency
    counts, and Spark's ``percentile`` is used if there are few enough distinct values.
    """
    counts_df, (distinct_count,) = materialize_with_metrics(
        df.select(*group_cols, value.cast("double").alias("value"))
        .dropna(subset="value")
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("size"))
        .select(struct(*group_cols).alias("group"), "value", "size"),
        count("*"),
    )
    if distinct_count > get_single_task_threshold(df.sparkSession):
        quantiles_df = _quantiles_from_slices(counts_df, probabilities)
    else:
        quantiles_df = counts_df.groupBy("group").agg(
            F.sum("size").alias("value_count"),
            *(
                percentile("value", p, counts_df.size).alias(name)
                for name, p in probabilities.items()
            ),
        )
    return quantiles_df.select("group.*", "value_count", *probabilities)


def _quantiles_from_slices(
    counts_df: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles, using slice sizes to sort only the slices that hold a target position."""
    groups = RangePartitionedGroups.of(counts_df, ["group"], ["value"])
    positions = {
        name: (col("value_count") - 1) * p for name, p in probabilities.items()
    }
    target_positions = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]

    group_window = Window.partitionBy("group")
    target_slices_df = (
        groups.sliced.groupBy("group", SLICE_COLUMN)
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "first",
            F.sum("size").over(group_window.orderBy(SLICE_COLUMN)) - col("size"),
        )
        .withColumn("value_count", F.sum("size").over(group_window))
        .filter(reduce(or_, map(_contains_position, target_positions)))
        .drop("size")
    )
    return (
        join_lookup(groups.sliced, target_slices_df, ["group", SLICE_COLUMN])
        .withColumn(
            "first", col("first") + F.sum("size").over(groups.window) - col("size")
        )
        .groupBy("group", "value_count")
        .agg(
            *(
                _interpolate_at(position).alias(name)
                for name, position in positions.items()
            )
        )
    )


def _contains_position(position: Column) -> Column:
    """Check whether ``position`` is within the run of ``size`` values starting at ``first``."""
    return (position - col("first")).between(0, col("size") - 1)


def _interpolate_at(position: Column) -> Column:
    lower = F.max(when(_contains_position(floor(position)), col("value")))
    upper = F.max(when(_contains_position(ceil(position)), col("value")))
    weight = position - floor(position)
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
