"""Single-pass pre-aggregation of a log, shared by all reports by model, category and status.

Each method returns the same result as the operator of the same name applied to the full log.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    isnotnull,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from gatemeter.functions.measures import nan_to_null, is_success, token_total, total
from gatemeter.operators import costs, efficiency, profiling, swaps
from gatemeter.scaling.reuse import materialize


@dataclass(frozen=True)
class Rollup:
    """The count, sum and variance of each measure per model, category, status and ``is_scored``."""

    cells: DataFrame
    checked_columns: Sequence[str]

    @classmethod
    def of(cls, logs_df: DataFrame, checked_columns: Sequence[str] = ()) -> Rollup:
        """Eagerly aggregate the log, also counting missing values in ``checked_columns``."""
        measures = {
            "cost": nan_to_null("cost"),
            "quality_score": nan_to_null("quality_score"),
            "latency_ms": col("latency_ms"),
            "tokens": token_total(),
        }
        moments = (
            struct(
                count(value).alias("count"),
                F.sum(value).alias("sum"),
                var_pop(value).alias("variance"),
            ).alias(name)
            for name, value in measures.items()
        )
        is_scored = (is_success() & measures["quality_score"].isNotNull()).alias(
            "is_scored"
        )
        missing_counts = profiling.missing_count_exprs(
            logs_df.select(*checked_columns)
        ).values()
        cells_df = logs_df.groupBy(*profiling.DISTRIBUTION_COLUMNS, is_scored).agg(
            count("*").alias("rows"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            array(*missing_counts).cast("array<bigint>").alias("missing"),
            *moments,
        )
        return cls(materialize(cells_df), checked_columns)

    def dataset_profile(self, unique_users: Column) -> DataFrame:
        """Return the record count, time range and cost. The caller must compute ``unique_users``."""
        metrics_df = self.cells.agg(
            total("rows").alias("total_records"),
            count_distinct("model").alias("unique_models"),
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
            total("cost.sum").alias("total_cost"),
            _pooled_mean("cost").alias("avg_cost_per_request"),
        )
        first_col, *other_cols = metrics_df.columns
        return metrics_df.select(
            first_col, unique_users.alias("unique_users"), *other_cols
        )

    def missing_values(self) -> DataFrame:
        """Count the nulls and NaNs in each checked column."""
        indexed_cols = enumerate(self.checked_columns)
        count_exprs = {
            name: total(col("missing")[index]) for index, name in indexed_cols
        }
        return profiling.unpivot_missing_counts(self.cells, count_exprs)

    def value_distributions(self) -> DataFrame:
        """Count rows per category, model and status, ranked by descending frequency."""
        return profiling.value_distributions(self.cells, weight=col("rows"))

    def cost_summary(self, median: Column) -> DataFrame:
        """Summarise overall cost and token usage. The caller must compute ``median``."""
        overall_mean = self.cells.agg(_pooled_mean("cost")).scalar()
        metrics_df = self.cells.withColumn("cost_centre", overall_mean).agg(
            total("cost.sum").alias("total_cost"),
            _pooled_mean("cost").alias("avg_cost_per_request"),
            _pooled_stddev("cost").alias("cost_std"),
            total("tokens.sum").alias("total_tokens"),
            _pooled_mean("tokens").alias("avg_tokens_per_request"),
        )
        columns = metrics_df.columns
        return metrics_df.select(
            *columns[:2], median.alias("median_cost_per_request"), *columns[2:]
        )

    def ranked_costs(self, key: str) -> DataFrame:
        """Aggregate cost by model or category, ranked by descending total cost."""
        non_null_df = self.cells.filter(isnotnull(key))
        breakdown_df = non_null_df.groupBy(key).agg(
            total("cost.sum").alias("total_cost"),
            _pooled_mean("cost").alias("avg_cost"),
            F.sum("cost.count").alias("request_count"),
        )
        return costs.rank_by_total_cost(breakdown_df, key)

    def rating_summary(self) -> DataFrame:
        """Return the count, mean quality and mean latency of scored successful requests."""
        return self.cells.filter("is_scored").agg(
            total("rows").alias("scored_rows"),
            _pooled_mean("quality_score").alias("quality_score_mean"),
            _pooled_mean("latency_ms").alias("latency_ms_mean"),
        )

    def model_efficiency(self) -> DataFrame:
        """Return each model's statistics, value score and rank."""
        return efficiency.with_value_scores(self._model_stats())

    def opportunities(
        self, criteria: swaps.SwapCriteria = swaps.DEFAULT_SWAP_CRITERIA
    ) -> DataFrame:
        """Return model swap recommendations in their published format."""
        stats_df = self._model_stats("query_category").withColumnRenamed(
            "query_category", "category"
        )
        return swaps.format_opportunities(swaps.find_swaps(stats_df, criteria))

    def savings_summary(self, opportunities_df: DataFrame) -> DataFrame:
        """Return the total savings across all opportunities and their share of total cost."""
        return swaps.savings_summary(
            opportunities_df, self.cells.select(col("cost.sum").alias("cost"))
        )

    def _model_stats(self, *group_cols: str) -> DataFrame:
        keys = [*group_cols, "model"]
        stddev_measures = ("quality_score", "latency_ms")
        window = Window.partitionBy(*keys)
        group_means = {
            f"{name}_centre": try_divide(
                F.sum(f"{name}.sum").over(window), F.sum(f"{name}.count").over(window)
            )
            for name in stddev_measures
        }
        scored_df = (
            self.cells.filter("is_scored").dropna(subset=keys).withColumns(group_means)
        )
        return scored_df.groupBy(*keys).agg(
            _pooled_mean("cost").alias("cost_mean"),
            total("cost.sum").alias("cost_sum"),
            F.sum("cost.count").alias("cost_count"),
            _pooled_mean("quality_score").alias("quality_score_mean"),
            _pooled_stddev("quality_score").alias("quality_score_std"),
            _pooled_mean("latency_ms").alias("latency_ms_mean"),
            _pooled_stddev("latency_ms").alias("latency_ms_std"),
            _pooled_mean("tokens").alias("total_tokens_mean"),
        )


def _pooled_mean(measure: str) -> Column:
    return try_divide(F.sum(f"{measure}.sum"), F.sum(f"{measure}.count"))


def _pooled_stddev(measure: str) -> Column:
    """Compute the sample standard deviation from within-cell and between-cell variance."""
    moments = col(measure)
    mean_diff = try_divide(moments["sum"], moments["count"]) - col(f"{measure}_centre")
    sum_of_squares = F.sum(
        moments["count"] * (moments["variance"] + mean_diff * mean_diff)
    )
    return sqrt(try_divide(sum_of_squares, F.sum(moments["count"]) - 1))
