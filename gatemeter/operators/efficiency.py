"""Model cost-efficiency metrics, computed over successful requests with a quality score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    isnan,
    stddev_samp,
    try_divide,
)

from gatemeter.functions.measures import nan_to_null, is_success, token_total, total
from gatemeter.operators.ranking import with_row_number
from gatemeter.scaling.dominance import with_dominator_count

RANKING_COLUMNS = (
    "model",
    "cost_mean",
    "quality_score_mean",
    "latency_ms_mean",
    "quality_per_dollar",
    "value_score",
)


def filter_scored_successes(logs: DataFrame) -> DataFrame:
    """Keep successful requests that have a quality score, and replace NaN costs with null."""
    has_score = col("quality_score").isNotNull() & ~isnan("quality_score")
    return logs.filter(is_success() & has_score).withColumn("cost", nan_to_null("cost"))


def rating_summary(logs: DataFrame) -> DataFrame:
    """Return one row with the count, mean quality and mean latency of scored successful requests."""
    return filter_scored_successes(logs).agg(
        count("*").alias("scored_rows"),
        avg("quality_score").alias("quality_score_mean"),
        avg("latency_ms").alias("latency_ms_mean"),
    )


def model_stats(
    logs: DataFrame, group_cols: Sequence[str] = (), **extra: Column
) -> DataFrame:
    """Aggregate cost, quality and latency per group and model, over scored successful requests.

    Rows with a null grouping key are dropped. ``extra`` maps column names to additional aggregates.
    """
    scored_df = filter_scored_successes(logs)
    for key in (*group_cols, "model"):
        scored_df = scored_df.filter(col(key).isNotNull())
    return scored_df.groupBy(*group_cols, "model").agg(
        avg("cost").alias("cost_mean"),
        total("cost").alias("cost_sum"),
        count("cost").alias("cost_count"),
        avg("quality_score").alias("quality_score_mean"),
        avg("latency_ms").alias("latency_ms_mean"),
        *(aggregate.alias(name) for name, aggregate in extra.items()),
    )


def model_profiles(logs: DataFrame) -> DataFrame:
    """Return per-model statistics across all categories, with standard deviations and mean tokens."""
    tokens = token_total() if "input_tokens" in logs.columns else col("total_tokens")
    return model_stats(
        logs,
        quality_score_std=stddev_samp("quality_score"),
        latency_ms_std=stddev_samp("latency_ms"),
        total_tokens_mean=avg(tokens),
    ).select(
        "model",
        "cost_mean",
        "cost_sum",
        "cost_count",
        "quality_score_mean",
        "quality_score_std",
        "latency_ms_mean",
        "latency_ms_std",
        "total_tokens_mean",
    )


def with_value_scores(stats_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Score and rank the models in each group by quality and speed per dollar.

    Speed is relative to the unweighted mean of the models' latencies, so every model counts equally
    regardless of request volume. A zero-cost model has a null score and ranks last.
    """
    baseline_latency = avg("latency_ms_mean").over(Window.partitionBy(*group_cols))
    scored_df = (
        stats_df.withColumn(
            "quality_per_dollar", try_divide("quality_score_mean", "cost_mean")
        )
        .withColumn("speed_factor", try_divide(baseline_latency, "latency_ms_mean"))
        .withColumn(
            "value_score",
            nan_to_null(
                try_divide(col("quality_score_mean") * col("speed_factor"), "cost_mean")
            ),
        )
    )
    return with_row_number(
        scored_df, [desc_nulls_last("value_score"), "model"], group_cols
    )


def model_efficiency(logs: DataFrame) -> DataFrame:
    """Return each model's statistics, value score and rank."""
    return with_value_scores(model_profiles(logs))


def efficiency_ranking(logs: DataFrame) -> DataFrame:
    """Return the main columns of :func:`model_efficiency` for display, highest value score first."""
    return (
        model_efficiency(logs).orderBy("position").select("position", *RANKING_COLUMNS)
    )


def category_efficiency(logs: DataFrame) -> DataFrame:
    """Return each model's value score and rank within each category."""
    group_cols = ["query_category"]
    return with_value_scores(model_stats(logs, group_cols), group_cols).select(
        *group_cols,
        "model",
        "quality_per_dollar",
        "speed_factor",
        "value_score",
        "position",
    )


def efficient_frontier(logs: DataFrame) -> DataFrame:
    """Count the models in its category that Pareto-dominate each model on cost, quality and latency."""
    mean_cols = ["cost_mean", "quality_score_mean", "latency_ms_mean"]
    stats_df = (
        model_stats(logs, ["query_category"])
        .select("query_category", "model", *mean_cols)
        .dropna()
    )
    objectives = [col("cost_mean"), col("latency_ms_mean"), -col("quality_score_mean")]
    dominance_df = with_dominator_count(
        stats_df, ["query_category"], objectives, "dominated_by"
    )
    return dominance_df.withColumn("on_frontier", col("dominated_by") == 0)
