"""Detect weekly distribution drift in each model's request metrics against a rolling baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from gatemeter.functions.measures import nan_to_null, is_success, total
from gatemeter.functions.times import utc_date
from gatemeter.scaling.joins import join_lookup
from gatemeter.scaling.ordering import RangePartitionedGroups
from gatemeter.scaling.reuse import materialize

METRICS = ("cost", "input_tokens", "output_tokens", "latency_ms", "quality_score")
BASELINE_WEEKS = 4

# The critical value of the two-sample Kolmogorov-Smirnov test at a significance level of 0.1%.
CRITICAL_VALUE = 1.95


def model_drift(logs: DataFrame, baseline_weeks: int = BASELINE_WEEKS) -> DataFrame:
    """Compute each week's exact Kolmogorov-Smirnov distance from prior weeks, per model and metric.

    Values are pre-aggregated into counts before a week is exploded into the baselines it belongs
    to. Both cumulative distributions are computed over range partitions, so a high-volume model's
    week is not sorted in a single task.
    """
    group_cols = ["model", "week_start", "metric"]
    samples = ("week", "baseline")
    value = col("value")
    row_count = col("rows")
    week_offset = col("age")
    value_counts = materialize(
        logs.filter(is_success())
        .select(
            "model",
            trunc(utc_date("timestamp"), "week").alias("own_week"),
            *(nan_to_null(col(name).cast("double")).alias(name) for name in METRICS),
        )
        .unpivot(["model", "own_week"], list(METRICS), "metric", "value")
        .dropna(subset="value")
        .groupBy("model", "own_week", "metric", "value")
        .agg(count("*").alias("rows"))
        .withColumn("age", explode(sequence(lit(0), lit(baseline_weeks))))
        .withColumn("week_start", date_add("own_week", 7 * week_offset))
        .groupBy(*group_cols, "value")
        .agg(
            total(when(week_offset == 0, row_count)).alias("week"),
            total(when(week_offset > 0, row_count)).alias("baseline"),
        )
    )
    weighted_sums = {
        sample: F.sum(when(col(sample) > 0, value * col(sample))) for sample in samples
    }
    sample_stats = (
        value_counts.groupBy(*group_cols)
        .agg(
            *(F.sum(sample).alias(f"{sample}_count") for sample in samples),
            *(
                try_divide(weighted_sums[sample], F.sum(sample)).alias(f"{sample}_mean")
                for sample in samples
            ),
        )
        .filter("week_count > 0 AND baseline_count > 0")
    )
    cumulative_counts = RangePartitionedGroups.of(
        value_counts, group_cols, ["value"]
    ).with_running_sums(week_so_far="week", baseline_so_far="baseline")
    cdf_diff = expr("abs(week_so_far / week_count - baseline_so_far / baseline_count)")
    sample_size_factor = expr("sqrt(1 / week_count + 1 / baseline_count)")
    return (
        join_lookup(cumulative_counts.rows, sample_stats, group_cols)
        .groupBy(*sample_stats.columns)
        .agg(F.max(cdf_diff).alias("distance"))
        .withColumn("drifted", col("distance") > CRITICAL_VALUE * sample_size_factor)
    )
