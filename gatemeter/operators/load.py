"""Gateway load metrics by model and user: latency, concurrency and bursts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
)

from gatemeter.functions.measures import is_success, token_level, token_total
from gatemeter.functions.times import MILLISECOND, SECOND, utc_date
from gatemeter.scaling.ordering import RangePartitionedGroups
from gatemeter.scaling.quantiles import exact_quantiles
from gatemeter.scaling.reuse import materialize

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def latency_percentiles(logs_df: DataFrame) -> DataFrame:
    """Compute exact median and tail latency of successful requests, by model and request size."""
    valid_df = logs_df.filter(is_success() & (col("latency_ms") >= 0))
    return exact_quantiles(
        valid_df.withColumn("complexity", token_level(token_total())),
        col("latency_ms"),
        ["model", "complexity"],
        LATENCY_QUANTILES,
    ).withColumnRenamed("value_count", "row_count")


def peak_concurrency(logs_df: DataFrame) -> DataFrame:
    """Return the peak in-flight request count per model and day, and when it was first reached.

    The in-flight count is a running sum of +1 for each request start and -1 for each end.
    """
    duration = col("latency_ms").cast("bigint") * MILLISECOND
    active_df = sum_active_requests(
        logs_df.filter(col("latency_ms") > 0), "model", duration, level=lit(1)
    )
    peak = _earliest_peak(col("level"), col("at"))
    return active_df.groupBy(
        "model", utc_date(timestamp_micros("at")).alias("usage_date")
    ).agg(
        peak.value.alias("peak_in_flight"),
        timestamp_micros(peak.at).alias("peak_at"),
        F.sum("started").alias("started_count"),
    )


def user_token_peaks(logs_df: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Return each user's peak token and request counts over a sliding window.

    Each window ends at one of the user's requests. A request counts for ``window_seconds`` from
    its start, so the window totals can be computed as running sums.
    """
    duration = lit(window_seconds * SECOND)
    active_df = sum_active_requests(
        logs_df, "user_id", duration, tokens=token_total(), requests=lit(1)
    )
    peak = _earliest_peak(col("tokens"), col("at"))
    return active_df.groupBy("user_id").agg(
        peak.value.alias("peak_tokens"),
        timestamp_micros(peak.at).alias("peak_tokens_at"),
        F.max("requests").alias("peak_requests"),
    )


def sum_active_requests(
    logs_df: DataFrame, key: str, duration: Column, **metrics: Column
) -> DataFrame:
    """Sum ``metrics`` over each key's active requests at every request start time.

    ``at`` is the start time and ``started`` is the number of requests that start then. A request
    is active for ``duration`` microseconds. The running sums use range partitions of similar size,
    so neither a hot key nor a sub-second burst is processed by a single task.
    """
    start = unix_micros("timestamp")
    sign = col("sign")
    events = stack(lit(2), start, lit(1), start + duration, lit(-1)).alias("at", "sign")
    deltas_df = materialize(
        logs_df.select(
            key, *(value.alias(name) for name, value in metrics.items()), events
        )
        .groupBy(key, "at")
        .agg(
            count_if(sign > 0).alias("started"),
            *(F.sum(sign * col(name)).alias(name) for name in metrics),
        )
    )
    running = RangePartitionedGroups.of(deltas_df, [key], ["at"]).with_running_sums(
        **{n: n for n in metrics}
    )
    return running.rows.filter(col("started") > 0)


def _earliest_peak(value: Column, event_time: Column) -> Column:
    """Aggregate to a struct of the maximum ``value`` and the earliest time it occurs (``at``)."""
    peak = F.max(struct(value.alias("value"), (-event_time).alias("earliness")))
    return struct(peak.value.alias("value"), (-peak.earliness).alias("at"))
