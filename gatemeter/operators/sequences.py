"""Request sequence analysis: sessions, retries, model switches and repeated prompts.

The log may be heavily skewed by user or prompt, so no window here spans all of a key's requests.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from gatemeter.functions.measures import (
    failed,
    is_finite,
    nan_to_null,
    sum_cost,
    is_success,
    token_total,
    total,
)
from gatemeter.functions.text import text_digest
from gatemeter.functions.times import HOUR, MINUTE, SECOND, period_index
from gatemeter.operators.ranking import share_of_total
from gatemeter.scaling.ordering import RangePartitionedGroups
from gatemeter.scaling.reuse import materialize

REQUEST_ORDER = ("timestamp", "request_id")


def user_sessions(logs_df: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Sessionize each user's requests, splitting on gaps longer than ``idle_minutes``.

    Requests in the same time bucket of that length always share a session. They are pre-aggregated,
    so even the most active user has only one row per bucket and model to sort.
    """
    idle_micros = idle_minutes * MINUTE
    micros = unix_micros("timestamp")
    buckets_df = logs_df.groupBy(
        "user_id", period_index(micros, idle_micros), "model"
    ).agg(
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
        count("*").alias("rows"),
        total(token_total()).alias("tokens"),
        sum_cost().alias("cost"),
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    gap = col("first") - F.max("last").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn("pause", gap)
        .withColumn("session", count_if(col("pause") > idle_micros).over(user_window))
        .groupBy("user_id", "session")
        .agg(
            timestamp_micros(F.min("first")).alias("session_start"),
            timestamp_micros(F.max("last")).alias("session_end"),
            F.sum("rows").alias("row_count"),
            count_distinct("model").alias("model_count"),
            F.sum("tokens").alias("total_tokens"),
            F.sum("cost").alias("total_cost"),
        )
        .drop("session")
    )


def model_switches(logs_df: DataFrame) -> DataFrame:
    """Count model switches between a user's consecutive requests, and how many follow an error."""
    requests_df = logs_df.select(
        "user_id", *REQUEST_ORDER, "model", failed().alias("failed")
    )
    transitions = RangePartitionedGroups.of(
        requests_df, ["user_id"], REQUEST_ORDER
    ).with_previous(from_model="model", after_error="failed")
    return (
        transitions.rows.filter(col("from_model") != col("model"))
        .groupBy("from_model", col("model").alias("to_model"))
        .agg(
            count("*").alias("switch_count"),
            count_distinct("user_id").alias("user_count"),
            count_if("after_error").alias("after_error_count"),
        )
        .withColumn("share_of_departures", share_of_total("switch_count", "from_model"))
    )


def retry_chains(logs_df: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Summarise chains of retries by the same user for the same prompt.

    A retry is an attempt made within ``max_gap_seconds`` of a failed previous attempt. The first
    ordered pass over the log identifies retries. The second processes only retries and failures,
    and forward-fills each chain's first request through the chain.
    """
    group_cols = ["user_id", "prompt"]
    attempts_df = logs_df.filter(col("query_text").isNotNull()).select(
        "user_id",
        text_digest("query_text").alias("prompt"),
        *REQUEST_ORDER,
        "model",
        "cost",
        "status",
    )
    gap_micros = unix_micros("timestamp") - unix_micros("failed_at")
    is_retry = coalesce(gap_micros <= max_gap_seconds * SECOND, lit(False))
    lagged = RangePartitionedGroups.of(
        attempts_df, group_cols, REQUEST_ORDER
    ).with_previous(failed_at=when(failed(), col("timestamp")))
    candidates_df = materialize(lagged.rows.filter(is_retry | failed()))
    chains = RangePartitionedGroups.of(
        candidates_df, group_cols, REQUEST_ORDER
    ).with_running_maxima(first=when(~is_retry, struct(*REQUEST_ORDER)))
    last_attempt = F.max(struct(*REQUEST_ORDER, "status"))
    return (
        chains.rows.groupBy(
            col("first.request_id").alias("first_request_id"), "user_id"
        )
        .agg(
            last_attempt.request_id.alias("last_request_id"),
            count("*").alias("attempts"),
            count_distinct("model").alias("model_count"),
            sum_cost().alias("total_cost"),
            last_attempt.status.eqNullSafe("success").alias("recovered"),
        )
        .filter(col("attempts") > 1)
        .select(
            "first_request_id",
            "last_request_id",
            "user_id",
            "attempts",
            "model_count",
            "total_cost",
            "recovered",
        )
    )


def prompt_cache_savings(logs_df: DataFrame, ttl_hours: int = 24) -> DataFrame:
    """Estimate cache hits and savings per model from successful requests repeated within the TTL.

    In a time bucket one TTL long, every request for a prompt after the first is a hit. The first is
    a hit if the previous bucket's last request is within the TTL, so per-bucket totals suffice.
    """
    ttl_micros = ttl_hours * HOUR
    micros = unix_micros("timestamp")
    cost = col("cost")
    buckets_df = (
        logs_df.filter(is_success() & col("query_text").isNotNull())
        .withColumns({"prompt": text_digest("query_text"), "cost": nan_to_null("cost")})
        # Group infinite costs separately, because they cannot be subtracted back out of a sum.
        .groupBy(
            "model",
            "prompt",
            period_index(micros, ttl_micros),
            when(~is_finite(cost), cost),
        )
        .agg(
            F.min(struct(micros.alias("at"), "request_id", cost)).alias("first"),
            F.max(micros).alias("last"),
            count("*").alias("rows"),
            total(cost).alias("cost"),
        )
    )
    prompt_window = Window.partitionBy("model", "prompt").orderBy("first")
    last_seen_at = F.max("last").over(
        prompt_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_cache_miss = coalesce(col("first.at") - last_seen_at > ttl_micros, lit(True))
    hits = col("rows") - col("missed").cast("int")
    miss_cost = when(col("missed") & is_finite("first.cost"), col("first.cost"))
    return (
        buckets_df.withColumn("missed", is_cache_miss)
        .groupBy("model")
        .agg(
            F.sum("rows").alias("request_count"),
            F.sum(hits).alias("hit_count"),
            F.sum(cost).alias("total_cost"),
            total(when(hits > 0, cost - zeroifnull(miss_cost))).alias("cache_savings"),
        )
    )
