"""Cost analysis: totals, breakdowns and outlier requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    isnan,
    lit,
    sequence,
    stddev_samp,
    substring,
    substring_index,
    trim,
    try_divide,
    when,
)

from gatemeter.functions.measures import (
    round_money,
    cost_per_1k,
    failed,
    is_finite,
    nan_to_null,
    sum_cost,
    is_success,
    token_level,
    token_total,
    total,
)
from gatemeter.functions.text import unicode_lower, text_digest
from gatemeter.operators.ranking import (
    top_n_per_group,
    with_row_number,
    with_distributed_row_number,
)
from gatemeter.scaling.joins import join_lookup
from gatemeter.scaling.quantiles import exact_quantiles

BREAKDOWN_KEYS = {
    "cost_by_model": "model",
    "cost_by_category": "query_category",
    "cost_by_user": "user_id",
}
PROMPT_PREFIX_LENGTH = 50


def median_cost(logs: DataFrame) -> Column:
    """Return the exact median cost as a scalar subquery, usable in any ``select``."""
    return (
        exact_quantiles(logs, nan_to_null("cost"), [], {"median": 0.5})
        .select("median")
        .scalar()
    )


def cost_summary(logs: DataFrame) -> DataFrame:
    """Summarise overall cost and token usage in one row. Logs without token counts report 0 tokens."""
    cost = nan_to_null("cost")
    if {"input_tokens", "output_tokens"} <= set(logs.columns):
        tokens = token_total()
    else:
        tokens = col("total_tokens") if "total_tokens" in logs.columns else lit(0)
    stats_df = logs.agg(
        sum_cost().alias("total_cost"),
        avg(cost).alias("avg_cost_per_request"),
        stddev_samp(cost).alias("cost_std"),
        total(tokens).alias("total_tokens"),
        avg(tokens).alias("avg_tokens_per_request"),
    )
    return stats_df.select(
        "total_cost",
        "avg_cost_per_request",
        median_cost(logs).alias("median_cost_per_request"),
        "cost_std",
        "total_tokens",
        "avg_tokens_per_request",
    )


def cost_breakdown(logs: DataFrame, key: str) -> DataFrame:
    """Return the sum, mean and count of costs per non-null ``key``, ignoring null and NaN costs."""
    return (
        logs.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            sum_cost().alias("total_cost"),
            avg(nan_to_null("cost")).alias("avg_cost"),
            count(nan_to_null("cost")).alias("request_count"),
        )
    )


def ranked_costs(logs: DataFrame, key: str) -> DataFrame:
    """Return the cost breakdown by model or category, ranked by descending total cost."""
    return rank_by_total_cost(cost_breakdown(logs, key), key)


def rank_by_total_cost(breakdown: DataFrame, key: str) -> DataFrame:
    """Rank a breakdown by descending ``total_cost``.

    ``model`` has low cardinality, but other keys are free text and need a distributed ranking.
    """
    rounded_cost = round_money("total_cost")
    if key == "model":
        return with_row_number(breakdown, [rounded_cost.desc(), key])
    return with_distributed_row_number(
        breakdown, [~isnan(rounded_cost), -rounded_cost, col(key)]
    )


def cost_breakdowns(logs: DataFrame) -> dict[str, DataFrame]:
    """Return the cost breakdowns by model, category and user, skipping any missing column."""
    return {
        name: cost_breakdown(logs, key) if key == "user_id" else ranked_costs(logs, key)
        for name, key in BREAKDOWN_KEYS.items()
        if key in logs.columns
    }


def with_token_costs(logs: DataFrame) -> DataFrame:
    """Add each request's total tokens, token-based complexity level and cost per 1,000 tokens."""
    return logs.withColumns(
        {
            "total_tokens": token_total(),
            "complexity": token_level(token_total()),
            "cost_per_1k_tokens": cost_per_1k("cost", token_total()),
        }
    )


def cost_cube(logs: DataFrame) -> DataFrame:
    """Aggregate rows, users, cost and tokens over every grouping set of model, category and status.

    ``rolled_up`` is a bitmask in which 4, 2 and 1 mark those columns as rolled up. The data is first
    partitioned by user, so that distinct users are counted without a shuffle per grouping set.
    """
    grouping_bits = {"model": 4, "query_category": 2, "status": 1}
    sums = [
        F.sum(name).alias(name) for name in ("row_count", "total_cost", "total_tokens")
    ]
    user_totals = logs.groupBy(*grouping_bits, "user_id").agg(
        count("*").alias("row_count"),
        sum_cost().alias("total_cost"),
        total(token_total()).alias("total_tokens"),
    )
    masked_dimensions = {
        name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
        for name, bit in grouping_bits.items()
    }
    return (
        user_totals.repartition("user_id")
        .withColumn(
            "rolled_up", explode(sequence(lit(0), lit(sum(grouping_bits.values()))))
        )
        .withColumns(masked_dimensions)
        .groupBy("user_id", "rolled_up", *grouping_bits)
        .agg(*sums)
        .groupBy("rolled_up", *grouping_bits)
        .agg(sums[0], count("user_id").alias("user_count"), *sums[1:])
    )


def costliest_requests(logs: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most expensive requests in each category, with their prompt prefixes."""
    billed_df = logs.dropna(subset=["query_category", "cost"]).select(
        "query_category",
        "request_id",
        "user_id",
        "model",
        "cost",
        token_total().alias("total_tokens"),
        substring("query_text", 1, PROMPT_PREFIX_LENGTH).alias("prompt_start"),
    )
    ranked_df = top_n_per_group(
        billed_df, n, [desc("cost"), "request_id"], ["query_category"]
    )
    return ranked_df.select("query_category", "position", *billed_df.columns[1:])


def cost_outliers(logs: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find requests whose cost per token is over ``factor`` times above or below the model median.

    The median is used as the baseline because the outliers themselves would skew the mean.
    """
    rate = col("cost_per_1k_tokens")
    median = col("model_median")
    rates = logs.filter(is_finite("cost") & (token_total() > 0)).select(
        "request_id",
        "model",
        cost_per_1k("cost", token_total()).alias("cost_per_1k_tokens"),
    )
    medians = exact_quantiles(rates, rate, ["model"], {"model_median": 0.5}).filter(
        median > 0
    )
    direction = when(rate > median * factor, "high").when(rate < median / factor, "low")
    return (
        join_lookup(rates, medians, ["model"])
        .select(*rates.columns, median, direction.alias("direction"))
        .dropna(subset="direction")
    )


def double_billed_requests(logs: DataFrame) -> DataFrame:
    """Find requests logged under multiple IDs and compute the excess cost of their duplicates.

    Rows are duplicates if their user, timestamp, model, token counts and full prompt all match.
    """
    key_cols = ["user_id", "timestamp", "model"]
    billed_count = count(nan_to_null("cost"))
    return (
        logs.groupBy(
            *key_cols, "input_tokens", "output_tokens", text_digest("query_text")
        )
        .agg(
            F.min("request_id").alias("first_request_id"),
            count("*").alias("copies"),
            when(
                billed_count > 1,
                try_divide(sum_cost(), billed_count) * (billed_count - 1),
            ).alias("excess_cost"),
        )
        .filter(col("copies") > 1)
        .select("first_request_id", *key_cols, "copies", "excess_cost")
        .fillna({"excess_cost": 0.0})
    )


def failed_spend_by_client(logs: DataFrame) -> DataFrame:
    """Return the error rate and the cost of failed requests for each client and model.

    Rows are pre-aggregated by user agent, so client names are parsed per group instead of per row.
    """
    agent_totals = logs.groupBy("user_agent", "model").agg(
        count("*").alias("rows"),
        count_if(failed()).alias("errors"),
        count_if(is_success() | failed()).alias("finished"),
        sum_cost().alias("cost"),
        total(when(failed(), nan_to_null("cost"))).alias("lost"),
    )
    return agent_totals.groupBy(
        parse_client_name(col("user_agent")).alias("client"), "model"
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("errors").alias("error_count"),
        try_divide(F.sum("errors"), F.sum("finished")).alias("error_rate"),
        F.sum("cost").alias("total_cost"),
        F.sum("lost").alias("failed_cost"),
    )


def parse_client_name(user_agent: Column) -> Column:
    """Return the lowercased client name before the user agent's first slash, or ``unknown``."""
    name = unicode_lower(trim(substring_index(user_agent, "/", 1)))
    return when(name != "", name).otherwise("unknown")
