"""Daily and monthly spend trends per model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    struct,
    trunc,
    when,
)

from gatemeter.functions.measures import sum_cost, token_total
from gatemeter.functions.times import utc_date, utc_month

COST_EPSILON = 1e-9


def daily_spend(logs: DataFrame, group_col: str) -> DataFrame:
    """Aggregate row count and spend by ``group_col`` and UTC date, omitting inactive days."""
    return logs.groupBy(group_col, utc_date("timestamp").alias("usage_date")).agg(
        count("*").alias("row_count"), sum_cost().alias("total_cost")
    )


def daily_cost_trend(logs: DataFrame) -> DataFrame:
    """Return daily spend per model with rolling 7-day and month-to-date totals.

    Gaps between a model's first and last active day are filled with zeros.
    """
    model_window = Window.partitionBy("model").orderBy("usage_date")
    fill_end_date = coalesce(
        date_sub(lead("usage_date").over(model_window), 1), "usage_date"
    )
    is_active_day = col("day") == col("usage_date")
    gap_filled = (
        daily_spend(logs, "model")
        .withColumn("until", fill_end_date)
        .withColumn("day", explode(sequence("usage_date", "until")))
        .select(
            "model",
            col("day").alias("usage_date"),
            when(is_active_day, col("row_count")).otherwise(0).alias("row_count"),
            when(is_active_day, col("total_cost")).otherwise(0).alias("total_cost"),
        )
    )
    month_window = Window.partitionBy("model", trunc("usage_date", "month")).orderBy(
        "usage_date"
    )
    return gap_filled.withColumns(
        {
            "cost_7d": F.sum("total_cost").over(model_window.rowsBetween(-6, 0)),
            "cost_month_to_date": F.sum("total_cost").over(month_window),
        }
    )


def monthly_cost_drivers(logs: DataFrame) -> DataFrame:
    """Decompose each model's month-over-month spend change into volume, size and price effects.

    Volume is the change in request count at the previous size and price. Size is the change in
    tokens per request at the previous price. Price is the remainder, so the three effects sum to
    the total change.
    """
    totals = struct(
        count("*").alias("requests"),
        F.sum(token_total()).alias("tokens"),
        sum_cost().alias("cost"),
    )
    model_window = Window.partitionBy("model").orderBy("month_start")
    has_previous_month = lag("month_start").over(model_window) == add_months(
        "month_start", -1
    )
    current, previous = col("now"), col("before")
    previous_price = previous.cost / previous.tokens
    tokens_at_previous_size = current.requests * (previous.tokens / previous.requests)
    effects = {
        "volume_effect": (current.requests - previous.requests)
        * previous.cost
        / previous.requests,
        "size_effect": (current.tokens - tokens_at_previous_size) * previous_price,
        "price_effect": current.cost - current.tokens * previous_price,
    }
    return (
        logs.dropna(subset="cost")
        .groupBy("model", utc_month("timestamp").alias("month_start"))
        .agg(totals.alias("now"))
        .withColumn("before", when(has_previous_month, lag("now").over(model_window)))
        .filter((current.tokens > 0) & (previous.tokens > 0))
        .select(
            "model",
            "month_start",
            previous.cost.alias("previous_cost"),
            current.cost.alias("total_cost"),
            *(
                _zero_if_negligible(effect).alias(name)
                for name, effect in effects.items()
            ),
        )
    )


def _zero_if_negligible(amount: Column) -> Column:
    return when(F.abs(amount) < COST_EPSILON, 0.0).otherwise(amount)
