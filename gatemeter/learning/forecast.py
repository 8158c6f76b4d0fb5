"""Daily spend forecasting per model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from gatemeter.functions.measures import is_finite
from gatemeter.learning.holdout import TEST_DAYS
from gatemeter.operators.trends import daily_spend
from gatemeter.scaling.reuse import materialize

# Exponential decay half-lives for the weekday seasonality and for each model's spend level.
SEASONALITY_HALF_LIFE_DAYS = 84
LEVEL_HALF_LIFE_DAYS = 6


def forecast_daily_spend(logs: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    """Forecast the log's last ``days`` days from earlier data, alongside the actual spend.

    The forecast is the model's recent level times a weekday seasonal factor. Factors are pooled
    across models because a single model's data is too noisy. Both use the full history weighted by
    recency, so the level tracks launches and price cuts and decays for a retired model.
    """
    daily_df = materialize(daily_spend(logs, "model"))
    age = col("age")
    actual_cost = col("actual_cost")
    calendar = (
        daily_df.groupBy("model")
        .agg(F.min("usage_date").alias("first_day"))
        .withColumn("last_day", daily_df.agg(F.max("usage_date")).scalar())
        .filter(datediff("last_day", "first_day") >= days)
        .withColumn("usage_date", explode(sequence("first_day", "last_day")))
        .withColumn("age", datediff("last_day", "usage_date") - days)
        .join(daily_df, ["model", "usage_date"], "left")
        .withColumn("actual_cost", zeroifnull("total_cost"))
        .withColumn(
            "known_cost", when((age >= 0) & is_finite(actual_cost), actual_cost)
        )
        .withColumn("weekday", weekday("usage_date"))
    )
    weight = _recency_weight(SEASONALITY_HALF_LIFE_DAYS)
    weighted_mean = try_divide(F.sum(weight * F.abs("known_cost")), F.sum(weight))
    weekday_means = calendar.groupBy("weekday").agg(weighted_mean.alias("usual"))
    factor = try_divide("usual", avg("usual").over(Window.partitionBy()))
    weekday_factors = weekday_means.select(
        "weekday", coalesce(factor, lit(1.0)).alias("factor")
    )

    weight = _recency_weight(LEVEL_HALF_LIFE_DAYS)
    model_window = Window.partitionBy("model")
    level = try_divide(
        F.sum(weight * col("known_cost")).over(model_window),
        F.sum(weight * col("factor")).over(model_window),
    )
    return (
        calendar.join(broadcast(weekday_factors), "weekday")
        .withColumn("forecast_cost", greatest(level * col("factor"), lit(0.0)))
        .filter(age < 0)
        .select("model", "usage_date", "actual_cost", "forecast_cost")
    )


def _recency_weight(half_life_days: float) -> Column:
    return when(isnotnull("known_cost"), F.pow(0.5, col("age") / half_life_days))
