"""User spend reports. Each report first aggregates requests to per-user totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnan,
    lit,
    try_divide,
    unix_date,
    when,
)

from gatemeter.functions.measures import round_money, sum_cost
from gatemeter.operators.ranking import top_n_per_group
from gatemeter.operators.trends import COST_EPSILON, daily_spend
from gatemeter.scaling.ordering import RangePartitionedGroups
from gatemeter.scaling.reuse import materialize


def top_users_per_model(logs: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` users by spend for each model, with their share of its cost."""
    per_user = logs.groupBy("model", "user_id").agg(
        count("*").alias("row_count"), sum_cost().alias("total_cost")
    )
    per_user = materialize(per_user)
    per_model = per_user.groupBy("model").agg(F.sum("total_cost").alias("model_cost"))
    share = when(round_money("model_cost") != 0, try_divide("total_cost", "model_cost"))
    return (
        top_n_per_group(
            per_user, n, [round_money("total_cost").desc(), "user_id"], ["model"]
        )
        .join(per_model, "model")
        .select(
            "model",
            "position",
            "user_id",
            "row_count",
            "total_cost",
            share.alias("share_of_model"),
        )
    )


def spend_concentration(logs: DataFrame) -> DataFrame:
    """Rank all users by descending spend, with cumulative cost and cumulative share of total."""
    per_user = materialize(
        logs.groupBy("user_id")
        .agg(sum_cost().alias("total_cost"))
        .withColumn("descending_cost", -round_money("total_cost"))
    )
    ranked = RangePartitionedGroups.of(
        per_user, [], ["descending_cost", "user_id"]
    ).with_running_sums(position=lit(1), cumulative_cost="total_cost")
    share = when(round_money("bill") != 0, try_divide("cumulative_cost", "bill"))
    return ranked.rows.withColumn(
        "bill", per_user.agg(F.sum("total_cost")).scalar()
    ).select(
        "user_id",
        "position",
        "total_cost",
        "cumulative_cost",
        share.alias("cumulative_share"),
    )


def spend_spikes(
    logs: DataFrame,
    factor: float = 3.0,
    lookback_days: int = 28,
    min_active_days: int = 3,
) -> DataFrame:
    """Find days when a user spent over ``factor`` times the mean of their recent active days."""
    lookback_window = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("usage_date"))
        .rangeBetween(-lookback_days, -1)
    )
    excess = col("day_cost") - factor * col("baseline_cost")
    return (
        daily_spend(logs, "user_id")
        .select(
            "user_id",
            "usage_date",
            col("total_cost").alias("day_cost"),
            count("*").over(lookback_window).alias("baseline_days"),
            avg("total_cost").over(lookback_window).alias("baseline_cost"),
        )
        .filter(col("baseline_days") >= min_active_days)
        .filter(col("baseline_cost") > COST_EPSILON)
        .filter((excess > COST_EPSILON) & ~isnan(excess))
    )
