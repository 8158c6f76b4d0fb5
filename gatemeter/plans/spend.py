"""Spend queries: cost summaries, breakdowns, trends and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from gatemeter.operators import costs, sketches, trends, users
from gatemeter.sources.tables import read_logs


def cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise overall spend and token usage, including the exact median and spread of cost."""
    return costs.cost_summary(read_logs(spark, data_dir))


def cost_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by descending spend."""
    return costs.ranked_costs(read_logs(spark, data_dir), "model")


def cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank prompt categories by descending spend."""
    return costs.ranked_costs(read_logs(spark, data_dir), "query_category")


def cost_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend per user for chargeback."""
    return costs.cost_breakdown(read_logs(spark, data_dir), "user_id")


def token_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's total tokens, complexity level and cost per 1,000 tokens."""
    return costs.with_token_costs(read_logs(spark, data_dir)).select(
        "request_id", "total_tokens", "complexity", "cost_per_1k_tokens"
    )


def cost_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by model, category and status, with all subtotals."""
    return costs.cost_cube(read_logs(spark, data_dir))


def costliest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive requests in each category."""
    return costs.costliest_requests(read_logs(spark, data_dir))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests billed at over five times, or under a fifth of, their model's typical rate."""
    return costs.cost_outliers(read_logs(spark, data_dir))


def double_billed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate requests and the amount by which they inflate spend."""
    return costs.double_billed_requests(read_logs(spark, data_dir))


def failed_spend_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and cost of failures by client application and model."""
    return costs.failed_spend_by_client(read_logs(spark, data_dir))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail cost quantiles per model and overall in a single pass."""
    return sketches.cost_quantiles(read_logs(spark, data_dir))


def daily_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend per model with rolling 7-day and month-to-date totals."""
    return trends.daily_cost_trend(read_logs(spark, data_dir))


def monthly_cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each model's month-over-month spend change into volume, size and price effects."""
    return trends.monthly_cost_drivers(read_logs(spark, data_dir))


def top_users_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by spend for each model."""
    return users.top_users_per_model(read_logs(spark, data_dir))


def user_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by spend, with their cumulative share of total cost."""
    return users.spend_concentration(read_logs(spark, data_dir))


def user_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a user spent over three times their baseline."""
    return users.spend_spikes(read_logs(spark, data_dir))
