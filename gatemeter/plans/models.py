"""Queries for model cost efficiency and swap recommendations."""

from pyspark.sql import DataFrame, SparkSession

from gatemeter.jobs.publishing import publish_insights
from gatemeter.jobs.settings import create_sandbox_settings
from gatemeter.operators import drift, efficiency, head_to_head, swap_studies, swaps
from gatemeter.sources.tables import read_logs


def scored_successes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated, successful requests used in all model comparisons."""
    return efficiency.filter_scored_successes(read_logs(spark, data_dir)).select(
        "request_id", "model", "query_category", "cost", "latency_ms", "quality_score"
    )


def category_model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost, quality and latency by category and model."""
    return efficiency.model_stats(read_logs(spark, data_dir), ["query_category"])


def model_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models by quality and speed per dollar."""
    return efficiency.model_efficiency(read_logs(spark, data_dir))


def category_model_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models within each category by quality and speed per dollar."""
    return efficiency.category_efficiency(read_logs(spark, data_dir))


def efficient_model_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the models on the Pareto frontier of cost, quality and latency."""
    return efficiency.efficient_frontier(read_logs(spark, data_dir))


def same_prompt_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quality and cost for each pair of models on the prompts both answered."""
    return head_to_head.same_prompt_comparison(read_logs(spark, data_dir))


def optimization_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all swaps to cheaper models of similar quality and publish the insights table."""
    return publish_insights(
        read_logs(spark, data_dir), create_sandbox_settings(spark).namespace(spark)
    )


def top_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five swaps by potential savings."""
    return swaps.top_opportunities(swaps.category_swaps(read_logs(spark, data_dir)))


def savings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the savings across all swaps and their share of total cost."""
    logs = read_logs(spark, data_dir)
    return swaps.savings_summary(swaps.category_swaps(logs), logs)


def best_swap_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best replacement for each model in each category."""
    return swap_studies.routing_table(read_logs(spark, data_dir))


def classified_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swaps within keyword-derived categories instead of caller-supplied tags."""
    return swap_studies.classified_swaps(read_logs(spark, data_dir))


def complexity_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swaps separately for small, medium and large requests."""
    return swap_studies.complexity_swaps(read_logs(spark, data_dir))


def user_swap_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-user savings from the best swaps."""
    return swap_studies.user_savings(read_logs(spark, data_dir))


def token_adjusted_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each swap per token so that short requests do not make a model look cheap."""
    return swap_studies.token_adjusted_savings(read_logs(spark, data_dir))


def swap_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each swap's quality impact with a 95% margin of error."""
    return swap_studies.swap_confidence(read_logs(spark, data_dir))


def swap_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each month's swaps still qualify in the following month."""
    return swap_studies.swap_backtest(read_logs(spark, data_dir))


def swap_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow best swaps transitively and return the final model and cumulative quality impact."""
    return swap_studies.swap_chains(read_logs(spark, data_dir))


def detect_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekly drift in each model's cost, request size, latency or ratings."""
    return drift.model_drift(read_logs(spark, data_dir))
