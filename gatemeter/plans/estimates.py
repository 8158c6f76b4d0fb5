"""Fitting, prediction and optimisation queries. Predictions cover the log's last two weeks."""

from pyspark.sql import DataFrame, SparkSession

from gatemeter.learning import (
    forecast,
    least_squares,
    predictors,
    prompt_classifier,
    raters,
    router,
    routing_mix,
    segments,
    strengths,
    topics,
)
from gatemeter.learning.holdout import split_by_time
from gatemeter.scaling.reuse import new_work_dir
from gatemeter.sources.tables import read_logs, read_table


def fit_token_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's input and output token prices from its monthly billed costs."""
    return least_squares.fit_token_prices(read_logs(spark, data_dir))


def fit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's fixed overhead and per-token latency."""
    return least_squares.fit_latency(read_logs(spark, data_dir))


def model_strength_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's strength from pairwise wins and losses on shared prompts."""
    return strengths.fit_model_strengths(read_logs(spark, data_dir))


def rater_adjusted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's quality, adjusted for rater bias."""
    return raters.rater_adjusted_quality(read_logs(spark, data_dir))


def cheapest_routing_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest allocation of each category's traffic that maintains overall quality."""
    return routing_mix.optimise_routing_mix(read_logs(spark, data_dir))


def learn_prompt_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on the prompt pool, then categorise every logged prompt."""
    return prompt_classifier.train_and_label(
        pool=read_table(spark, data_dir, "prompt_pool"),
        logs=read_logs(spark, data_dir),
        model_path=new_work_dir(spark, "prompt-classifier"),
    )


def predict_output_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual output token counts."""
    return predictors.predict_output_tokens(*split_by_time(read_logs(spark, data_dir)))


def predict_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict quality scores for successful requests, including unrated ones."""
    return predictors.predict_quality(*split_by_time(read_logs(spark, data_dir)))


def predict_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's predicted failure risk and actual outcome."""
    return predictors.predict_failures(*split_by_time(read_logs(spark, data_dir)))


def forecast_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual spend per model and day."""
    return forecast.forecast_daily_spend(read_logs(spark, data_dir))


def learn_model_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each prompt to the cheapest model of adequate predicted quality, with the savings."""
    return router.route_requests(*split_by_time(read_logs(spark, data_dir)))


def router_trial_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the actual cost and quality of the router's choices on prompts with trial data."""
    trials = read_table(spark, data_dir, "model_trials")
    return router.evaluate_routes(learn_model_router(spark, data_dir), trials)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their prompt mix."""
    return segments.segment_users(read_logs(spark, data_dir))


def discover_prompt_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labelled topics and their spend from general questions to suggest new categories."""
    return topics.discover_topics(read_logs(spark, data_dir))
