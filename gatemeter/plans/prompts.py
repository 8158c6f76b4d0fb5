"""Queries for prompt classification, prompt features and keyword rule evaluation."""

from pyspark.sql import DataFrame, SparkSession

from gatemeter.operators import prompts, sequences, sketches
from gatemeter.operators.enrichment import response_placeholder
from gatemeter.sources.tables import read_logs, read_table


def classify_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every logged prompt using the keyword rules."""
    return prompts.with_category(read_logs(spark, data_dir)).select(
        "request_id", "category"
    )


def query_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract length, code, link, question and category features from every logged prompt."""
    query_texts = read_logs(spark, data_dir).select("request_id", "query_text")
    return prompts.with_features(query_texts).drop("query_text")


def response_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placeholder response text for each logged prompt."""
    placeholder = response_placeholder("query_text").alias("response_text")
    return read_logs(spark, data_dir).select("request_id", placeholder)


def category_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each pool prompt's category label to a complexity level."""
    pool = read_table(spark, data_dir, "prompt_pool")
    return prompts.with_category_complexity(pool.select("query_id", "query_category"))


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of the keyword rules against the pool's manual labels."""
    return prompts.classifier_confusion(read_table(spark, data_dir, "prompt_pool"))


def keyword_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each keyword matches, is overridden or occurs only inside other words."""
    return prompts.keyword_rule_audit(read_logs(spark, data_dir))


def complexity_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category-based complexity with token-based complexity."""
    return prompts.complexity_agreement(read_logs(spark, data_dir))


def feature_cost_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost, response length and quality for each combination of prompt features."""
    return prompts.feature_cost_profile(read_logs(spark, data_dir))


def prompt_cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-model savings from caching responses with a one-day TTL."""
    return sequences.prompt_cache_savings(read_logs(spark, data_dir))


def approx_frequent_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find caching candidates: prompts that account for more than 1 in 500 requests."""
    return sketches.frequent_prompts(read_logs(spark, data_dir))
