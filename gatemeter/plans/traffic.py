"""Query plans for gateway traffic and usage over time."""

from pyspark.sql import DataFrame, SparkSession

from gatemeter.operators import load, sequences, sketches
from gatemeter.sources.tables import read_logs


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's requests with a 30-minute inactivity timeout."""
    return sequences.user_sessions(read_logs(spark, data_dir))


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed requests with their retries, their cost and whether they recovered."""
    return sequences.retry_chains(read_logs(spark, data_dir))


def model_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users' transitions from one model to another."""
    return sequences.model_switches(read_logs(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency by model and request size."""
    return load.latency_percentiles(read_logs(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of concurrent requests for each model."""
    return load.peak_concurrency(read_logs(spark, data_dir))


def user_token_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's busiest minute by token count and by request count."""
    return load.user_token_peaks(read_logs(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each model."""
    return sketches.active_users(read_logs(spark, data_dir))
