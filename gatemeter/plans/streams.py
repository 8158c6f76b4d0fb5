"""Streaming queries. Each runs a job over all currently available input."""

from pyspark.sql import DataFrame, SparkSession

from gatemeter.scaling.reuse import new_work_dir
from gatemeter.sources.tables import stream_table
from gatemeter.streaming import ingest, monitors


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid raw entry exactly once, with typed fields and a date column."""
    raw = stream_table(spark, data_dir, "raw_logs")
    return ingest.ingest_entries(raw, new_work_dir(spark, "ingest")).catch_up()


def stream_attach_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw entries to telemetry reported within an interval around their log time."""
    raw = stream_table(spark, data_dir, "raw_logs")
    telemetry = stream_table(spark, data_dir, "request_telemetry")
    return ingest.match_telemetry(
        raw, telemetry, new_work_dir(spark, "matches")
    ).catch_up()


def stream_hourly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and tokens by model and hour."""
    logs = stream_table(spark, data_dir, "request_logs")
    job = monitors.hourly_costs(logs, new_work_dir(spark, "hourly-costs"))
    return job.catch_up().drop("month_start")


def stream_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 15-minute windows in which a model's errors indicate an outage."""
    logs = stream_table(spark, data_dir, "request_logs")
    job = monitors.model_health(logs, new_work_dir(spark, "model-health"))
    return job.catch_up().drop("month_start")


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who reached the monthly budget and when they reached it."""
    logs = stream_table(spark, data_dir, "request_logs")
    return monitors.budget_alerts(logs, new_work_dir(spark, "budget-alerts")).catch_up()


def stream_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the swaps that qualify once all available requests have been processed."""
    logs = stream_table(spark, data_dir, "request_logs")
    return monitors.swap_advice(logs, new_work_dir(spark, "swap-advice")).catch_up()


def stream_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by keyword-derived category from client JSON records."""
    records = stream_table(spark, data_dir, "log_records")
    return monitors.category_spend(
        records, new_work_dir(spark, "category-spend")
    ).catch_up()
