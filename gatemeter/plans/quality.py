"""Data quality queries: request log profiling and raw export audits."""

from pyspark.sql import DataFrame, SparkSession

from gatemeter.operators import export_audit, profiling, sampling
from gatemeter.sources.tables import read_with_inferred_schema, read_logs, read_table


def preview_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five requests with the lowest IDs as a spot check."""
    return profiling.preview(read_logs(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the log's size, users, models, time range and cost."""
    return profiling.dataset_profile(read_logs(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each log column."""
    return profiling.missing_values(
        read_with_inferred_schema(spark, data_dir, "request_logs")
    )


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per category, per model and per status."""
    return profiling.value_distributions(read_logs(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pool prompts per label to show how evenly enrichment will sample the categories."""
    pool = read_table(spark, data_dir, "prompt_pool")
    counts = profiling.value_distributions(pool, ["query_category"]).drop("column_name")
    return counts.toDF("query_category", "prompt_count", "position")


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 unrated responses per model and category for manual review."""
    return sampling.sample_unrated(read_logs(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw export's size, time range and cost before enrichment."""
    return export_audit.ingest_summary(read_table(spark, data_dir, "raw_logs"))


def distinct_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model names in the raw export and identify spelling variants."""
    return export_audit.model_name_variants(read_table(spark, data_dir, "raw_logs"))


def rejected_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw entries that violate the log schema, with all their validation errors."""
    return export_audit.find_invalid_entries(read_table(spark, data_dir, "raw_logs"))


def export_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, corrections, invalid entries and late arrivals per daily export."""
    return export_audit.export_health(read_table(spark, data_dir, "raw_logs"))


def telemetry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests without telemetry, orphaned telemetry and conflicting reports."""
    return export_audit.reconcile_telemetry(
        read_table(spark, data_dir, "raw_logs"),
        read_table(spark, data_dir, "request_telemetry"),
    )
