"""Queries that load, enrich and publish request logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gatemeter.jobs.chargeback import issue_statements
from gatemeter.jobs.daily_exports import DailyCosts, RequestTable, get_delivery_dates
from gatemeter.jobs.entry_log import EntryLog
from gatemeter.jobs.late_telemetry import OutcomeTable
from gatemeter.jobs.nightly import NightlyUsage
from gatemeter.jobs.publishing import ingest_raw_table, publish_request_log
from gatemeter.jobs.settings import REQUEST_LOG_TABLE, create_sandbox_settings
from gatemeter.jobs.usage_analysis import run_usage_analysis
from gatemeter.operators import enrichment
from gatemeter.operators.prompt_pool import GeneratedPool
from gatemeter.scaling.reuse import materialize, new_work_dir
from gatemeter.sources.json_records import load_records
from gatemeter.sources.raw_export import validate_entries
from gatemeter.sources.request_log import load_logs
from gatemeter.sources.schemas import BASE_FIELDS, OUTCOME_FIELDS
from gatemeter.sources.tables import (
    register_table,
    read_with_inferred_schema,
    read_logs,
    read_table,
    table_path,
)


def usage_analysis_run(
    spark: SparkSession, data_dir: str, environment: str = "dev"
) -> DataFrame:
    """Run the full batch job and return a one-row summary of its output."""
    return run_usage_analysis(
        spark,
        raw_table=register_table(spark, data_dir, "raw_logs"),
        templates=read_table(spark, data_dir, "prompt_templates"),
        slot_values=read_table(spark, data_dir, "slot_values"),
        telemetry=read_table(spark, data_dir, "request_telemetry"),
        settings=create_sandbox_settings(spark, environment),
    ).summary


def ingest_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request ID and seven typed base fields of every valid raw entry."""
    raw_table = register_table(spark, data_dir, "raw_logs")
    entries = ingest_raw_table(spark, raw_table, new_work_dir(spark, "quarantine"))
    return entries.select("request_id", *BASE_FIELDS)


def recover_quarantined_logs(
    spark: SparkSession,
    data_dir: str,
    time_layouts: Sequence[str] = ("DD/MM/YYYY hh:mm",),
) -> DataFrame:
    """Reprocess quarantined entries with day-first timestamps and return the typed log."""
    raw = read_with_inferred_schema(spark, data_dir, "raw_logs")
    entry_log = EntryLog(raw, new_work_dir(spark, "entry-log"))
    entry_log.add(materialize(raw.distinct()))
    entry_log.recover(time_layouts)
    return entry_log.entries.read().drop("usage_date")


def load_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON records that match the log schema and quarantine the rest with a reason."""
    output_path = new_work_dir(spark, "records")
    return load_records(
        spark, output_path, path=table_path(data_dir, "log_records")
    ).accepted


def build_prompt_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one labelled synthetic prompt per row of the raw export."""
    return _load_generated_pool(spark, data_dir).rows()


def generated_pool_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return synthetic prompt counts per category, along with the first five prompts."""
    return _load_generated_pool(spark, data_dir).report()


def attach_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid raw entry to the outcome in its request's latest telemetry report."""
    entries = validate_entries(
        read_with_inferred_schema(spark, data_dir, "raw_logs")
    ).accepted
    telemetry = read_table(spark, data_dir, "request_telemetry")
    columns = ["entry_id", "request_id", "model", "cost"]
    enriched = enrichment.attach_telemetry(entries.select(*columns), telemetry)
    return enriched.select(*columns, *OUTCOME_FIELDS)


def enrich_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid raw entry into a full log row with a sampled prompt and its telemetry."""
    raw_table = register_table(spark, data_dir, "raw_logs")
    return enrichment.enrich_logs(
        entries=ingest_raw_table(spark, raw_table, new_work_dir(spark, "quarantine")),
        pool=read_table(spark, data_dir, "prompt_pool"),
        telemetry=read_table(spark, data_dir, "request_telemetry"),
    )


def publish_request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored log as a catalog table with the log schema and return that table."""
    logs = load_logs(spark, table_path(data_dir, "request_logs"))
    return publish_request_log(logs, create_sandbox_settings(spark).namespace(spark))


def verify_saved_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored log and return the catalog table's row count and schema."""
    namespace = create_sandbox_settings(spark).namespace(spark)
    publish_request_log(read_logs(spark, data_dir), namespace)
    return namespace.describe(REQUEST_LOG_TABLE)


def upsert_daily_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily export into the stored log in order and return the result."""
    raw = read_with_inferred_schema(spark, data_dir, "raw_logs")
    request_table = RequestTable(spark, new_work_dir(spark, "request-table"))
    request_table.start(read_logs(spark, data_dir))
    for delivery_date in get_delivery_dates(raw, "logged_at"):
        request_table.merge_export(raw, delivery_date)
    return request_table.read().select(
        "request_id",
        *BASE_FIELDS,
        "query_category",
        "status",
        "quality_score",
        "outcome"
    )


def merge_late_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's telemetry in order and return the outcome of every logged request."""
    telemetry = read_table(spark, data_dir, "request_telemetry")
    outcome_table = OutcomeTable(spark, new_work_dir(spark, "outcome-table"))
    outcome_table.start(read_table(spark, data_dir, "raw_logs"))
    for delivery_date in get_delivery_dates(telemetry, "reported_at"):
        outcome_table.merge_reports(telemetry, delivery_date)
    return outcome_table.read()


def refresh_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each daily export in order and return spend per day and model."""
    raw = read_with_inferred_schema(spark, data_dir, "raw_logs")
    daily_costs = DailyCosts(spark, new_work_dir(spark, "daily-costs"))
    for delivery_date in get_delivery_dates(raw, "logged_at"):
        daily_costs.merge_export(raw, delivery_date)
    return daily_costs.read()


def daily_usage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on each day's entries and telemetry and return the daily report."""
    raw = read_with_inferred_schema(spark, data_dir, "raw_logs")
    telemetry = read_table(spark, data_dir, "request_telemetry")
    job = NightlyUsage(spark, new_work_dir(spark, "nightly"))
    job.start(read_logs(spark, data_dir), table_path(data_dir, "log_records"))
    delivery_dates = {
        *get_delivery_dates(raw, "logged_at"),
        *get_delivery_dates(telemetry, "reported_at"),
    }
    job.run(raw, telemetry, sorted(delivery_dates))
    return job.report()


def monthly_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue monthly statements per user, booking corrections in the month they arrive."""
    raw = read_with_inferred_schema(spark, data_dir, "raw_logs")
    return issue_statements(
        read_logs(spark, data_dir), raw, new_work_dir(spark, "chargeback")
    )


def _load_generated_pool(spark: SparkSession, data_dir: str) -> GeneratedPool:
    return GeneratedPool.of(
        templates=read_table(spark, data_dir, "prompt_templates"),
        slot_values=read_table(spark, data_dir, "slot_values"),
        size=read_table(spark, data_dir, "raw_logs").count(),
    )
