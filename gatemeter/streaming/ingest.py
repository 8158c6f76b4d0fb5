"""Exactly-once streaming ingestion of raw entries and telemetry, tolerating redelivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    sequence,
    struct,
    unix_micros,
)

from gatemeter.functions.measures import clean_quality_score, nan_to_null
from gatemeter.functions.times import DAY, MINUTE, period_index, utc_date
from gatemeter.jobs.entry_log import EntryLog
from gatemeter.scaling.concurrency import run_concurrently
from gatemeter.scaling.joins import join_on_grid
from gatemeter.sources.dated_table import DatePartitionedTable, get_distinct_dates
from gatemeter.sources.schemas import OUTCOME_FIELDS
from gatemeter.streaming.job import StreamJob

# Join window: how far a report's timestamp may precede or follow the entry's ``logged_at``.
MAX_REPORT_LEAD = 5 * MINUTE
MAX_REPORT_LAG = 60 * MINUTE

MATCH_COLUMNS = (
    "entry_id",
    "report_id",
    "request_id",
    "model",
    "cost",
    *OUTCOME_FIELDS,
)


def ingest_entries(raw: DataFrame, folder: str) -> StreamJob:
    """Append valid entries to the typed log and quarantine invalid ones."""
    entry_log = EntryLog(raw, folder)

    def read() -> DataFrame:
        return entry_log.entries.read().drop("recovered")

    return StreamJob(
        raw,
        "append",
        folder,
        lambda batch_df, _: entry_log.add(batch_df),
        read,
        drop_copies=True,
    )


def match_telemetry(raw: DataFrame, telemetry: DataFrame, folder: str) -> StreamJob:
    """Join entries to their request's reports within the join window, regardless of arrival order.

    A stream-stream join would have to drop late rows or keep unbounded state on the executors.
    Instead, both sides are stored in date-partitioned tables, and each micro-batch reads only the
    partitions it can match.
    """
    spark = raw.sparkSession
    entry = struct(
        "entry_id",
        "request_id",
        unix_micros("logged_at").alias("logged_at"),
        col("data_model").alias("model"),
        nan_to_null("data_cost").alias("cost"),
        utc_date("logged_at").alias("logged_date"),
    )
    report = struct(
        "report_id",
        "request_id",
        unix_micros("reported_at").alias("reported_at"),
        "latency_ms",
        "status",
        clean_quality_score().alias("quality_score"),
        utc_date("reported_at").alias("reported_date"),
    )
    events = raw.select(entry.alias("entry")).unionByName(
        telemetry.select(report.alias("report")), allowMissingColumns=True
    )
    entry_schema, report_schema = (field.dataType for field in events.schema)
    entries = DatePartitionedTable(
        spark, f"{folder}/entries", entry_schema, "logged_date"
    )
    reports = DatePartitionedTable(
        spark, f"{folder}/reports", report_schema, "reported_date"
    )
    empty_join_df = entries.read([]).join(reports.read([]), "request_id")
    match_schema = empty_join_df.select(*MATCH_COLUMNS, "logged_date").schema
    matches = DatePartitionedTable(
        spark, f"{folder}/matches", match_schema, "logged_date"
    )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_entries = batch_df.dropna(subset="entry").select("entry.*")
        new_reports = batch_df.dropna(subset="report").select("report.*")
        dates = _dates_in_join_window(batch_df)
        new_matches = join_entries_to_reports(
            new_entries, new_reports.unionByName(reports.read(dates))
        )
        if entries.has_any(dates):
            new_matches = new_matches.union(
                join_entries_to_reports(entries.read(dates), new_reports)
            )
        run_concurrently(
            spark,
            lambda: matches.append_unseen(
                new_matches.distinct(), ["entry_id", "report_id"], dates
            ),
            lambda: entries.append_unseen(new_entries, ["entry_id"], dates),
            lambda: reports.append_unseen(new_reports, ["report_id"], dates),
        )

    def read() -> DataFrame:
        return matches.read().select(*MATCH_COLUMNS)

    return StreamJob(events, "append", folder, write_batch, read, drop_copies=True)


def join_entries_to_reports(entries: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each entry to the reports for the same request that fall within the join window.

    The join key includes a time bucket, so rows of a hot request that are far apart in time are
    never compared. Pairs for a request that is skewed within one bucket are spread over all tasks.
    """
    bucket_size = MAX_REPORT_LEAD + MAX_REPORT_LAG
    candidate_buckets = _time_buckets_around(
        col("logged_at"), MAX_REPORT_LEAD, MAX_REPORT_LAG, bucket_size
    )
    bucketed_reports = reports.withColumn(
        "period", period_index(col("reported_at"), bucket_size)
    )
    bucketed_entries = entries.withColumn("period", explode(candidate_buckets))
    return (
        join_on_grid(bucketed_entries, bucketed_reports, ["request_id", "period"])
        .filter(
            (col("reported_at") - col("logged_at")).between(
                -MAX_REPORT_LEAD, MAX_REPORT_LAG
            )
        )
        .select(*MATCH_COLUMNS, "logged_date")
    )


def _dates_in_join_window(events: DataFrame) -> list[str]:
    """Return the dates of the events and any other dates that could hold a matching row."""
    event_time = coalesce("entry.logged_at", "report.reported_at")
    max_gap = max(MAX_REPORT_LEAD, MAX_REPORT_LAG)
    days_df = events.select(
        explode(_time_buckets_around(event_time, max_gap, max_gap, DAY)).alias("day")
    )
    return get_distinct_dates(days_df, date_from_unix_date("day"))


def _time_buckets_around(
    event_time: Column, before: int, after: int, bucket_size: int
) -> Column:
    return sequence(
        period_index(event_time - before, bucket_size),
        period_index(event_time + after, bucket_size),
    )
