"""Maintain each request's latest outcome as late and revised telemetry reports arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_distinct,
    create_map,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_filter,
    map_from_entries,
    map_values,
    struct,
)

from gatemeter.functions.measures import clean_quality_score
from gatemeter.functions.times import is_on_utc_date, utc_date
from gatemeter.jobs.daily_exports import REQUEST_KEY, get_pending_reports_table
from gatemeter.operators.enrichment import REPORT_VERSION_COLUMNS
from gatemeter.scaling.concurrency import run_concurrently
from gatemeter.scaling.joins import join_salted, bloom_filter_by_keys
from gatemeter.scaling.reuse import materialize
from gatemeter.sources.layered_table import REPLACES_COLUMN, LayeredTable
from gatemeter.sources.schemas import OUTCOME_FIELDS

_REPORT_TYPE = (
    "struct<reported_at timestamp, report_id bigint, latency_ms int, status string, "
    "quality_score double>"
)
_DAILY_COUNTS_TYPE = "map<date, bigint>"


class OutcomeTable:
    """Outcomes stored under ``folder``, partitioned by the date each request was first logged.

    Each row holds the latest report and a report count per day. Merging a day overwrites its count
    rather than incrementing it, so days can be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"request_id bigint, report {_REPORT_TYPE}, day_counts {_DAILY_COUNTS_TYPE}, logged_date date"
        self.table = LayeredTable(
            spark, f"{folder}/outcomes", schema, REQUEST_KEY, "logged_date"
        )
        self.held = get_pending_reports_table(spark, folder)

    def start(self, raw: DataFrame) -> None:
        """Load all logged requests unless the table is already initialised."""
        if not self.table.is_started():
            self._add(_get_first_logged_dates(raw), raw)

    def add_requests(self, raw: DataFrame, day: date) -> None:
        """Insert the new requests logged on ``day`` and apply their pending reports."""
        export = raw.filter(is_on_utc_date(col("logged_at"), day))
        existing = self.table.look_up(export, [])
        self._add(
            _get_first_logged_dates(export).join(existing, "request_id", "anti"), export
        )

    def merge_reports(self, telemetry: DataFrame, day: date) -> None:
        """Merge the reports from ``day``, saving those with no matching request as pending."""
        reports = telemetry.filter(is_on_utc_date(col("reported_at"), day))
        existing = self.table.look_up(reports, ["report", "day_counts"])
        joined = materialize(
            _summarise_reports(reports).join(existing, "request_id", "left")
        )

        other_day_counts = map_filter(
            "day_counts", lambda report_date, _: report_date != day
        )
        count_matches = col("day_counts")[day].eqNullSafe(col("reports"))
        is_changed = ~count_matches | (col("newest") > col("report"))
        upserts = joined.filter(isnotnull(REPLACES_COLUMN) & is_changed).select(
            "request_id",
            greatest("report", "newest").alias("report"),
            map_concat(other_day_counts, create_map(lit(day), "reports")).alias(
                "day_counts"
            ),
            col(REPLACES_COLUMN)["date"].alias("logged_date"),
            REPLACES_COLUMN,
        )
        unmatched_keys = joined.filter(isnull(REPLACES_COLUMN)).select(*REQUEST_KEY)

        def write_pending_reports() -> None:
            candidates = bloom_filter_by_keys(reports, unmatched_keys, REQUEST_KEY)
            self.held.replace_date(
                join_salted(candidates, unmatched_keys, REQUEST_KEY), day
            )

        run_concurrently(
            telemetry.sparkSession,
            lambda: self.table.merge(upserts),
            write_pending_reports,
        )

    def read(self) -> DataFrame:
        """Return each request's latest outcome and report count."""
        report_count = aggregate(
            map_values("day_counts"), lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return (
            self.table.read()
            .select("request_id", "report.*", report_count.alias("report_count"))
            .drop("report_id")
        )

    def unknown_reports(self) -> DataFrame:
        """Return the pending reports that still have no matching request."""
        pending = self.held.read()
        return pending.join(self.table.look_up(pending, []), "request_id", "anti")

    def _add(self, requests: DataFrame, keys: DataFrame) -> None:
        pending_by_day = _summarise_reports(
            bloom_filter_by_keys(self.held.read(), keys, REQUEST_KEY), "report_date"
        )
        pending_by_request = pending_by_day.groupBy("request_id").agg(
            F.max("newest").alias("report"),
            map_from_entries(collect_list(struct("report_date", "reports"))).alias(
                "counts"
            ),
        )
        day_counts = coalesce("counts", create_map().cast(_DAILY_COUNTS_TYPE))
        outcomes = requests.join(pending_by_request, "request_id", "left").withColumn(
            "day_counts", day_counts
        )
        self.table.merge(outcomes)


def _get_first_logged_dates(raw: DataFrame) -> DataFrame:
    return raw.groupBy("request_id").agg(
        utc_date(F.min("logged_at")).alias("logged_date")
    )


def _summarise_reports(reports: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Return each request's ``newest`` report, with a cleaned score, and its ``reports`` count."""
    cleaned = reports.withColumn("quality_score", clean_quality_score())
    return cleaned.groupBy("request_id", *extra_group_columns).agg(
        F.max(struct(*REPORT_VERSION_COLUMNS, *OUTCOME_FIELDS)).alias("newest"),
        count_distinct("report_id").alias("reports"),
    )
