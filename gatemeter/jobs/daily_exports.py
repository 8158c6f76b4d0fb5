"""Tables loaded incrementally from the gateway's daily raw exports.

Each table keeps the latest valid entry per request along with its version, so exports can be
replayed or arrive out of order. A merge scans the table's ids, but only shuffles and writes the
requests present in the export.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from gatemeter.functions.measures import sum_cost, token_total
from gatemeter.functions.times import is_on_utc_date, utc_date
from gatemeter.operators.enrichment import REPORT_VERSION_COLUMNS, get_latest_outcomes
from gatemeter.operators.ranking import get_latest_records
from gatemeter.scaling.concurrency import run_concurrently
from gatemeter.scaling.joins import bloom_filter_by_keys
from gatemeter.scaling.reuse import materialize, materialize_with_metrics
from gatemeter.sources.dated_table import (
    DatePartitionedTable,
    collect_dates_expr,
    get_distinct_dates,
)
from gatemeter.sources.layered_table import REPLACES_COLUMN, LayeredTable
from gatemeter.sources.raw_export import validate_entries
from gatemeter.sources.request_log import conform_to_log_schema, with_derived_fields
from gatemeter.sources.schemas import BASE_FIELDS, OUTCOME_FIELDS, TABLE_SCHEMAS

log = logging.getLogger(__name__)

ENTRY_ORDER = ("logged_at", "entry_id")
REQUEST_KEY = ("request_id",)

_REQUEST_SCHEMA = f"""{TABLE_SCHEMAS["request_logs"]}, total_tokens int, cost_per_1k_tokens double,
    was_stored boolean, logged_at timestamp, entry_id bigint, reported_at timestamp,
    report_id bigint, usage_date date"""
_CHARGE_SCHEMA = """
    request_id bigint, model string, cost double, input_tokens int, output_tokens int,
    logged_at timestamp, entry_id bigint, usage_date date"""
_COST_SCHEMA = """
    model string, request_count bigint, total_cost double, total_tokens bigint, usage_date date"""


def get_delivery_dates(df: DataFrame, timestamp_column: str) -> list[date]:
    """Return the distinct UTC delivery dates in order. Each date requires one merge."""
    return [
        date.fromisoformat(day)
        for day in get_distinct_dates(df, utc_date(timestamp_column))
    ]


def get_pending_reports_table(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the table of reports that arrived before their request, partitioned by report date."""
    schema = f"{TABLE_SCHEMAS['request_telemetry']}, report_date date"
    return DatePartitionedTable(
        spark, f"{folder}/unknown_reports", schema, "report_date"
    )


class RequestTable:
    """Request log stored under ``folder``, upserted with new requests and corrections."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = LayeredTable(
            spark, f"{folder}/requests", _REQUEST_SCHEMA, REQUEST_KEY, "usage_date"
        )
        self.held = get_pending_reports_table(spark, folder)
        self.quarantine_path = f"{folder}/quarantine"

    def start(self, stored_logs: DataFrame) -> None:
        """Load the stored log unless already initialised. Rows with a null id are never updated."""
        if not self.table.is_started():
            metadata_columns = {
                "was_stored": lit(True),
                "usage_date": utc_date("timestamp"),
            }
            logs = conform_to_log_schema(stored_logs).withColumns(metadata_columns)
            self.table.merge(
                self.table.read([]).unionByName(logs, allowMissingColumns=True)
            )

    def merge_export(
        self, raw: DataFrame, day: date, telemetry: DataFrame | None = None
    ) -> None:
        """Upsert the valid entries logged on ``day`` and quarantine the invalid ones.

        If ``telemetry`` is given, that day's reports also replace older outcomes. Reports with no
        matching request are saved as pending and applied by the merge that inserts the request.
        """
        # Materialize so that the quarantine, deduplication and key filter share one raw log scan.
        export = materialize(raw.filter(is_on_utc_date(col("logged_at"), day)))
        accepted, rejected = validate_entries(export)
        quarantine_partition = f"{self.quarantine_path}/export_date={day}"
        run_concurrently(
            raw.sparkSession,
            lambda: self._merge(
                export, _get_latest_entries(accepted, BASE_FIELDS), day, telemetry
            ),
            lambda: rejected.write.parquet(quarantine_partition, "overwrite"),
        )

    def read(self) -> DataFrame:
        """Return all requests, each with an ``outcome`` of ``inserted``, ``updated`` or ``kept``."""
        outcome = (
            when(isnull("was_stored"), "inserted")
            .when(isnull("entry_id"), "kept")
            .otherwise("updated")
        )
        requests = self.table.read().withColumn("outcome", outcome)
        return requests.drop("was_stored", *ENTRY_ORDER, *REPORT_VERSION_COLUMNS)

    def _merge(
        self,
        export: DataFrame,
        updates: DataFrame,
        day: date,
        telemetry: DataFrame | None,
    ) -> None:
        keys = export.select(*REQUEST_KEY)
        version_columns = {"entry": ENTRY_ORDER}
        if telemetry is not None:
            daily_reports = materialize(
                telemetry.filter(is_on_utc_date(col("reported_at"), day))
            )
            # Use the same keys for pending reports and the table so the Bloom filter is built once.
            keys, version_columns["report"] = (
                keys.union(daily_reports.select(*REQUEST_KEY)),
                REPORT_VERSION_COLUMNS,
            )
            pending = bloom_filter_by_keys(self.held.read(), keys, REQUEST_KEY)
            report = F.struct(*REPORT_VERSION_COLUMNS, *OUTCOME_FIELDS).alias("report")
            reports = get_latest_outcomes(
                daily_reports.unionByName(pending, allowMissingColumns=True)
            )
            updates = updates.join(
                reports.select(*REQUEST_KEY, report), "request_id", "full"
            )

        source_markers = ("was_stored", "logged_at", "reported_at")
        joined, upserts = _compute_upserts(
            self.table, updates, keys, version_columns, source_markers
        )
        if upserts is not None:
            self.table.merge(with_derived_fields(upserts))
        if telemetry is not None:
            unmatched = joined.filter(isnull(REPLACES_COLUMN) & isnull("entry"))
            unmatched = unmatched.select(*REQUEST_KEY, "report.*")
            self.held.replace_date(
                unmatched.filter(is_on_utc_date(col("reported_at"), day)), day
            )


class DailyCosts:
    """Spend per day and model under ``folder``, restated when late entries or corrections arrive.

    A narrow table of each request's current charge identifies the dates a correction affects.
    Those dates are re-aggregated from it, so incremental updates accumulate no rounding error.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.costs = DatePartitionedTable(
            spark, f"{folder}/daily_costs", _COST_SCHEMA, "usage_date"
        )
        self.charges = LayeredTable(
            spark, f"{folder}/charges", _CHARGE_SCHEMA, REQUEST_KEY, "usage_date"
        )

    def merge_export(self, raw: DataFrame, day: date) -> None:
        """Upsert the valid entries logged on ``day`` and refresh the affected daily totals."""
        export = raw.filter(is_on_utc_date(col("logged_at"), day))
        charge_fields = [name for name in BASE_FIELDS if name in self.charges.columns]
        updates = _get_latest_entries(validate_entries(export).accepted, charge_fields)
        _, upserts = _compute_upserts(
            self.charges, updates, export, {"entry": ENTRY_ORDER}
        )
        if upserts is not None:
            self.charges.merge(upserts)
        self.charges.refresh("daily_costs", self._restate)

    def read(self) -> DataFrame:
        """Return the request count, total cost and total tokens per day and model."""
        return self.costs.read().select(
            "usage_date", "model", "request_count", "total_cost", "total_tokens"
        )

    def _restate(self, charges: DataFrame, dates: Sequence[str]) -> None:
        totals = charges.groupBy("usage_date", "model").agg(
            count("*").alias("request_count"),
            sum_cost().alias("total_cost"),
            F.sum(token_total()).alias("total_tokens"),
        )
        self.costs.replace(totals.repartition(len(dates), "usage_date"), dates)


def _get_latest_entries(entries: DataFrame, fields: Sequence[str]) -> DataFrame:
    entry = F.struct(*ENTRY_ORDER, *fields, utc_date("timestamp").alias("usage_date"))
    return get_latest_records(
        entries.select(*REQUEST_KEY, entry.alias("entry")), REQUEST_KEY, ["entry"]
    )


def _compute_upserts(
    table: LayeredTable,
    updates: DataFrame,
    keys: DataFrame,
    version_columns: dict[str, Sequence[str]],
    source_markers: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame | None]:
    """Return the updates joined to the current versions, and the rows to upsert (None if empty).

    ``updates`` has one row per request, with a struct column for each key of ``version_columns``.
    A struct with a newer version than the table's overwrites the matching columns, and the rest
    keep their values. ``keys`` must cover every request in ``updates`` and should be cheap to read.

    ``source_markers`` names one column per data source, which is null unless that source has
    populated the row. Only rows populated by a source the update does not replace have values to
    preserve, so only those rows are read in full, from their current date partitions.
    """
    struct_by_field = {
        name: struct
        for struct in version_columns
        for name in updates.schema[struct].dataType.names
    }
    lookup_columns = sorted(
        {
            *source_markers,
            *(name for order in version_columns.values() for name in order),
        }
    )
    newer_structs = {
        struct: when(
            F.struct(*(col(struct)[name].alias(name) for name in order))
            > F.struct(*order),
            col(struct),
        )
        for struct, order in version_columns.items()
    }
    is_changed = array_contains(array(*map(isnotnull, version_columns)), True)
    retain_conditions = (
        (
            isnotnull(name) & isnull(struct_by_field[name])
            if name in struct_by_field
            else isnotnull(name)
        )
        for name in source_markers
    )
    is_partial_update = reduce(or_, retain_conditions, lit(False))
    joined, (change_count, existing_dates) = materialize_with_metrics(
        updates.join(
            table.look_up(keys, lookup_columns), "request_id", "left"
        ).withColumns(newer_structs),
        count_if(is_changed),
        collect_dates_expr(
            when(is_changed & is_partial_update, col(REPLACES_COLUMN)["date"])
        ),
    )
    log.info("%d requests of %s change", change_count, table.path)
    if not change_count:
        return joined, None

    changes = joined.filter(is_changed)
    missing_columns = [name for name in table.columns if name not in changes.columns]
    if len(version_columns) == 1 and struct_by_field.keys() >= set(missing_columns):
        return joined, changes.select(
            *REQUEST_KEY,
            REPLACES_COLUMN,
            *(f"{struct}.*" for struct in version_columns),
        )
    partial_updates = changes.filter(is_partial_update)
    full_updates = changes.filter(~is_partial_update)
    existing = table.look_up(partial_updates, missing_columns, existing_dates).drop(
        REPLACES_COLUMN
    )
    with_existing = partial_updates.join(existing, "request_id", "left")
    merged_columns = {
        name: when(isnotnull(struct), col(struct)[name]).otherwise(col(name))
        for name, struct in struct_by_field.items()
    }
    return joined, with_existing.unionByName(
        full_updates, allowMissingColumns=True
    ).withColumns(merged_columns)
