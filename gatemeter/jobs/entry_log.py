"""Typed entry log and its quarantine table. Each raw entry belongs to exactly one of the two."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gatemeter.functions.times import utc_date
from gatemeter.scaling.concurrency import run_concurrently
from gatemeter.scaling.reuse import materialize_with_metrics
from gatemeter.sources.dated_table import DatePartitionedTable, collect_dates_expr
from gatemeter.sources.raw_export import validate_entries
from gatemeter.sources.schemas import BASE_FIELDS


class EntryLog:
    """The ``entries`` and ``quarantine`` tables under ``folder``, with schemas based on ``raw``."""

    def __init__(self, raw: DataFrame, folder: str) -> None:
        spark, (accepted, rejected) = raw.sparkSession, validate_entries(raw)
        entries_df = _to_entry_rows(accepted, recovered=False)
        quarantine_df = _add_export_date(rejected)
        self.entries = DatePartitionedTable(
            spark, f"{folder}/entries", entries_df.schema, "usage_date"
        )
        self.quarantine = DatePartitionedTable(
            spark, f"{folder}/quarantine", quarantine_df.schema, "export_date"
        )

    def add(self, raw: DataFrame) -> None:
        """Append entries that are not already stored. The input must be deduplicated."""
        accepted, rejected = validate_entries(raw)
        run_concurrently(
            self.entries.spark,
            lambda: self.entries.append_unseen(
                _to_entry_rows(accepted, recovered=False), ["entry_id"]
            ),
            lambda: self.quarantine.append_unseen(
                _add_export_date(rejected), ["entry_id"]
            ),
        )

    def recover(self, time_formats: Sequence[str]) -> None:
        """Move quarantined entries that are valid under the extra ``time_formats`` into the log.

        Entries are appended to the log before being removed from quarantine, so an interruption
        loses no data and a rerun creates no duplicates.
        """
        self.quarantine.recover()
        recoverable, (dates,) = materialize_with_metrics(
            validate_entries(self.quarantine.read(), time_formats).accepted,
            collect_dates_expr("export_date"),
        )
        if dates:
            self.entries.append_unseen(
                _to_entry_rows(recoverable, recovered=True), ["entry_id"]
            )
            remaining = validate_entries(
                self.quarantine.read(dates), time_formats
            ).rejected
            self.quarantine.rewrite(remaining, dates)


def _to_entry_rows(accepted: DataFrame, recovered: bool) -> DataFrame:
    return accepted.select(
        "entry_id",
        "request_id",
        *BASE_FIELDS,
        lit(recovered).alias("recovered"),
        utc_date("timestamp").alias("usage_date"),
    )


def _add_export_date(rejected: DataFrame) -> DataFrame:
    return rejected.withColumn("export_date", utc_date("logged_at"))
