"""Data quality checks for the gateway's raw export and its associated telemetry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    trim,
    when,
)

from gatemeter.functions.measures import sum_cost
from gatemeter.functions.text import unicode_lower
from gatemeter.functions.times import utc_date
from gatemeter.scaling.joins import join_lookup
from gatemeter.sources.raw_export import with_base_fields
from gatemeter.sources.request_log import has_required_fields
from gatemeter.sources.schemas import REQUIRED_FIELDS


def ingest_summary(raw_df: DataFrame) -> DataFrame:
    """Return one row with the row count, time range, unparseable timestamp count and total cost."""
    return with_base_fields(raw_df).agg(
        count("*").alias("row_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        count_if(isnull("timestamp")).alias("unreadable_timestamps"),
        sum_cost().alias("total_cost"),
    )


def model_name_variants(raw_df: DataFrame) -> DataFrame:
    """Count the variants of each model name (including null) that differ only in case or padding."""
    return (
        raw_df.groupBy(col("data_model").alias("model"))
        .agg(count("*").alias("row_count"))
        .withColumn("folded_name", unicode_lower(trim("model")))
        .withColumn("spellings", count("*").over(Window.partitionBy("folded_name")))
    )


def find_invalid_entries(raw_df: DataFrame) -> DataFrame:
    """Return entries that violate the log schema, with their invalid fields.

    ``has_valid_entry`` indicates whether the same request also has a valid entry.
    """
    entries_df = with_base_fields(raw_df)
    null_fields = concat_ws(
        ",", *(when(isnull(name), name) for name in REQUIRED_FIELDS)
    )
    invalid_df = (
        entries_df.filter(~has_required_fields())
        .groupBy("entry_id", "request_id", null_fields.alias("faulty_fields"))
        .agg(count("*").alias("copies"))
    )
    corrected_df = (
        entries_df.groupBy("request_id")
        .agg(
            bool_or(has_required_fields()).alias("has_valid_entry"),
            bool_or(~has_required_fields()).alias("has_faulty_entry"),
        )
        .filter("has_valid_entry AND has_faulty_entry")
    )
    return (
        join_lookup(invalid_df, corrected_df, ["request_id"], "left")
        .select(*invalid_df.columns, "has_valid_entry")
        .fillna({"has_valid_entry": False})
    )


def export_health(raw_df: DataFrame) -> DataFrame:
    """Count duplicate, correction, invalid, late and future-dated entries per daily export.

    Each request has one original entry, in its earliest export, and the rest are corrections.
    Counts per request and day are therefore sufficient, which avoids sorting individual entries.
    """
    is_valid = has_required_fields()
    flags = {
        "invalid_entries": ~is_valid,
        "late_entries": is_valid & (utc_date("timestamp") < utc_date("logged_at")),
        "future_entries": is_valid & (col("timestamp") > col("logged_at")),
    }
    entries_df = (
        with_base_fields(raw_df)
        .withColumns({"export_date": utc_date("logged_at"), **flags})
        .groupBy("entry_id", "request_id", "export_date", *flags)
        .agg(count("*").alias("copies"))
    )
    per_request_df = entries_df.groupBy("request_id", "export_date").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("entry_count"),
        *(count_if(name).alias(name) for name in flags),
    )
    first_export_date = F.min("export_date").over(Window.partitionBy("request_id"))
    original_count = (col("export_date") == first_export_date).cast("int")
    count_cols = ["row_count", "entry_count", "correction_entries", *flags]
    return (
        per_request_df.withColumn(
            "correction_entries", col("entry_count") - original_count
        )
        .groupBy("export_date")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def reconcile_telemetry(raw_df: DataFrame, telemetry_df: DataFrame) -> DataFrame:
    """Find requests with no telemetry report, orphaned reports and conflicting report statuses.

    The inputs are unioned and aggregated to avoid a many-to-many join of entries and reports.
    """
    combined_df = raw_df.select("request_id", "entry_id").unionByName(
        telemetry_df.select("request_id", "report_id", "status"),
        allowMissingColumns=True,
    )
    per_request_df = (
        combined_df.distinct()
        .groupBy("request_id")
        .agg(
            count("entry_id").alias("entry_count"),
            count("report_id").alias("report_count"),
            (F.min("status") != F.max("status")).alias("disagree"),
        )
    )
    problem = (
        when(col("report_count") == 0, "no_report")
        .when(col("entry_count") == 0, "no_entry")
        .when(col("disagree"), "status_conflict")
    )
    return per_request_df.select(
        "request_id", problem.alias("problem"), "entry_count", "report_count"
    ).dropna(subset="problem")
