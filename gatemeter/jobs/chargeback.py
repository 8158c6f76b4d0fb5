"""Monthly statements per user, from a ledger that books corrections in the month they arrive.

A correction never reopens the original request's month. The reversal of the previous amount and
the new charge are both booked in the correction's month, so issued statements do not change.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from gatemeter.functions.measures import nan_to_null, total
from gatemeter.functions.times import utc_month
from gatemeter.jobs.daily_exports import ENTRY_ORDER, REQUEST_KEY
from gatemeter.operators.ranking import get_latest_records
from gatemeter.scaling.joins import bloom_filter_by_keys
from gatemeter.scaling.ordering import RangePartitionedGroups
from gatemeter.scaling.reuse import materialize, materialize_with_metrics
from gatemeter.sources.dated_table import DatePartitionedTable
from gatemeter.sources.raw_export import validate_entries

CHARGE = "charge"
REVERSAL = "reversal"
REBOOKING = "rebooking"

# Tolerance for the floating-point error left by offsetting amounts.
RECONCILIATION_TOLERANCE_USD = 1e-9


def issue_statements(logs: DataFrame, raw: DataFrame, folder: str) -> DataFrame:
    """Write the ledger and statements by month under ``folder``, and return the statements.

    Monthly partitions are overwritten in full, so reruns are idempotent. Statements are only
    written if the ledger reconciles with the total cost of the latest request versions.
    """
    amount = zeroifnull(nan_to_null("cost")).alias("amount")
    stored = logs.select("request_id", "user_id", amount, "timestamp")
    accepted = validate_entries(raw).accepted
    entries = materialize(
        accepted.select("request_id", *ENTRY_ORDER, "user_id", amount).distinct()
    )

    ledger = _write_monthly_partitions(bookings(stored, entries), f"{folder}/ledger")
    statements_df, (booked, turnover) = materialize_with_metrics(
        statements(ledger), total("amount_due"), total("turnover")
    )
    expected = _compute_expected_total_cost(stored, entries)
    if (
        math.isfinite(turnover)
        and abs(booked - expected) > 1e-6 + RECONCILIATION_TOLERANCE_USD * turnover
    ):
        raise ArithmeticError(
            f"the ledger books {booked} dollars, but the requests cost {expected}"
        )
    return _write_monthly_partitions(
        statements_df.drop("turnover"), f"{folder}/statements"
    )


def bookings(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Book a charge for each request's first version, and a reversal and rebooking per update."""
    version = struct("user_id", "amount")
    ordered = RangePartitionedGroups.of(
        entries, REQUEST_KEY, ENTRY_ORDER
    ).with_previous(previous=version)
    entries_with_previous = materialize(ordered.rows)
    originals = bloom_filter_by_keys(stored, entries, REQUEST_KEY)
    first_entries = (
        entries_with_previous.filter(isnull("previous"))
        .drop("previous")
        .join(
            originals.select("request_id", version.alias("previous")),
            "request_id",
            "left",
        )
    )

    def build_booking(kind: str, user_column: str, amount: Column) -> Column:
        fields = {"kind": lit(kind), "user_id": col(user_column), "amount": amount}
        return struct(*(value.alias(name) for name, value in fields.items()))

    charge = array(build_booking(CHARGE, "user_id", col("amount")))
    adjustments = array(
        build_booking(REVERSAL, "previous.user_id", -col("previous.amount")),
        build_booking(REBOOKING, "user_id", col("amount")),
    )
    entry_bookings = first_entries.unionByName(
        entries_with_previous.filter(isnotnull("previous"))
    ).select(
        "request_id",
        "entry_id",
        inline(when(isnull("previous"), charge).otherwise(adjustments)),
        utc_month("logged_at").alias("month_start"),
    )
    stored_bookings = stored.select(
        "request_id", inline(charge), utc_month("timestamp").alias("month_start")
    )
    return entry_bookings.unionByName(stored_bookings, allowMissingColumns=True)


def statements(ledger: DataFrame) -> DataFrame:
    """Total charges and adjustments by user and month. ``turnover`` sums the absolute amounts."""

    def sum_amounts(amount: Column) -> Column:
        return when(F.abs(total(amount)) < RECONCILIATION_TOLERANCE_USD, 0.0).otherwise(
            total(amount)
        )

    amount = col("amount")
    is_charge = col("kind") == CHARGE
    return ledger.groupBy("user_id", "month_start").agg(
        count_if(is_charge).alias("charge_count"),
        sum_amounts(when(is_charge, amount)).alias("charges"),
        count_if(~is_charge).alias("adjustment_count"),
        sum_amounts(when(~is_charge, amount)).alias("adjustments"),
        sum_amounts(amount).alias("amount_due"),
        total(F.abs(amount)).alias("turnover"),
    )


def _compute_expected_total_cost(stored: DataFrame, entries: DataFrame) -> float:
    """Sum the cost of each request's latest version, independently of the ledger."""
    latest = get_latest_records(entries, REQUEST_KEY, ENTRY_ORDER)
    superseded = bloom_filter_by_keys(stored, entries, REQUEST_KEY).join(
        latest, "request_id", "semi"
    )
    amounts = stored.select("amount").union(latest.select("amount"))
    return (
        amounts.union(superseded.select(-col("amount"))).agg(total("amount")).first()[0]
    )


def _write_monthly_partitions(rows: DataFrame, path: str) -> DataFrame:
    table = DatePartitionedTable(rows.sparkSession, path, rows.schema, "month_start")
    table.replace(table.by_date(rows), table.dates())
    return table.read().select(*rows.columns)
