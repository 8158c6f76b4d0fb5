"""Ingest logs and publish the request log and model swap recommendations as catalog tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gatemeter.jobs.settings import INSIGHTS_TABLE, REQUEST_LOG_TABLE
from gatemeter.operators.swaps import DEFAULT_SWAP_CRITERIA, SwapCriteria, opportunities
from gatemeter.scaling.concurrency import run_concurrently
from gatemeter.scaling.reuse import materialize
from gatemeter.sources.catalog import Namespace
from gatemeter.sources.raw_export import validate_entries
from gatemeter.sources.request_log import validate_logs

log = logging.getLogger(__name__)


def ingest_raw_table(
    spark: SparkSession, raw_table: str, quarantine_path: str
) -> DataFrame:
    """Return the valid entries of ``raw_table`` and quarantine the invalid ones for repair."""
    return validate_entries(spark.table(raw_table)).quarantine(quarantine_path)


def publish_request_log(
    logs: DataFrame, namespace: Namespace, table: str = REQUEST_LOG_TABLE
) -> DataFrame:
    """Overwrite the table with the log in the 15-field schema and return the saved table.

    Rows missing a required field are written to ``<table>_rejected``.
    """
    valid_df, rejected_df = validate_logs(logs)
    published_df, _ = run_concurrently(
        logs.sparkSession,
        lambda: namespace.replace(table, valid_df),
        lambda: namespace.replace(f"{table}_rejected", rejected_df),
    )
    log.info("published %s with %d rows of %s", *namespace.describe(table).first())
    return published_df


def publish_insights(
    logs: DataFrame,
    namespace: Namespace,
    table: str = INSIGHTS_TABLE,
    criteria: SwapCriteria = DEFAULT_SWAP_CRITERIA,
    skip_empty: bool = True,
) -> DataFrame:
    """Overwrite the table with the log's swap opportunities and return them."""
    return publish_swaps(opportunities(logs, criteria), namespace, table, skip_empty)


def publish_swaps(
    swaps: DataFrame,
    namespace: Namespace,
    table: str = INSIGHTS_TABLE,
    skip_empty: bool = True,
) -> DataFrame:
    """Overwrite the table with ``swaps`` and return them.

    If ``swaps`` is empty, the existing table is left unchanged unless ``skip_empty`` is False.
    """
    swaps = materialize(swaps)
    if skip_empty and swaps.isEmpty():
        log.info("no opportunities, so %s stays as it is", namespace.qualified(table))
    else:
        namespace.replace(table, swaps)
    return swaps
