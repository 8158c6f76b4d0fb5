"""End-to-end batch job from a raw export to the enriched log, reports and swap recommendations."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gatemeter.functions.draws import DEFAULT_SEED
from gatemeter.jobs.publishing import publish_swaps
from gatemeter.jobs.settings import REQUEST_LOG_TABLE, Settings
from gatemeter.operators import costs, profiling, swaps
from gatemeter.operators.enrichment import enrich_logs
from gatemeter.operators.prompt_pool import GeneratedPool
from gatemeter.operators.rollup import Rollup
from gatemeter.scaling.concurrency import run_concurrently
from gatemeter.sources.catalog import Namespace
from gatemeter.sources.raw_export import validate_entries
from gatemeter.sources.request_log import conform_to_log_schema
from gatemeter.sources.schemas import LOG_FIELDS

log = logging.getLogger(__name__)

REJECTED_TABLE = "raw_logs_rejected"
REPORT_PREFIX = "report_"

# Maps each run summary metric to its source report and column.
SUMMARY_METRICS = {
    "saved_rows": ("saved_table", "row_count"),
    "rejected_rows": ("rejected_table", "row_count"),
    "unique_users": ("profile", "unique_users"),
    "unique_models": ("profile", "unique_models"),
    "first_timestamp": ("profile", "first_timestamp"),
    "last_timestamp": ("profile", "last_timestamp"),
    "total_cost": ("cost_summary", "total_cost"),
    "median_cost": ("cost_summary", "median_cost_per_request"),
    "total_tokens": ("cost_summary", "total_tokens"),
    "scored_rows": ("ratings", "scored_rows"),
    "quality_score_mean": ("ratings", "quality_score_mean"),
    "latency_ms_mean": ("ratings", "latency_ms_mean"),
    "opportunity_count": ("savings", "opportunity_count"),
    "total_savings": ("savings", "total_savings"),
}


class UsageAnalysis(NamedTuple):
    """Outputs of a run: the saved log, the reports keyed by name and a single-row summary."""

    logs: DataFrame
    reports: dict[str, DataFrame]
    summary: DataFrame


def run_usage_analysis(
    spark: SparkSession,
    raw_table: str,
    templates: DataFrame,
    slot_values: DataFrame,
    telemetry: DataFrame | None = None,
    settings: Settings = Settings(),
    seed: int = DEFAULT_SEED,
    time_layouts: Sequence[str] = (),
) -> UsageAnalysis:
    """Enrich ``raw_table`` and save the resulting log, reports and swap recommendations.

    Downstream steps read the saved log, so enrichment runs once and the tables are consistent.
    Random sampling is seeded, so rerunning after an interruption produces the same tables.
    Timestamps are parsed as ISO strings or with the formats in ``time_layouts``.
    """
    namespace = settings.namespace(spark)
    raw_df = spark.table(raw_table)
    entries, rejected_df = validate_entries(raw_df, time_layouts)
    entry_count = (
        raw_df.count() - namespace.replace(REJECTED_TABLE, rejected_df).count()
    )

    pool = GeneratedPool.of(templates, slot_values, entry_count, seed)
    enriched = (
        enrich_logs(entries, pool, telemetry, seed)
        if entry_count
        else conform_to_log_schema(entries)
    )
    logs = namespace.replace(REQUEST_LOG_TABLE, enriched.select(*LOG_FIELDS))

    reports = _save_reports(namespace, logs, pool)
    log.info("saved %s with %d rows of %s", *reports["saved_table"].first())
    return UsageAnalysis(logs, reports, _build_summary(reports))


def _save_reports(
    namespace: Namespace, logs: DataFrame, pool: GeneratedPool
) -> dict[str, DataFrame]:
    """Save all reports and return them keyed by name.

    The metrics come from three passes over the log: a rollup by model, category and status, an
    aggregation by user, and the median cost.
    """

    def save_report(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        return namespace.replace(REPORT_PREFIX + name, builder())

    rollup, cost_by_user, median_cost = run_concurrently(
        logs.sparkSession,
        lambda: Rollup.of(logs, logs.columns),
        lambda: save_report(
            "cost_by_user", lambda: costs.cost_breakdown(logs, "user_id")
        ),
        lambda: costs.median_cost(logs),
    )
    recommendations = publish_swaps(rollup.opportunities(), namespace)
    builders: dict[str, Callable[[], DataFrame]] = {
        "prompt_pool": pool.report,
        "profile": lambda: rollup.dataset_profile(
            cost_by_user.agg(count("*")).scalar()
        ),
        "missing_values": rollup.missing_values,
        "distributions": rollup.value_distributions,
        "cost_summary": lambda: rollup.cost_summary(median_cost),
        "cost_by_model": lambda: rollup.ranked_costs("model"),
        "cost_by_category": lambda: rollup.ranked_costs("query_category"),
        "ratings": rollup.rating_summary,
        "model_efficiency": rollup.model_efficiency,
        "top_opportunities": lambda: swaps.top_opportunities(recommendations),
        "savings": lambda: rollup.savings_summary(recommendations),
        "saved_table": lambda: namespace.describe(REQUEST_LOG_TABLE),
        "rejected_table": lambda: namespace.describe(REJECTED_TABLE),
        "first_rows": lambda: profiling.preview(logs, order=profiling.PREVIEW_COLUMNS),
    }
    reports = run_concurrently(
        logs.sparkSession, *(partial(save_report, *item) for item in builders.items())
    )
    return {"cost_by_user": cost_by_user, **dict(zip(builders, reports, strict=True))}


def _build_summary(reports: dict[str, DataFrame]) -> DataFrame:
    metrics = [
        reports[report].select(column).scalar().alias(name)
        for name, (report, column) in SUMMARY_METRICS.items()
    ]
    return reports["saved_table"].select(*metrics)
