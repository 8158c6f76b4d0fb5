"""Enrich the gateway's seven base fields to the full request log schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, substring

from gatemeter.functions.draws import DEFAULT_SEED, random_index
from gatemeter.functions.measures import clean_quality_score
from gatemeter.operators.prompt_pool import GeneratedPool
from gatemeter.operators.ranking import get_latest_records
from gatemeter.scaling.copies import with_duplicate_index
from gatemeter.scaling.joins import join_salted
from gatemeter.scaling.ordering import RangePartitionedGroups
from gatemeter.sources.request_log import conform_to_log_schema
from gatemeter.sources.schemas import OUTCOME_FIELDS

UNKNOWN_CATEGORY = "unknown"
REPORT_VERSION_COLUMNS = ("reported_at", "report_id")

# The response placeholder's prefix and suffix, and how many characters of the prompt it includes.
RESPONSE_OPENING = "[Response to: "
RESPONSE_CLOSING = "...]"
PROMPT_EXCERPT_LENGTH = 50


def enrich_logs(
    entries: DataFrame,
    pool: DataFrame | GeneratedPool,
    telemetry: DataFrame | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Enrich the entries to the 15-field log schema, with one output row per input row.

    Outcome fields are never synthesised: without ``telemetry``, existing values are preserved and
    missing ones are null.
    """
    # Index duplicates first, while the rows are narrow and come straight from the scan.
    indexed_df = _with_duplicate_index(entries)
    if telemetry is not None:
        indexed_df = attach_telemetry(indexed_df, telemetry, sampled=entries)
    enriched_df = _sample_prompts(indexed_df, pool, seed)
    return conform_to_log_schema(
        enriched_df.withColumn("response_text", response_placeholder("query_text"))
    )


def attach_prompts(
    entries: DataFrame, pool: DataFrame | GeneratedPool, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add to each entry the text and category of a pool row, sampled uniformly with replacement.

    Sampling is deterministic given the seed and the entry's values. Duplicate entries are sampled
    independently, which avoids join key skew, and the pool may be as large as the log. A generated
    pool needs no join. An empty pool raises ``ValueError``.
    """
    return _sample_prompts(_with_duplicate_index(entries), pool, seed)


def attach_telemetry(
    entries: DataFrame, telemetry: DataFrame, sampled: DataFrame | None = None
) -> DataFrame:
    """Left join each entry to the latency, status and quality score of its request's latest report.

    Hot keys are detected in ``sampled`` if given; it should have the same request IDs as
    ``entries`` and be cheaper to scan.
    """
    outcomes = get_latest_outcomes(telemetry).drop(*REPORT_VERSION_COLUMNS)
    return join_salted(
        entries.drop(*OUTCOME_FIELDS), outcomes, ["request_id"], "left", sampled
    )


def get_latest_outcomes(telemetry: DataFrame) -> DataFrame:
    """Return each request's latest report, preserving its nulls and validating its quality score."""
    reports = telemetry.select("request_id", *REPORT_VERSION_COLUMNS, *OUTCOME_FIELDS)
    latest_df = get_latest_records(reports, ["request_id"], REPORT_VERSION_COLUMNS)
    return latest_df.withColumn("quality_score", clean_quality_score())


def response_placeholder(prompt: Column | str) -> Column:
    """Return the placeholder response text for a prompt, or null if the prompt is null."""
    excerpt = substring(prompt, 1, PROMPT_EXCERPT_LENGTH)
    return concat(lit(RESPONSE_OPENING), excerpt, lit(RESPONSE_CLOSING))


def _with_duplicate_index(entries: DataFrame) -> DataFrame:
    return with_duplicate_index(entries.drop("query_text", "query_category"), "_copy")


def _sample_prompts(
    indexed_df: DataFrame, pool: DataFrame | GeneratedPool, seed: int
) -> DataFrame:
    is_generated = isinstance(pool, GeneratedPool)
    prompts, pool_size = (None, pool.size) if is_generated else _index_pool(pool)
    if pool_size == 0:
        raise ValueError("the prompt pool is empty, so there is nothing to draw from")
    keyed_df = indexed_df.withColumn(
        "_prompt", random_index(pool_size, seed, "prompt", *indexed_df.columns)
    )
    enriched_df = (
        pool.with_prompts(keyed_df, "_prompt")
        if is_generated
        else keyed_df.join(prompts, "_prompt")
    )
    return enriched_df.drop("_prompt", "_copy")


def _index_pool(pool: DataFrame) -> tuple[DataFrame, int]:
    """Return the pool's texts and categories with a dense 0-based ``_prompt`` index, and its size."""
    content_cols = ["query_text", "query_category"]
    category = col("query_category") if "query_category" in pool.columns else lit(None)
    pool = pool.withColumn("query_category", coalesce(category, lit(UNKNOWN_CATEGORY)))
    if "query_id" in pool.columns:
        pool_size, *id_range = pool.agg(
            count("*"), F.min("query_id"), F.max("query_id")
        ).first()
        prompts = pool.select("query_id", *content_cols)
        order_cols = ["query_id"]
        if id_range == [0, pool_size - 1]:
            return prompts.withColumnRenamed("query_id", "_prompt"), pool_size
    else:
        pool_size = pool.count()
        prompts = with_duplicate_index(pool.select(*content_cols), "_copy")
        order_cols = [*content_cols, "_copy"]
    numbered = RangePartitionedGroups.of(prompts, [], order_cols).with_running_sums(
        _seen=lit(1)
    )
    return (
        numbered.rows.select((col("_seen") - 1).alias("_prompt"), *content_cols),
        pool_size,
    )
