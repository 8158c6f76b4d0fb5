"""Pairwise model comparisons on identical prompts, to control for prompt difficulty."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from gatemeter.functions.text import text_digest
from gatemeter.operators.efficiency import filter_scored_successes

TIE_TOLERANCE = 1e-9


def same_prompt_comparison(logs_df: DataFrame) -> DataFrame:
    """Compute mean quality and cost per model pair, weighting each shared prompt equally."""
    billed_df = filter_scored_successes(logs_df).dropna(subset="cost")
    return (
        _pair_models_by_prompt(billed_df, ["quality_score", "cost"])
        .groupBy("model_a", "model_b")
        .agg(
            count("*").alias("shared_prompts"),
            avg("a.quality_score").alias("quality_a"),
            avg("b.quality_score").alias("quality_b"),
            avg("a.cost").alias("cost_a"),
            avg("b.cost").alias("cost_b"),
        )
    )


def pairwise_win_counts(logs_df: DataFrame) -> DataFrame:
    """Count ``games`` (shared prompts) and ``wins_a`` per model pair. A tie counts as half a win."""
    score_a = col("a.quality_score")
    score_b = col("b.quality_score")
    is_tie = (score_a == score_b) | (F.abs(score_a - score_b) <= TIE_TOLERANCE)
    points = when(is_tie, 0.5).when(score_a > score_b, 1.0).otherwise(0.0)
    return (
        _pair_models_by_prompt(filter_scored_successes(logs_df), ["quality_score"])
        .groupBy("model_a", "model_b")
        .agg(count("*").alias("games"), F.sum(points).alias("wins_a"))
    )


def _pair_models_by_prompt(
    requests_df: DataFrame, metric_cols: Sequence[str]
) -> DataFrame:
    """Return a row per shared prompt and model pair, with mean metrics in structs ``a`` and ``b``.

    Each pair is ordered by model name. Requests are first aggregated to one row per prompt and
    model, which avoids a request-level self-join on frequent prompts. The pairs can then be
    partially aggregated in the same task that explodes them.
    """
    prompt_models_df = (
        requests_df.filter(col("query_text").isNotNull())
        .groupBy(text_digest("query_text").alias("prompt"), "model")
        .agg(*(avg(name).alias(name) for name in metric_cols))
        .groupBy("prompt")
        .agg(sort_array(collect_list(struct("model", *metric_cols))).alias("models"))
        .filter(size("models") > 1)
    )
    remaining_models = F.slice("models", col("place") + 2, size("models"))
    return (
        prompt_models_df.select("models", posexplode("models").alias("place", "a"))
        .select("a", explode(remaining_models).alias("b"))
        .withColumns({"model_a": col("a.model"), "model_b": col("b.model")})
    )
