"""Model swaps: moving a category's requests to a cheaper model of similar quality.

Logs are first aggregated to one row per category and model. All later steps operate on these
aggregates, whose row count does not grow with request volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    sequence,
    struct,
    try_divide,
)

from gatemeter.functions.measures import nan_to_null, sum_cost, total
from gatemeter.operators.efficiency import model_stats
from gatemeter.operators.ranking import top_n_per_group

SWAP_KEY = ("category", "current_model", "recommended_model")
SWAP_EFFECTS = ("quality_impact", "affected_requests", "potential_savings")
OPPORTUNITY_COLUMNS = (
    *SWAP_KEY,
    "current_cost",
    "recommended_cost",
    "cost_reduction_pct",
    "current_quality",
    "recommended_quality",
    *SWAP_EFFECTS,
)


@dataclass(frozen=True)
class SwapCriteria:
    """Thresholds for replacing one model with another. Both are exclusive.

    Mean quality must differ by less than ``quality_gap`` in either direction, and mean cost must
    fall by more than ``cost_gap`` dollars per request.
    """

    quality_gap: float = 0.3
    cost_gap: float = 0.005

    def __post_init__(self) -> None:
        if self.quality_gap <= 0 or self.cost_gap < 0:
            raise ValueError(
                "quality_gap must be positive and cost_gap must not be negative"
            )

    def allows(self, savings: Column, quality_change: Column) -> Column:
        """Return whether the per-request savings and quality change satisfy both thresholds."""
        return (nan_to_null(savings) > self.cost_gap) & (
            F.abs(quality_change) < self.quality_gap
        )


DEFAULT_SWAP_CRITERIA = SwapCriteria()


def category_stats(
    logs: DataFrame, *extra_group_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate cost and quality by model, caller-supplied ``category`` and any extra columns."""
    categorized = logs.withColumn("category", col("query_category"))
    return model_stats(categorized, ["category", *extra_group_cols], **extra_aggs).drop(
        "latency_ms_mean"
    )


def find_swaps(
    stats: DataFrame,
    criteria: SwapCriteria = DEFAULT_SWAP_CRITERIA,
    group_cols: Sequence[str] = ("category",),
) -> DataFrame:
    """Find all qualifying swaps between models in the same group, with their estimated savings.

    Each model's ``stats`` row is included as a struct, ``current`` or ``recommended``. Quality is
    bucketed into bands of width ``quality_gap`` and each model is joined only to the bands within
    that gap, so models of clearly different quality are never compared.
    """
    quality = col("quality_score_mean")

    def to_band(value: Column) -> Column:
        return floor(value / criteria.quality_gap)

    def build_join_side(struct_name: str, bands: Column) -> DataFrame:
        # Pack full rows so both join sides have the same upstream plan and share one log scan.
        packed = stats.select(
            *group_cols, struct("*").alias(struct_name), explode(bands).alias("band")
        )
        return packed.withColumn(struct_name, explode(array(struct_name)))

    candidate_bands = sequence(
        to_band(quality - criteria.quality_gap), to_band(quality + criteria.quality_gap)
    )
    pairs = build_join_side("current", candidate_bands).join(
        build_join_side("recommended", array(to_band(quality))), [*group_cols, "band"]
    )
    candidates = pairs.selectExpr(
        "*",
        "current.model AS current_model",
        "recommended.model AS recommended_model",
        "current.cost_mean AS current_cost",
        "recommended.cost_mean AS recommended_cost",
        "current_cost - recommended_cost AS cost_gap",
        "try_divide(cost_gap, current_cost) * 100 AS cost_reduction_pct",
        "current.quality_score_mean AS current_quality",
        "recommended.quality_score_mean AS recommended_quality",
        "recommended_quality - current_quality AS quality_impact",
        "current.cost_count AS affected_requests",
        "cost_gap * affected_requests AS potential_savings",
    )
    return candidates.filter(
        criteria.allows(col("cost_gap"), col("quality_impact"))
    ).drop("band")


def category_swaps(
    logs: DataFrame, criteria: SwapCriteria = DEFAULT_SWAP_CRITERIA
) -> DataFrame:
    """Find swaps within each caller-supplied category. The result is unordered."""
    return find_swaps(category_stats(logs), criteria)


def opportunities(
    logs: DataFrame, criteria: SwapCriteria = DEFAULT_SWAP_CRITERIA
) -> DataFrame:
    """Return swap recommendations in their published format."""
    return format_opportunities(category_swaps(logs, criteria))


def format_opportunities(swaps: DataFrame) -> DataFrame:
    """Select the published columns and sort by potential savings, descending."""
    return swaps.select(*OPPORTUNITY_COLUMNS).orderBy(
        desc("potential_savings"), *SWAP_KEY
    )


def top_opportunities(swaps: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` opportunities by potential savings, ranked from 1."""
    return top_n_per_group(swaps, n, [desc("potential_savings"), *SWAP_KEY]).select(
        "position", *SWAP_KEY, "cost_reduction_pct", *SWAP_EFFECTS
    )


def select_best_swaps(swaps: DataFrame) -> DataFrame:
    """Keep the cheapest replacement per category and current model, breaking ties by quality."""
    order_by = ["recommended_cost", desc("recommended_quality"), "recommended_model"]
    return top_n_per_group(swaps, 1, order_by, ["category", "current_model"]).drop(
        "position"
    )


def savings_summary(swaps: DataFrame, logs: DataFrame) -> DataFrame:
    """Summarise the savings of all opportunities and their share of total cost in a single row.

    ``total_savings`` counts a request once per cheaper model, so it can exceed the total cost.
    ``best_swap_savings`` counts each request once and is the achievable amount.
    """
    per_model = swaps.groupBy("category", "current_model").agg(
        count("*").alias("swaps"),
        F.sum("potential_savings").alias("all_savings"),
        F.max("potential_savings").alias("best_saving"),
    )
    return (
        per_model.agg(
            total("swaps").alias("opportunity_count"),
            total("all_savings").alias("total_savings"),
            total("best_saving").alias("best_swap_savings"),
        )
        .withColumn("total_cost", logs.agg(sum_cost()).scalar())
        .withColumn("savings_rate_pct", try_divide("total_savings", "total_cost") * 100)
    )
