"""Find the lowest-cost allocation of traffic across models that maintains overall quality."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from gatemeter.functions.measures import total
from gatemeter.operators.efficiency import model_stats
from gatemeter.scaling.reuse import materialize

RELATIVE_TOLERANCE = 1e-9


class _RoutingPlan(NamedTuple):
    """Assignment of one model per category: a 0/1 indicator column, total cost and quality."""

    chosen: Column
    cost: float
    quality: float


def optimise_routing_mix(logs: DataFrame, min_requests: int = 10) -> DataFrame:
    """Return the optimal traffic share per category for each model with at least ``min_requests``.

    This is a linear programme in which only the quality floor couples the categories. Given a
    Lagrange multiplier that trades quality against cost, each category is solved independently.
    The optimum is a convex combination of two such plans, one on each side of the floor.
    """
    stats_df = materialize(
        model_stats(logs.dropna(subset="cost"), ["query_category"])
        .withColumnRenamed("cost_count", "row_count")
        .filter(col("row_count") >= min_requests)
        .withColumn(
            "traffic", F.sum("row_count").over(Window.partitionBy("query_category"))
        )
    )
    quality_floor = stats_df.agg(
        total(col("row_count") * col("quality_score_mean"))
    ).first()[0]
    lower, upper = _find_bracketing_plans(stats_df, quality_floor)
    quality_gain = upper.quality - lower.quality
    upper_share = (
        min(1.0, (quality_floor - lower.quality) / quality_gain)
        if quality_gain > 0
        else 0.0
    )
    return stats_df.select(
        "query_category",
        "model",
        "row_count",
        "cost_mean",
        "quality_score_mean",
        ((1 - upper_share) * lower.chosen + upper_share * upper.chosen).alias("share"),
        lit((1 - upper_share) * lower.cost + upper_share * upper.cost).alias(
            "plan_cost"
        ),
    )


def _find_bracketing_plans(
    stats_df: DataFrame, quality_floor: float
) -> tuple[_RoutingPlan, _RoutingPlan]:
    """Return the adjacent plans on the efficient frontier that bracket the quality floor.

    If the cheapest plan already meets the floor, it is returned as both bounds. Otherwise each
    iteration computes the multiplier at which the two bounds tie. A plan that is better at that
    multiplier lies between them and replaces one. When there is none, the bounds are adjacent.
    """
    lower = _find_best_plan(stats_df, cost_weight=1.0, quality_weight=0.0)
    if lower.quality >= quality_floor:
        return lower, lower
    upper = _find_best_plan(stats_df, cost_weight=0.0, quality_weight=1.0)
    while upper.quality > lower.quality:
        multiplier = (upper.cost - lower.cost) / (upper.quality - lower.quality)
        candidate = _find_best_plan(
            stats_df, cost_weight=1.0, quality_weight=multiplier
        )
        improvement = multiplier * (candidate.quality - lower.quality) - (
            candidate.cost - lower.cost
        )
        if not improvement > RELATIVE_TOLERANCE * (abs(upper.cost) + abs(lower.cost)):
            break
        lower, upper = (
            (lower, candidate)
            if candidate.quality >= quality_floor
            else (candidate, upper)
        )
    return lower, upper


def _find_best_plan(
    stats_df: DataFrame, cost_weight: float, quality_weight: float
) -> _RoutingPlan:
    cost = col("cost_mean")
    quality = col("quality_score_mean")
    rank_window = Window.partitionBy("query_category").orderBy(
        cost_weight * cost - quality_weight * quality, cost, quality.desc(), "model"
    )
    chosen = (row_number().over(rank_window) == 1).cast("double")
    routed_df = stats_df.withColumn("routed", chosen * col("traffic"))
    totals = routed_df.agg(
        total(col("routed") * cost), total(col("routed") * quality)
    ).first()
    return _RoutingPlan(chosen, *totals)
