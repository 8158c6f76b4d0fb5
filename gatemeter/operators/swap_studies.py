"""Additional model swap analyses: finer groupings, per-user savings and reliability checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    lead,
    lit,
    sqrt,
    struct,
    var_samp,
    when,
    zeroifnull,
)

from gatemeter.functions.measures import (
    cost_per_1k,
    nan_to_null,
    token_level,
    token_total,
)
from gatemeter.functions.times import utc_month
from gatemeter.operators.efficiency import filter_scored_successes
from gatemeter.operators.prompts import with_category
from gatemeter.operators.swaps import (
    DEFAULT_SWAP_CRITERIA,
    SWAP_EFFECTS,
    SWAP_KEY,
    SwapCriteria,
    select_best_swaps,
    category_stats,
    category_swaps,
    find_swaps,
)
from gatemeter.scaling.joins import join_lookup
from gatemeter.scaling.reuse import materialize

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def routing_table(
    logs: DataFrame, criteria: SwapCriteria = DEFAULT_SWAP_CRITERIA
) -> DataFrame:
    """Return the best replacement for each model in each category."""
    return select_best_swaps(category_swaps(logs, criteria)).select(
        *SWAP_KEY, *SWAP_EFFECTS
    )


def classified_swaps(
    logs: DataFrame, criteria: SwapCriteria = DEFAULT_SWAP_CRITERIA
) -> DataFrame:
    """Find swaps within keyword-derived categories, ignoring caller-supplied tags."""
    reclassified = with_category(logs).withColumn("query_category", col("category"))
    return category_swaps(reclassified, criteria).select(*SWAP_KEY, *SWAP_EFFECTS)


def complexity_swaps(
    logs: DataFrame, criteria: SwapCriteria = DEFAULT_SWAP_CRITERIA
) -> DataFrame:
    """Find swaps separately for the small, medium and large requests in each category."""
    stats = category_stats(
        logs.withColumn("complexity", token_level(token_total())), "complexity"
    )
    return find_swaps(stats, criteria, ["category", "complexity"]).select(
        "category", "complexity", "current_model", "recommended_model", *SWAP_EFFECTS
    )


def user_savings(
    logs: DataFrame, criteria: SwapCriteria = DEFAULT_SWAP_CRITERIA
) -> DataFrame:
    """Estimate per-user savings by repricing requests at the best replacement's mean cost."""
    replacement_costs = (
        category_swaps(logs, criteria)
        .groupBy(
            col("category").alias("query_category"), col("current_model").alias("model")
        )
        .agg(F.min("recommended_cost").alias("new_cost"))
    )
    billed = (
        filter_scored_successes(logs)
        .select("user_id", "query_category", "model", "cost")
        .dropna()
    )
    return (
        join_lookup(billed, replacement_costs, ["query_category", "model"])
        .groupBy("user_id")
        .agg(
            count("*").alias("affected_requests"),
            F.sum("cost").alias("current_cost"),
            F.sum("new_cost").alias("projected_cost"),
        )
        .withColumn("savings", col("current_cost") - col("projected_cost"))
    )


def token_adjusted_savings(
    logs: DataFrame, criteria: SwapCriteria = DEFAULT_SWAP_CRITERIA
) -> DataFrame:
    """Estimate each swap's savings by repricing the same tokens at the replacement's rate."""
    billed_tokens = F.sum(when(col("cost").isNotNull(), token_total()))
    current = col("current")
    recommended = col("recommended")
    rate_per_1k = cost_per_1k(recommended.cost_sum, recommended.tokens)
    return find_swaps(category_stats(logs, tokens=billed_tokens), criteria).select(
        *SWAP_KEY,
        "potential_savings",
        current.tokens.alias("current_tokens"),
        rate_per_1k.alias("recommended_cost_per_1k"),
        (current.cost_sum - current.tokens * rate_per_1k / 1000).alias(
            "adjusted_savings"
        ),
    )


def swap_confidence(
    logs: DataFrame, criteria: SwapCriteria = DEFAULT_SWAP_CRITERIA
) -> DataFrame:
    """Return each swap's quality impact with a 95% margin of error.

    A swap is flagged as safe if the lower confidence bound is above ``-quality_gap``.
    """
    stats = category_stats(logs, ratings=count("*"), variance=var_samp("quality_score"))
    current = col("current")
    recommended = col("recommended")
    variance = (
        current.variance / current.ratings + recommended.variance / recommended.ratings
    )
    lower_bound = col("quality_impact") - col("margin")
    return (
        find_swaps(stats, criteria)
        .select(
            *SWAP_KEY,
            current.ratings.alias("current_ratings"),
            recommended.ratings.alias("recommended_ratings"),
            "quality_impact",
            (Z_95 * sqrt(variance)).alias("margin"),
        )
        .withColumn(
            "is_safe", coalesce(lower_bound > -criteria.quality_gap, lit(False))
        )
    )


def swap_backtest(
    logs: DataFrame, criteria: SwapCriteria = DEFAULT_SWAP_CRITERIA
) -> DataFrame:
    """Find each month's swaps and check whether they still qualify in the following month."""
    model_window = Window.partitionBy("category", "model").orderBy("month_start")
    next_stats = lead(struct("month_start", "cost_mean", "quality_score_mean")).over(
        model_window
    )
    stats = (
        category_stats(
            logs.withColumn("month_start", utc_month("timestamp")), "month_start"
        )
        .filter(nan_to_null("cost_mean").isNotNull())
        .withColumn(
            "next",
            when(next_stats.month_start == add_months("month_start", 1), next_stats),
        )
    )
    current = col("current.next")
    recommended = col("recommended.next")
    savings = current.cost_mean - recommended.cost_mean
    quality_change = recommended.quality_score_mean - current.quality_score_mean
    outcome = (
        when(savings.isNull(), "no_data")
        .when(criteria.allows(savings, quality_change), "held")
        .otherwise("failed")
    )
    return find_swaps(stats, criteria, ["month_start", "category"]).select(
        "month_start",
        *SWAP_KEY,
        "cost_gap",
        savings.alias("next_cost_gap"),
        quality_change.alias("next_quality_impact"),
        outcome.alias("outcome"),
    )


def swap_chains(
    logs: DataFrame, criteria: SwapCriteria = DEFAULT_SWAP_CRITERIA
) -> DataFrame:
    """Resolve each model to its final replacement by following best swaps transitively.

    Uses pointer jumping: each iteration self-joins the chains, doubling the hops covered. Every
    swap lowers the cost, so there are no cycles and a chain of n swaps takes log n iterations.
    """
    chains = materialize(
        select_best_swaps(category_swaps(logs, criteria)).select(
            "category", "current", "recommended", lit(1).alias("hops")
        )
    )
    while True:
        next_hops = chains.select(
            "category",
            col("current.model").alias("via"),
            struct("recommended", "hops").alias("onward"),
        )
        joined = chains.withColumn("via", col("recommended.model")).join(
            next_hops, ["category", "via"], "left"
        )
        if joined.filter(col("onward").isNotNull()).isEmpty():
            break
        chains = materialize(
            joined.select(
                "category",
                "current",
                coalesce("onward.recommended", "recommended").alias("recommended"),
                (col("hops") + zeroifnull("onward.hops")).alias("hops"),
            )
        )

    start = col("current")
    final = col("recommended")
    return chains.select(
        "category",
        start.model.alias("start_model"),
        final.model.alias("final_model"),
        "hops",
        (final.quality_score_mean - start.quality_score_mean).alias("quality_impact"),
        ((start.cost_mean - final.cost_mean) * start.cost_count).alias(
            "potential_savings"
        ),
    )
