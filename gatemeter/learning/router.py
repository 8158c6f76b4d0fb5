"""Route each prompt to the cheapest model that is predicted to meet a quality threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
)

from gatemeter.functions.measures import (
    failed,
    is_finite,
    nan_to_null,
    is_success,
    token_total,
)
from gatemeter.functions.prompts import CATEGORIES, has_code_block, classify_by_keywords
from gatemeter.functions.times import DAY
from gatemeter.learning.features import categorical_terms, tokenise_words
from gatemeter.learning.linear import TermModel, sigmoid, fit_logistic_regression
from gatemeter.operators.efficiency import filter_scored_successes
from gatemeter.operators.ranking import get_latest_records
from gatemeter.scaling.joins import join_lookup
from gatemeter.scaling.reuse import with_pushdown_barrier, materialize

GOOD_RATING_THRESHOLD = 3.5

# Half-lives for recency weighting. Prices change abruptly, while quality drifts slowly.
PRICE_HALF_LIFE_DAYS = 7
QUALITY_HALF_LIFE_DAYS = 90

# A model is retired once its idle time exceeds both limits: in days and in mean request intervals.
RETIRED_AFTER_DAYS = 3
RETIRED_AFTER_GAPS = 10

# Uncertainty penalty: the log odds of a model with n ratings are reduced by this value / sqrt(n).
UNCERTAINTY_MULTIPLIER = 2.0


def route_requests(
    training: DataFrame,
    requests: DataFrame,
    rating_threshold: float = GOOD_RATING_THRESHOLD,
    min_probability: float = 0.9,
) -> DataFrame:
    """Select a model for each request and estimate the resulting savings.

    A logistic regression on prompt words, size and category gives each model's probability of
    scoring at least ``rating_threshold``. The request is routed to the cheapest active model that
    reaches ``min_probability``, or else to the one with the highest probability. That model may
    cost more, giving negative savings. If no model has enough history to be priced, requests keep
    their current model.
    """
    latest_micros = training.agg(unix_micros(F.max("timestamp"))).first()[0] or 0
    history = _with_category(training).withColumn(
        "age", (latest_micros - unix_micros("timestamp")) / DAY
    )
    text = coalesce("query_text", lit(""))
    category_terms = categorical_terms(category="category", code=has_code_block(text))
    prompt_terms = array_union(category_terms, tokenise_words(text))
    quality_model = fit_logistic_regression(
        filter_scored_successes(history),
        concat(_model_terms(), prompt_terms),
        col("quality_score") >= rating_threshold,
        _recency_weight(QUALITY_HALF_LIFE_DAYS),
    )

    # Log odds are additive, so each prompt is scored once rather than once per model.
    prompts = quality_model.score(
        _with_category(requests), "ease", prompt_terms
    ).select(
        "request_id",
        "category",
        "model",
        "input_tokens",
        "ease",
        nan_to_null("cost").alias("cost"),
    )

    def score_candidate(candidate: Column) -> Column:
        probability = sigmoid(col("ease") + candidate.skill)
        price = candidate.token_price * (
            greatest("input_tokens", lit(0)) + candidate.reply_tokens
        )
        return struct(
            candidate.retired.alias("retired"),
            greatest(min_probability - probability, lit(0.0)).alias("shortfall"),
            price.alias("price"),
            candidate.model.alias("model"),
            probability.alias("chance"),
        )

    candidates_df = join_lookup(
        prompts, _build_candidate_models(history, quality_model), ["category"], "left"
    )
    best_option = array_min("options")
    routed_df = with_pushdown_barrier(
        with_pushdown_barrier(
            candidates_df, options=transform("offers", score_candidate)
        ),
        route=when(~best_option.retired, best_option),
        own=get(F.filter("options", lambda option: option.model == col("model")), 0),
    )
    scaled_cost = col("cost") * try_divide("route.price", "own.price")
    return routed_df.select(
        "request_id",
        "category",
        col("model").alias("current_model"),
        coalesce("route.model", "model").alias("routed_model"),
        col("own.chance").alias("current_chance"),
        col("route.chance").alias("routed_chance"),
        "cost",
        (col("cost") - coalesce(scaled_cost, "route.price", "cost")).alias(
            "estimated_savings"
        ),
    )


def evaluate_routes(
    routes: DataFrame,
    trials: DataFrame,
    rating_threshold: float = GOOD_RATING_THRESHOLD,
) -> DataFrame:
    """Compare actual quality and cost of the routed and current models, per category.

    Only requests with an evaluated trial for both models are included. A failed trial counts as
    not meeting the rating threshold.
    """
    is_evaluated = failed() | (is_success() & nan_to_null("quality_score").isNotNull())
    is_good = is_success() & (col("quality_score") >= rating_threshold)
    outcomes = trials.filter(is_finite("cost") & is_evaluated).select(
        "request_id", "model", "trial_id", "cost", is_good.cast("int").alias("good")
    )
    outcomes = get_latest_records(outcomes, ["request_id", "model"], ["trial_id"]).drop(
        "trial_id"
    )
    paired_df = routes.select("request_id", "category", "current_model", "routed_model")
    metrics = []
    for side in ("current", "routed"):
        side_outcomes = outcomes.toDF(
            "request_id", f"{side}_model", f"{side}_cost", f"{side}_good"
        )
        paired_df = paired_df.join(side_outcomes, ["request_id", f"{side}_model"])
        metrics += [
            avg(f"{side}_good").alias(f"{side}_good_share"),
            F.sum(f"{side}_cost").alias(f"{side}_cost"),
        ]
    totals = paired_df.groupBy("category").agg(
        count("*").alias("request_count"), *metrics
    )
    return totals.withColumn("savings", col("current_cost") - col("routed_cost"))


def _with_category(requests: DataFrame) -> DataFrame:
    """Add ``category``, falling back to keyword rules if ``query_category`` is null or unknown."""
    query_category = col("query_category")
    text = coalesce("query_text", lit(""))
    category = when(query_category.isin(*CATEGORIES), query_category).otherwise(
        classify_by_keywords(text)
    )
    return requests.withColumn("category", category)


def _model_terms() -> Column:
    return categorical_terms(model="model", skill=array("model", "category"))


def _recency_weight(half_life_days: float) -> Column:
    """Return an exponential decay weight, with the exponent capped to avoid underflow to 0."""
    return F.pow(0.5, least(col("age") / half_life_days, lit(100.0)))


def _build_candidate_models(history: DataFrame, quality_model: TermModel) -> DataFrame:
    """Collect each rated model's price, output length and ``skill`` (in log odds) per category."""
    is_billed = (
        is_success() & is_finite("cost") & (col("cost") >= 0) & (token_total() > 0)
    )
    weight = when(is_billed, _recency_weight(PRICE_HALF_LIFE_DAYS))
    category_model_stats = materialize(
        history.groupBy("category", "model").agg(
            count("*").alias("uses"),
            count(when(is_success(), nan_to_null("quality_score"))).alias("ratings"),
            F.min("age").alias("silence"),
            F.max("age").alias("age"),
            F.sum(weight).alias("bills"),
            F.sum(weight * col("cost")).alias("cost"),
            F.sum(weight * token_total()).alias("tokens"),
            F.sum(weight * greatest("output_tokens", lit(0))).alias("replies"),
        )
    )
    mean_interval_days = (F.max("age") - F.min("silence")) / F.sum("uses")
    max_idle_days = greatest(
        lit(RETIRED_AFTER_DAYS), RETIRED_AFTER_GAPS * mean_interval_days
    )
    reply_lengths = category_model_stats.select(
        "category", "model", expr("replies / bills AS own_reply_tokens")
    )
    models = (
        category_model_stats.groupBy("model")
        .agg(
            (F.min("silence") > max_idle_days).alias("retired"),
            F.sum("ratings").alias("ratings"),
            (F.sum("cost") / F.sum("tokens")).alias("token_price"),
            (F.sum("replies") / F.sum("bills")).alias("reply_tokens"),
        )
        .filter((col("ratings") > 0) & is_finite("token_price"))
        .withColumn("category", explode(lit(list(CATEGORIES))))
        .join(reply_lengths, ["category", "model"], "left")
        .withColumn("input_tokens", lit(1))
    )
    model_effect = (
        col("odds")
        - lit(quality_model.intercept)
        - UNCERTAINTY_MULTIPLIER / sqrt("ratings")
    )
    reply_tokens = coalesce("own_reply_tokens", "reply_tokens").alias("reply_tokens")
    candidate = struct(
        "model", "retired", "token_price", reply_tokens, model_effect.alias("skill")
    )
    scored_df = quality_model.score(models, "odds", _model_terms())
    return scored_df.groupBy("category").agg(collect_list(candidate).alias("offers"))
