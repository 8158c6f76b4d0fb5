"""Predict a request's output tokens, quality score and failure risk from historical requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    expm1,
    log1p,
    zeroifnull,
)

from gatemeter.functions.measures import (
    MAX_RATING,
    MIN_RATING,
    clean_quality_score,
    clamp,
    failed,
    nan_to_null,
    is_success,
)
from gatemeter.functions.prompts import has_code_block
from gatemeter.learning.features import categorical_terms, tokenise_words
from gatemeter.learning.linear import (
    sigmoid,
    fit_logistic_regression,
    fit_linear_regression,
)
from gatemeter.learning.raters import SHRINKAGE
from gatemeter.operators.efficiency import filter_scored_successes
from gatemeter.scaling.joins import join_lookup

MAX_TOKENS = float(2**31 - 1)


def predict_output_tokens(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Predict output tokens for successful requests from model, category, prompt size and text.

    The target is log-transformed. This makes effects multiplicative, which suits instructions like
    "be brief", and puts predictions near the median, which keeps the absolute error low.
    """
    is_valid = is_success() & (col("output_tokens") >= 0)
    terms = array_union(
        categorical_terms(model="model", tag="query_category"),
        tokenise_words("query_text"),
    )
    model = fit_linear_regression(
        training.filter(is_valid), terms, log1p("output_tokens")
    )
    prediction = clamp(expm1("log_tokens"), 0.0, MAX_TOKENS)
    return model.score(requests.filter(is_valid), "log_tokens").select(
        "request_id", "output_tokens", prediction.alias("predicted_tokens")
    )


def predict_quality(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Predict each successful request's rating from its model and prompt type, plus user bias."""
    terms = categorical_terms(
        model="model",
        tag="query_category",
        skill=array("model", "query_category"),
        code=has_code_block(col("query_text")),
    )
    rated_df = filter_scored_successes(training)
    model = fit_linear_regression(rated_df, terms, clean_quality_score())
    bias = F.sum(clean_quality_score() - col("expected")) / (count("*") + SHRINKAGE)
    user_biases = (
        model.score(rated_df, "expected").groupBy("user_id").agg(bias.alias("bias"))
    )

    baseline_df = model.score(requests.filter(is_success()), "expected").select(
        "request_id", "user_id", "quality_score", "expected"
    )
    prediction = clamp(col("expected") + zeroifnull("bias"), MIN_RATING, MAX_RATING)
    return join_lookup(baseline_df, user_biases, ["user_id"], "left").select(
        "request_id",
        nan_to_null("quality_score").alias("quality_score"),
        prediction.alias("predicted_quality"),
    )


def predict_failures(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Predict each request's failure probability from its model, user agent, category and size."""
    is_valid = (col("input_tokens") > 0) & (is_success() | failed())
    terms = categorical_terms(model="model", agent="user_agent", tag="query_category")
    model = fit_logistic_regression(training.filter(is_valid), terms, failed())
    return model.score(requests.filter(is_valid), "odds").select(
        "request_id",
        failed().alias("failed"),
        sigmoid(col("odds")).alias("failure_risk"),
    )
