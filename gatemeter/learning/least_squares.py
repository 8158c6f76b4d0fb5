"""Per-group least-squares regressions, each solved in closed form from a single aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from gatemeter.functions.measures import is_finite, is_success, token_total
from gatemeter.functions.times import utc_month

TOKENS_PER_PRICE_UNIT = 1_000_000
PRICE_TOLERANCE = 1e-6


def fit_token_prices(logs: DataFrame) -> DataFrame:
    """Estimate prices per million input and output tokens for each model and month.

    Prices are null when every request has the same input-to-output token ratio. Token sums use
    exact decimals so that the determinant is exactly zero in this collinear case.
    """
    inputs = col("input_tokens").cast("bigint")
    outputs = col("output_tokens").cast("bigint")
    token_ratio = when(outputs != 0, inputs / outputs).when(inputs != 0, float("inf"))
    sums = (
        logs.filter(
            is_finite("cost") & (col("cost") > 0) & (inputs >= 0) & (outputs >= 0)
        )
        .groupBy("model", utc_month("timestamp").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            _exact_sum(inputs * inputs).alias("in_in"),
            _exact_sum(inputs * outputs).alias("in_out"),
            _exact_sum(outputs * outputs).alias("out_out"),
            F.sum(inputs * col("cost")).alias("in_cost"),
            F.sum(outputs * col("cost")).alias("out_cost"),
            (F.min(token_ratio) < F.max(token_ratio)).alias("mix_varies"),
        )
    )
    # If a product overflows 38 digits, fall back to doubles and check the token ratios directly.
    determinant = expr("""
        coalesce(
            double(try_multiply(in_in, out_out) - try_multiply(in_out, in_out)),
            if(mix_varies, double(in_in) * out_out - double(in_out) * in_out, 0))""")

    def solve_price(numerator: str) -> Column:
        price = try_divide(expr(numerator), determinant) * TOKENS_PER_PRICE_UNIT
        return when(F.abs(price) < PRICE_TOLERANCE, 0.0).otherwise(price)

    return sums.select(
        "model",
        "month_start",
        "row_count",
        solve_price("in_cost * out_out - out_cost * in_out").alias("input_price"),
        solve_price("out_cost * in_in - in_cost * in_out").alias("output_price"),
    )


def fit_latency(logs: DataFrame) -> DataFrame:
    """Fit each model's base and per-token latency by linear regression on successful requests."""
    latency = col("latency_ms")
    tokens = token_total()
    sizes_vary = F.min(tokens) < F.max(tokens)
    latencies_vary = F.min(latency) < F.max(latency)
    return (
        logs.filter(is_success() & (latency > 0))
        .groupBy("model")
        .agg(
            count("*").alias("row_count"),
            when(sizes_vary, regr_intercept(latency, tokens)).alias("base_ms"),
            when(sizes_vary, regr_slope(latency, tokens)).alias("ms_per_token"),
            when(sizes_vary & latencies_vary, regr_r2(latency, tokens)).alias(
                "r_squared"
            ),
        )
    )


def _exact_sum(product: Column) -> Column:
    return F.sum(product.cast("decimal(28, 0)"))
