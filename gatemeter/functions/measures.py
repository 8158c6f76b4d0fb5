"""Cost, token and outcome expressions over request log columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, try_divide, when

# Minimum total token counts for medium- and high-complexity requests.
MEDIUM_TOKEN_THRESHOLD = 200
HIGH_TOKEN_THRESHOLD = 800

# Valid range for quality scores.
MIN_RATING = 1.0
MAX_RATING = 5.0

MONEY_DECIMALS = 8


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Check that a double is finite. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range, preserving nulls (which ``least`` would skip)."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_cost() -> Column:
    """Sum the billed cost in dollars, ignoring null and NaN values."""
    return total(nan_to_null("cost"))


def round_money(amount: Column | str) -> Column:
    """Round an amount to remove floating-point noise that depends on summation order."""
    return F.round(amount, MONEY_DECIMALS)


def token_total() -> Column:
    """Add input and output tokens as a bigint to avoid overflow."""
    return col("input_tokens").cast("bigint") + col("output_tokens")


def cost_per_1k(cost: Column | str, tokens: Column | str) -> Column:
    """Return dollars per 1,000 tokens, or null if cost is missing or tokens is null or zero."""
    return try_divide(nan_to_null(cost), tokens) * 1000


def token_level(tokens: Column) -> Column:
    """Bucket a token count as ``low``, ``medium`` or ``high``, preserving nulls."""
    return (
        when(tokens < MEDIUM_TOKEN_THRESHOLD, "low")
        .when(tokens < HIGH_TOKEN_THRESHOLD, "medium")
        .when(tokens.isNotNull(), "high")
    )


def is_success() -> Column:
    """Check whether the status is exactly ``success``."""
    return col("status") == "success"


def failed() -> Column:
    """Check whether the status is exactly ``error``."""
    return col("status") == "error"


def clean_quality_score() -> Column:
    """Clamp the quality score to the valid range. Return null for NaN or unsuccessful requests."""
    return when(
        is_success(), clamp(nan_to_null("quality_score"), MIN_RATING, MAX_RATING)
    )
