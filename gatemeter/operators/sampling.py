"""Stratified sampling of unrated responses for manual rating."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit

from gatemeter.functions.draws import DEFAULT_SEED, random_bits
from gatemeter.functions.measures import nan_to_null, is_success
from gatemeter.operators.ranking import top_n_per_group


def sample_unrated(
    logs_df: DataFrame, sample_size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``sample_size`` unrated successful requests per model and category.

    ``weight`` is the number of eligible requests that each sampled request represents.
    """
    strata_cols = ["model", "query_category"]
    eligible_df = (
        logs_df.filter(is_success() & nan_to_null("quality_score").isNull())
        .filter(col("query_text").isNotNull() & col("query_category").isNotNull())
        .select("request_id", *strata_cols)
    )
    strata_counts_df = eligible_df.groupBy(*strata_cols).agg(
        count("*").alias("eligible_count")
    )
    random_order = [random_bits(seed, "unrated sample", "request_id"), "request_id"]
    weight = col("eligible_count") / least("eligible_count", lit(sample_size))
    return (
        top_n_per_group(eligible_df, sample_size, random_order, strata_cols)
        .join(strata_counts_df, strata_cols)
        .select(*eligible_df.columns, "eligible_count", weight.alias("weight"))
    )
