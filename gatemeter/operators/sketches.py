"""Approximate reports from mergeable sketches, whose size does not grow with the log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from gatemeter.functions.times import utc_date

COST_QUANTILES = {"p50_cost": 0.5, "p90_cost": 0.9, "p99_cost": 0.99}
ACTIVE_USER_DAYS = (1, 7, 30)

# These sketch sizes keep rank error near 0.02% and distinct count error below 1%.
QUANTILE_SKETCH_SIZE = 16_384
DISTINCT_SKETCH_LG_K = 14

MERGE_SHARDS = 64


def cost_quantiles(logs_df: DataFrame) -> DataFrame:
    """Estimate median and tail cost per model, plus an overall row with a null ``model``."""
    per_shard_df = (
        logs_df.dropna(subset=["model", "cost"])
        .groupBy("model", _merge_shard_id())
        .agg(
            count("*").alias("costs"),
            kll_sketch_agg_double("cost", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_df = per_shard_df.rollup("model").agg(
        F.sum("costs").alias("cost_count"),
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = [
        kll_sketch_get_quantile_double("sketch", lit(quantile)).alias(name)
        for name, quantile in COST_QUANTILES.items()
    ]
    return merged_df.select("model", "cost_count", *estimates)


def active_users(logs_df: DataFrame) -> DataFrame:
    """Estimate distinct users per model and date over trailing 1-, 7- and 30-day windows."""
    # Hash user ids because the HLL sketch ignores empty strings.
    daily_df = logs_df.groupBy("model", utc_date("timestamp").alias("usage_date")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("user_id"), DISTINCT_SKETCH_LG_K).alias("sketch"),
    )
    date_window = Window.partitionBy("model").orderBy(unix_date("usage_date"))
    estimates = {
        f"users_{num_days}d": hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(1 - num_days, 0))
        )
        for num_days in ACTIVE_USER_DAYS
    }
    return daily_df.withColumns(estimates).drop("sketch")


def frequent_prompts(logs_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the prompts that make up more than ``min_share`` of all prompts, with their counts.

    Such a heavy hitter must exceed that share in at least one shard, and fewer than
    ``1 / min_share`` prompts per shard can. Per-shard top-k sketches therefore yield a bounded
    candidate set, and a second scan counts only those. The long tail is never shuffled.
    """
    k = round(2 / min_share)
    prompts_df = logs_df.filter(col("query_text").isNotNull()).select(
        "query_text", xxhash64("query_text").alias("item")
    )
    top_items = expr(f"approx_top_k(item, {k}, {10 * k})")
    candidates_df = (
        prompts_df.groupBy(_merge_shard_id())
        .agg(count("*").alias("prompts"), top_items.alias("leading"))
        .select("prompts", inline("leading"))
        .filter(col("count") > col("prompts") * min_share / 2)
        .select("item", lit(True).alias("is_candidate"))
        .distinct()
    )
    return (
        prompts_df.join(broadcast(candidates_df), "item", "left")
        .groupBy(when(col("is_candidate"), col("query_text")).alias("query_text"))
        .agg(count("*").alias("estimated_count"))
        .withColumn("prompts", F.sum("estimated_count").over(Window.partitionBy()))
        .filter(col("estimated_count") > col("prompts") * min_share)
        .dropna(subset="query_text")
        .drop("prompts")
    )


def _merge_shard_id() -> Column:
    """Assign each input partition to a shard, so that no single task merges all the sketches."""
    return pmod(spark_partition_id(), lit(MERGE_SHARDS)).alias("shard")
