"""Intermediate tables, joins and running totals shared by the corpus operators."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from gatemeter.functions.measures import total
from gatemeter.scaling.joins import Lookup, join_salted, estimate_row_bytes
from gatemeter.scaling.reuse import new_work_dir
from gatemeter.session import changed_settings

BROADCAST_LIMIT_BYTES = 16 * 2**20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def save(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet on shared storage, which survives executor loss, and read them back.

    Upstream shuffle files are no longer needed, so they are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "corpus")
    with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def save_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Save the rows and collect small aggregates as observed metrics in the same pass."""
    observation = Observation()
    metric_cols = [aggregate.alias(f"_{i}") for i, aggregate in enumerate(aggregates)]
    saved_df = save(rows.observe(observation, *metric_cols))
    metrics = observation.get
    return saved_df, [metrics[f"_{i}"] for i in range(len(aggregates))]


def estimate_table_bytes() -> Column:
    """Return an aggregate that conservatively estimates a table's broadcast size in memory."""
    return total(estimate_row_bytes())


def look_up(
    rows: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key: broadcast if it is small, otherwise salted."""
    lookup_df, (size,) = save_with_metrics(lookup_df, estimate_table_bytes())
    return join_saved_lookup(rows, lookup_df, size, *keys, how=how)


def join_saved_lookup(
    rows: DataFrame, lookup_df: DataFrame, size: int, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join like ``look_up`` to an already saved table, with ``size`` from ``estimate_table_bytes``."""
    if size <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup_df), list(keys), how)
    return join_salted(rows, lookup_df, keys, how)


def checkpoint_lookup(lookup_df: DataFrame) -> Lookup:
    """Checkpoint a narrow numeric lookup table and estimate its size, for reuse across joins.

    Such a table gains little from Parquet, as the writer's per-task overhead exceeds the cost of
    writing the rows.
    """
    with changed_settings(lookup_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return Lookup.of(lookup_df, BROADCAST_LIMIT_BYTES)


def filter_by_doc_ids(docs: DataFrame, ids_df: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop the rows whose ``doc_id`` is in ``ids_df``, using a null-safe join."""
    ids, (size,) = save_with_metrics(
        ids_df.select("doc_id").distinct(), estimate_table_bytes()
    )
    if size <= BROADCAST_LIMIT_BYTES:
        ids = broadcast(ids)
    return docs.join(
        ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "semi" if keep else "anti"
    )


def with_offsets(
    rows: DataFrame,
    name: str,
    amount: Column,
    group_col: str,
    bucket_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` per group, ordered by ``bucket_col`` and ``order``.

    Rows are summed within each bucket, and only the bucket totals are combined in a single task, so
    a group may be of any size. Neither ``group_col`` nor ``bucket_col`` may contain nulls.
    """

    def exclusive_sum(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    bucket_totals = rows.groupBy(group_col, bucket_col).agg(
        F.sum(amount).alias("_amount")
    )
    bucket_offsets = bucket_totals.select(
        group_col,
        bucket_col,
        exclusive_sum(
            col("_amount"), Window.partitionBy(group_col).orderBy(bucket_col)
        ).alias("_start"),
    )
    local_offset = exclusive_sum(
        amount, Window.partitionBy(group_col, bucket_col).orderBy(*order)
    )
    joined_df = rows.join(bucket_offsets.hint("merge"), [group_col, bucket_col])
    return joined_df.withColumn(name, col("_start") + local_offset).drop("_start")
