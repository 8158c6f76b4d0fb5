"""Idempotent ``foreachBatch`` sinks: monthly partition upsert and full snapshot overwrite."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from gatemeter.sources.dated_table import DatePartitionedTable, get_distinct_dates
from gatemeter.sources.files import path_exists
from gatemeter.streaming.job import StreamJob

# Enough for per-model or per-category aggregates, even at hourly granularity over many years.
DEFAULT_STATE_PARTITIONS = 4
STATE_PARTITIONS_SETTING = "spark.gatemeter.statePartitions"


def create_monthly_upsert_job(
    totals: DataFrame,
    folder: str,
    table_name: str,
    key: Sequence[str],
    keep_condition: Column | None = None,
) -> StreamJob:
    """Create a job that upserts running totals, rewriting only changed ``month_start`` partitions.

    An updated row that does not satisfy ``keep_condition`` is deleted from the table.
    """
    table = DatePartitionedTable(
        totals.sparkSession, f"{folder}/{table_name}", totals.schema, "month_start"
    )

    def write_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table.recover()
        months = get_distinct_dates(updates_df, "month_start")
        if months:
            unchanged_df = table.read(months).join(updates_df, list(key), "anti")
            upserts_df = updates_df.filter(
                lit(True) if keep_condition is None else keep_condition
            )
            table.rewrite(table.by_date(unchanged_df.unionByName(upserts_df)), months)

    def read() -> DataFrame:
        return table.read().select(*totals.columns)

    num_partitions = _get_state_partitions(totals.sparkSession)
    return StreamJob(
        totals, "update", folder, write_batch, read, state_partitions=num_partitions
    )


def create_snapshot_job(
    totals: DataFrame,
    folder: str,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Create a job that overwrites a table with ``transform(totals)`` each batch, for small aggregates."""
    spark = totals.sparkSession
    path = f"{folder}/{table_name}"

    def write_batch(all_totals: DataFrame, _batch_id: int) -> None:
        transform(all_totals).write.parquet(path, "overwrite")

    def read() -> DataFrame:
        if path_exists(spark, path):
            return spark.read.parquet(path)
        return transform(spark.createDataFrame([], totals.schema))

    num_partitions = _get_state_partitions(spark)
    return StreamJob(
        totals, "complete", folder, write_batch, read, state_partitions=num_partitions
    )


def _get_state_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(STATE_PARTITIONS_SETTING, str(DEFAULT_STATE_PARTITIONS)))
