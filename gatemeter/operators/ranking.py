"""Row numbering, top-N, deduplication and share-of-total helpers for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
)

from gatemeter.scaling.ordering import RangePartitionedGroups
from gatemeter.scaling.reuse import materialize_with_metrics
from gatemeter.scaling.sizing import get_single_task_threshold


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group as ``position``.

    Each group is sorted in a single task, so use this for small inputs, such as one row per model.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("position", row_number().over(window))


def with_distributed_row_number(
    df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`with_row_number`, but ascending only and safe for high-cardinality inputs."""
    sort_keys = {f"_order_{index}": value for index, value in enumerate(order_by)}
    keyed_df, (row_count,) = materialize_with_metrics(
        df.withColumns(sort_keys), count("*")
    )
    if row_count <= get_single_task_threshold(df.sparkSession):
        return with_row_number(keyed_df, list(sort_keys), partition_by).drop(*sort_keys)
    numbered = RangePartitionedGroups.of(
        keyed_df, partition_by, list(sort_keys)
    ).with_running_sums(position=lit(1))
    return numbered.rows.select(*df.columns, col("position").cast("int"))


def top_n_per_group(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``position``.

    Spark also applies the limit before the shuffle, so groups can be arbitrarily large.
    """
    return with_row_number(df, order_by, partition_by).filter(col("position") <= n)


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version_cols`` per key, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *version_cols)]
    latest = max_by(struct(*version_cols, *value_cols), struct(*version_cols)).alias(
        "_newest"
    )
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "_newest.*")


def share_of_total(value_col: str, *partition_by: str) -> Column:
    """Return ``value_col`` as a fraction of its group's total."""
    return try_divide(
        value_col, F.sum(value_col).over(Window.partitionBy(*partition_by))
    )
