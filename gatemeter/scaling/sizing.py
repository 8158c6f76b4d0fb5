"""Partition sizing settings and the sampling used to plan splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gatemeter.scaling.reuse import materialize_with_metrics

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SINGLE_TASK_SETTING = "spark.gatemeter.singleTaskRows"
DEFAULT_SINGLE_TASK_ROWS = 200_000

_SAMPLE_SIZE_AT_THRESHOLD = 400


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_single_task_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a single task is cheaper than planning a split."""
    return int(spark.conf.get(SINGLE_TASK_SETTING, str(DEFAULT_SINGLE_TASK_ROWS)))


def sample_for_planning(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Sample up to ``max_rows`` random rows, or return None if ``df`` is too small to split.

    The sample only affects how work is partitioned, never the results. The input is scanned once:
    a fixed-rate sample estimates the row count and is then downsampled.
    """
    threshold = get_single_task_threshold(df.sparkSession)
    rate = min(1.0, _SAMPLE_SIZE_AT_THRESHOLD / max(threshold, 1))
    sample_df, (sample_count,) = materialize_with_metrics(
        df.sample(fraction=rate, seed=0), count("*")
    )
    if sample_count <= threshold * rate:
        return None
    # Target half of max_rows so that limit() does not bias the sample against the last partitions.
    return sample_df.sample(
        fraction=min(1.0, max_rows / 2 / sample_count), seed=2**32
    ).limit(max_rows)
