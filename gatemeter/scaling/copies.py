"""Numbering of duplicate rows without shuffling them all to one task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, first, least, lit, sequence

from gatemeter.scaling.sizing import get_shuffle_partitions

DUPLICATES_PER_CHUNK = 10_000


def with_duplicate_index(
    df: DataFrame,
    output_col: str,
    chunk_size: int = DUPLICATES_PER_CHUNK,
    digest: Column | None = None,
) -> DataFrame:
    """Add ``output_col`` with a zero-based index within each group of duplicate rows.

    Duplicates are counted before the shuffle and exploded again after it. Groups larger than
    ``chunk_size`` are first split into chunks and repartitioned across all tasks. The small and
    large branches reuse the same shuffle. Rows are compared on all columns, or on ``digest`` if
    it is given.
    """
    duplicate_count = col("_copies")
    chunk_start = col("_first")
    keys, value_cols = (df.columns, []) if digest is None else ([digest], df.columns)
    counts_df = df.groupBy(*keys).agg(
        count("*").alias("_copies"),
        *(first(column).alias(column) for column in value_cols),
    )
    small_groups_df = counts_df.filter(duplicate_count <= chunk_size).withColumn(
        "_first", lit(0)
    )
    large_groups_df = (
        counts_df.filter(duplicate_count > chunk_size)
        .withColumn(
            "_first", explode(sequence(lit(0), duplicate_count - 1, lit(chunk_size)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "_first", *df.columns)
    )
    indices = sequence(
        chunk_start, least(chunk_start + chunk_size, duplicate_count) - 1
    )
    return small_groups_df.unionByName(large_groups_df).select(
        *df.columns, explode(indices).alias(output_col)
    )
