"""Pareto dominance counting in three dimensions without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, length, lit, rank


def with_dominator_count(
    df: DataFrame, group_cols: Sequence[str], losses: Sequence[Column], output_col: str
) -> DataFrame:
    """Add the number of rows in the same group that Pareto-dominate each row.

    A row dominates another if it is no higher in any of the three losses and lower in at least one.

    This uses Fenwick tree range counting. The ranks 1 to r of a loss decompose into aligned blocks,
    one per set bit of r. Each row is inserted into the blocks that contain its first two ranks, and
    queries the blocks that cover all ranks up to its own. A running count within each block handles
    the third loss. The complexity is O(n log^2 n) for n rows.

    Rows must be distinct and losses must be non-null.
    """
    first_loss, second_loss, third_loss = losses
    group_window = Window.partitionBy(*group_cols)
    ranked_df = df.withColumns(
        {
            "_first": rank().over(group_window.orderBy(first_loss)),
            "_second": rank().over(group_window.orderBy(second_loss)),
            "_bits": length(F.bin(count("*").over(group_window))),
            "_equals": count("*").over(Window.partitionBy(*group_cols, *losses)),
        }
    )
    blocks_df = (
        ranked_df.withColumn("_entered", explode(lit([True, False])))
        .withColumn("_first_block", explode(_fenwick_blocks("_first")))
        .withColumn("_second_block", explode(_fenwick_blocks("_second")))
    )
    block_window = Window.partitionBy(
        *group_cols, "_first_block", "_second_block"
    ).orderBy(third_loss)
    return (
        blocks_df.withColumn("_no_worse", count_if("_entered").over(block_window))
        .filter(~col("_entered"))
        .groupBy(*df.columns)
        .agg((F.sum("_no_worse") - F.max("_equals")).alias(output_col))
    )


def _fenwick_blocks(rank_col: str) -> Column:
    """Return a rank's insert or query blocks. Block n of a level ends at rank n * 2**level."""
    levels = "sequence(0, _bits - 1)"
    insert_blocks = f"transform({levels}, level -> array(level, shiftright({rank_col} - 1, level) + 1))"
    set_bits = f"filter({levels}, level -> getbit({rank_col}, level) = 1)"
    query_blocks = (
        f"transform({set_bits}, level -> array(level, shiftright({rank_col}, level)))"
    )
    return expr(f"if(_entered, {insert_blocks}, {query_blocks})")
