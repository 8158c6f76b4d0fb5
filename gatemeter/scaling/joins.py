"""Join strategies that handle key skew and reduce shuffling of large inputs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from gatemeter.functions.measures import total
from gatemeter.scaling.reuse import materialize, materialize_with_metrics
from gatemeter.scaling.sizing import sample_for_planning, get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 * 2**20
HASH_ENTRY_BYTES = 32
SAMPLED_ROWS_PER_TASK = 200
CELLS_PER_TASK = 16

# Maximum Bloom filter size in 64-bit words. The filter works well with up to five keys per word.
KEY_FILTER_SETTING = "spark.gatemeter.keyFilterWords"
DEFAULT_KEY_FILTER_WORDS = 2**21


def estimate_row_bytes(*columns: str) -> Column:
    """Conservatively size a row, or the given columns, as JSON length plus hash table overhead."""
    return octet_length(to_json(struct(*columns or "*"))) + HASH_ENTRY_BYTES


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the broadcast limit."""
    return broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key, often but not always broadcastable."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(
        cls, lookup_df: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
    ) -> Lookup:
        """Eagerly materialize the lookup table and estimate its size."""
        lookup_df, (size_bytes,) = materialize_with_metrics(
            lookup_df, total(estimate_row_bytes())
        )
        return cls(lookup_df, size_bytes <= broadcast_limit)

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Inner or left join to the lookup, broadcasting it if small, else salting hot keys."""
        if self.is_small:
            return df.join(broadcast(self.table), list(on), how)
        return join_salted(df, self.table, on, how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Build a single-use :class:`Lookup` and join ``df`` to it."""
    return Lookup.of(lookup_df, broadcast_limit).join(df, on, how)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_source_df: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left shuffle join, salting each hot key of ``df`` across all tasks.

    Only the lookup rows for hot keys are replicated. Pass ``key_source_df`` to detect hot keys
    from a cheaper DataFrame that has the same keys as ``df``.
    """
    keys = list(on)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys_df = _find_hot_keys(df if key_source_df is None else key_source_df, keys)
    if hot_keys_df is None:
        return df.join(lookup_df, keys, how)

    def with_salt_count(side: DataFrame) -> DataFrame:
        salt_counts_df = broadcast(
            hot_keys_df.withColumn("_salts", lit(num_partitions))
        )
        return side.join(salt_counts_df, keys, "left").fillna({"_salts": 1})

    salted_df = (
        with_salt_count(df).withColumn("_salt", _salt_expr(df, "_salts")).drop("_salts")
    )
    replicated_df = (
        with_salt_count(lookup_df)
        .withColumn("_salt", _explode_salts("_salts"))
        .drop("_salts")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_on_grid(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting keys that are hot on either side.

    Each hot key gets a two-dimensional grid of salts. Each left row is replicated across one grid
    row and each right row across one grid column, so every pair is produced exactly once. A side
    on which the key is not hot is not split.
    """
    keys = list(on)
    num_cells = CELLS_PER_TASK * get_shuffle_partitions(left.sparkSession)
    hot_key_dfs = [
        hot_keys_df.withColumn("_is_left", lit(side is left))
        for side in (left, right)
        if (hot_keys_df := _find_hot_keys(side, keys)) is not None
    ]
    if not hot_key_dfs:
        return left.join(right, keys)
    salt_count = when(count("*") == 1, num_cells).otherwise(math.isqrt(num_cells))
    grid_sizes_df = (
        reduce(DataFrame.union, hot_key_dfs)
        .groupBy(*keys)
        .agg(
            when(F.max("_is_left"), salt_count).alias("_lines"),
            when(~F.min("_is_left"), salt_count).alias("_columns"),
        )
    )

    def assign_cells(side: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        sized_df = side.join(broadcast(grid_sizes_df), keys, "left").fillna(
            {"_lines": 1, "_columns": 1}
        )
        return sized_df.withColumn(salt_col, _salt_expr(side, salt_col)).withColumn(
            replica_col, _explode_salts(replica_col)
        )

    left_salted, right_salted = assign_cells(left, "_lines", "_columns"), assign_cells(
        right, "_columns", "_lines"
    )
    cell_keys = [*keys, "_lines", "_columns"]
    # A small input can produce many pairs, so stop AQE from coalescing partitions by input size.
    left_salted, right_salted = (
        side.repartition(num_cells // CELLS_PER_TASK, *cell_keys)
        for side in (left_salted, right_salted)
    )
    return left_salted.join(right_salted, cell_keys).drop("_lines", "_columns")


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, without shuffling ``df``.

    The Bloom filter has no false negatives. Its size is bounded, so the false positive rate rises
    with the number of keys.
    """
    num_words = int(
        df.sparkSession.conf.get(KEY_FILTER_SETTING, str(DEFAULT_KEY_FILTER_WORDS))
    )
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = expr(f"pmod({key_hash} >> 24, {num_words})").alias("_word")
    bit_mask = expr(
        " | ".join(f"(1L << int(({key_hash} >> {6 * n}) & 63))" for n in range(4))
    )
    bloom_df = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    probed_df = df.select("*", word_index).join(broadcast(bloom_df), "_word")
    return probed_df.filter(col("_bits").bitwiseAND(bit_mask) == bit_mask).select(
        *df.columns
    )


def with_salt(df: DataFrame, on: Sequence[str], output_col: str) -> DataFrame:
    """Add a salt column that spreads each hot key across all tasks and is null for other keys."""
    keys = list(on)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys_df = _find_hot_keys(df, keys)
    if hot_keys_df is None:
        return df.withColumn(output_col, lit(None).cast("int"))
    joined_df = df.join(
        broadcast(hot_keys_df.withColumn("_salts", lit(num_partitions))), keys, "left"
    )
    return joined_df.withColumn(output_col, _salt_expr(df, "_salts")).drop("_salts")


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys that each hold at least half an average partition's rows.

    There are at most two such keys per partition. Return None if ``df`` is too small to split.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample_df = sample_for_planning(
        df.select(*keys), SAMPLED_ROWS_PER_TASK * num_partitions
    )
    if sample_df is None:
        return None
    return materialize(
        sample_df.groupBy(*keys)
        .count()
        .withColumn("_share", col("count") / F.sum("count").over(Window.partitionBy()))
        .filter(col("_share") >= 0.5 / num_partitions)
        .select(*keys)
    )


def _salt_expr(df: DataFrame, salt_count_col: str) -> Column:
    """Hash each row to a salt, including the partition ID to spread out exact duplicates."""
    return pmod(F.hash(spark_partition_id(), *df.columns), col(salt_count_col))


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), col(salt_count_col) - 1))
