"""Deterministic pseudo-random values derived from a seed and a row's key columns.

Unlike ``rand``, the results are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return 64 pseudo-random bits per row. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_columns)


def random_index(
    size: Column | int, seed: int, salt: str, *key_columns: Column | str
) -> Column:
    """Return a uniformly distributed index from 0 to ``size - 1``."""
    return pmod(random_bits(seed, salt, *key_columns), lit(size))
