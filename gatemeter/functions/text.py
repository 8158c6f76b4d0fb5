"""Text normalisation and hashing for string comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import collate, lower, sha2, unhex


def unicode_lower(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` depends on the JVM locale.

    The casts strip the collation, since a second ``collate`` would be recomputed at every use.
    """
    return lower(collate(text, "UNICODE")).cast("binary").cast("string")


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, a compact shuffle key for text of any length."""
    return unhex(sha2(text, 256))
