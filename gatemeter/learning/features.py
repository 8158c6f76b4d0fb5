"""Feature extraction from requests for model training and scoring."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat_ws,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    rint,
)

from gatemeter.functions.text import unicode_lower

SIZE_BUCKETS_PER_DOUBLING = 4


def tokenise_words(text: Column | str) -> Column:
    """Split the full text into lowercase alphabetic tokens. Null yields an empty array."""
    return regexp_extract_all(unicode_lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def categorical_terms(**values: Column | str) -> Column:
    """Encode categorical values as ``name=value`` terms, treating null as its own category."""
    return array(*(concat_ws("=", lit(name), value) for name, value in values.items()))


def size_terms() -> Column:
    """Encode prompt size as a repeated term whose frequency scales with log2 of input tokens."""
    size_bucket = rint(
        log2(greatest("input_tokens", lit(1))) * SIZE_BUCKETS_PER_DOUBLING
    )
    return array_repeat(lit("=size"), size_bucket.cast("int"))
