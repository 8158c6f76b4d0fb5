"""Filter out documents whose text statistics are outliers for their language and source."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    lit,
    log,
    min_by,
    posexplode,
    rint,
    sqrt,
    struct,
    to_json,
    try_divide,
    xxhash64,
)

from gatemeter.llm.hashing import rolling_hashes, hash_words
from gatemeter.llm.robust_distance import chi_square_quantile, fit_ellipsoids
from gatemeter.llm.tables import filter_by_doc_ids, look_up, save
from gatemeter.llm.tasks import NARROW_BATCH_ROWS, map_partitions, to_utf8_bytes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)

# Ratio features as (numerator, denominator, unit). The unit is the smallest meaningful difference
# after the arcsine square root transform.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_letters", "word_chars", 0.08),
    ("n_capitals", "word_chars", 0.08),
    ("n_dup_lines", "n_lines", 0.2),
    ("n_repeat_words", "n_words", 0.2),
)
_LOG_WORD_LENGTH_UNIT = 0.1
_NUM_FEATURES = len(_RATIO_FEATURES) + 1
_QUANTISATION_SCALE = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules, and outlier detection settings for documents that pass them.

    ``support`` is the fraction of a cohort assumed to be inliers, and ``confidence`` is the
    fraction of normally distributed data that would be kept.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    confidence: float = 0.9999
    min_cohort: int = 50

    def __post_init__(self) -> None:
        if not (0.5 <= self.support < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "support must be from 0.5 to below 1, and confidence between 0 and 1"
            )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``distance`` and ``kept`` per row.

    A document is kept if it passes the base rules and its robust Mahalanobis ``distance`` from its
    cohort is within the chi-square threshold. The cohort is its language and source, falling back
    to the language and then the whole corpus when it has fewer than ``min_cohort`` documents. If
    the corpus is also too small, the distance is null and only the base rules apply.

    Documents with identical counts are deduplicated before fitting, so duplicates cannot bias a
    cohort's model; they and duplicate rows all get the same result. A null text has no words, a
    null language or source is treated as a regular value, and other columns are ignored.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    stats_df = save(compute_text_stats(docs)).withColumns(
        {
            "base_failed": (col("n_words") < max(rules.min_words, 1)) | too_repetitive,
            "origin": struct("lang", "source"),
        }
    )
    valid_df = save(
        stats_df.filter(~col("base_failed")).select("origin", *COUNT_COLUMNS).distinct()
    )
    cohorts = save(_assign_cohorts(valid_df, rules.min_cohort))
    memberships = valid_df.select(
        explode(_cohort_hierarchy_keys()).alias("cohort"), _feature_vector()
    )
    points = save(look_up(memberships, cohorts.select("cohort").distinct(), "cohort"))

    features_df = look_up(stats_df, cohorts, "origin", how="left").select(
        "*", _feature_vector()
    )
    scored_df = fit_ellipsoids(points, _NUM_FEATURES, rules.support).with_distance(
        features_df
    )
    is_inlier = col("squared_distance") <= chi_square_quantile(
        rules.confidence, _NUM_FEATURES
    )
    return scored_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        sqrt("squared_distance").alias("distance"),
        (~col("base_failed") & coalesce(is_inlier, lit(True))).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the rows that ``evaluate_quality`` rejects, and any other rows with the same id."""
    return filter_by_doc_ids(
        docs, evaluate_quality(docs, rules).filter(~col("kept")), keep=False
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the ``COUNT_COLUMNS`` of each full text.

    Words are split on ASCII whitespace. Blank lines are ignored, and a line is a duplicate if it
    equals an earlier one. Repeated words are those in a trigram that occurs more than once in the
    text.
    """

    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (row[:3] + _compute_counts(row[3]) for row in rows)

    label_cols = (col(name).cast("string") for name in ("lang", "source"))
    texts = docs.select(col("doc_id").cast("long"), *label_cols, to_utf8_bytes("text"))
    schema = "doc_id long, lang string, source string, " + ", ".join(
        f"{n} long" for n in COUNT_COLUMNS
    )
    return map_partitions(texts, count_partition, schema, NARROW_BATCH_ROWS)


def _compute_counts(text: bytes) -> tuple[int, ...]:
    word_hashes = hash_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    non_whitespace = text.translate(None, b" \t\n\v\f\r").decode(errors="replace")
    characters = np.frombuffer(non_whitespace.encode("utf-32-le"), "<U1")
    return (
        len(word_hashes),
        len(non_whitespace),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(word_hashes),
        len(lines),
        np.count_nonzero(np.strings.isalpha(characters)),
        np.count_nonzero(np.strings.isupper(characters)),
    )


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    ngram_hashes = rolling_hashes(word_hashes, REPEAT_WINDOW)
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    is_repeated = np.zeros(len(word_hashes), bool)
    is_repeated[
        np.append(order[duplicates], order[duplicates + 1])[:, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return np.count_nonzero(is_repeated)


def _feature_vector() -> Column:
    features = [log(try_divide("word_chars", "n_words")) / _LOG_WORD_LENGTH_UNIT]
    features += [asin(sqrt(try_divide(a, b))) / unit for a, b, unit in _RATIO_FEATURES]
    return array(
        *(rint(value * _QUANTISATION_SCALE) / _QUANTISATION_SCALE for value in features)
    ).alias("vector")


def _cohort_hierarchy_keys() -> Column:
    """Return the three cohort keys of an ``origin``: language and source, language, and corpus."""
    levels = [to_json("origin"), to_json(array("origin.lang")), lit("")]
    return array(*map(xxhash64, levels))


def _assign_cohorts(valid_df: DataFrame, min_cohort: int) -> DataFrame:
    """Map each ``origin`` to its most specific ``cohort`` with at least ``min_cohort`` rows."""
    candidates = valid_df.groupBy("origin").count()
    candidates = candidates.select(
        "*", posexplode(_cohort_hierarchy_keys()).alias("width", "cohort")
    )
    cohort_sizes = candidates.groupBy("cohort").agg(F.sum("count").alias("size"))
    eligible_df = look_up(
        candidates, cohort_sizes.filter(col("size") >= min_cohort), "cohort"
    )
    return eligible_df.groupBy("origin").agg(min_by("cohort", "width").alias("cohort"))
