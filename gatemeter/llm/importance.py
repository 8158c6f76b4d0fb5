"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Taking the top documents by log
weight plus Gumbel noise gives a weighted sample without replacement.
"""

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from gatemeter.llm.hashing import rolling_hashes
from gatemeter.llm.tables import save, save_with_metrics
from gatemeter.llm.tasks import NARROW_BATCH_ROWS, map_partitions, to_utf8_bytes
from gatemeter.scaling.copies import with_duplicate_index
from gatemeter.scaling.ordering import RangePartitionedGroups

NUM_BUCKETS = 2**18
MAX_BUCKETS = 2**22
NGRAMS_PER_EXAMPLE = 1024

# Pseudocount that shrinks each ratio towards 1, in raw n-grams and scaled to match for the target.
PRIOR_NGRAMS = 64

_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")


def fit_log_ratios(
    target_docs: DataFrame, raw_docs: DataFrame, num_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each n-gram hash bucket.

    Each model is fitted on every ``text`` in its DataFrame. Both use the same smoothing, so buckets
    with few observations have a log ratio near 0. All are 0 if either DataFrame has no text.
    """
    if not 0 < num_buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must be from 1 to {MAX_BUCKETS}")
    target_counts = _count_ngrams_by_bucket(target_docs, num_buckets)
    raw_counts = _count_ngrams_by_bucket(raw_docs, num_buckets)
    if not (target_counts.any() and raw_counts.any()):
        return np.zeros(num_buckets)
    prior = PRIOR_NGRAMS / raw_counts.sum()
    return np.log(
        (target_counts / target_counts.sum() + prior)
        / (raw_counts / raw_counts.sum() + prior)
    )


def compute_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    ngrams_per_example: int = NGRAMS_PER_EXAMPLE,
) -> DataFrame:
    """Return ``doc_id``, ``n_grams`` and ``log_weight`` for each input row.

    The mean log ratio over the whole text is scaled by ``ngrams_per_example`` to avoid length bias.
    A null or blank text has no n-grams and a null weight. Other columns are ignored.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            ratios = broadcast_ratios.value[
                _hash_ngrams(text, len(broadcast_ratios.value))
            ]
            yield doc_id, len(ratios), (
                ratios.mean() * ngrams_per_example if len(ratios) else None
            )

    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text"))
    return map_partitions(
        texts,
        score_partition,
        "doc_id long, n_grams long, log_weight double",
        NARROW_BATCH_ROWS,
    )


def sample_gumbel_top_k(
    weighted_docs: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """Add ``sampling_key`` and a ``kept`` flag marking the top ``fraction`` of rows by that key.

    The noise is derived from a hash of the seed and the row. Tied and duplicate rows each get their
    own noise, so the sample size is exact, except that rows with a null ``log_weight`` are never
    kept.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share to keep must be from 0 to 1")
    weighted_docs = save(weighted_docs.select("doc_id", "n_grams", "log_weight"))
    row_hash = xxhash64(lit(seed), "doc_id", "n_grams", "copy")
    gumbel_noise = -log(-log((shiftrightunsigned(row_hash, 12) + 0.5) / 2**52))
    sampling_key = col("sampling_key")
    keyed_docs, (row_count,) = save_with_metrics(
        with_duplicate_index(weighted_docs, "copy")
        .withColumn("sampling_key", col("log_weight") + gumbel_noise)
        .withColumn("behind", coalesce(-sampling_key, lit(float("inf")))),
        count("*"),
    )
    ranked = RangePartitionedGroups.of(
        keyed_docs, [], ["behind", "doc_id", "n_grams", "copy"]
    )
    is_sampled = sampling_key.isNotNull() & (col("rank") <= round(fraction * row_count))
    return ranked.with_running_sums(rank=lit(1)).rows.select(
        *weighted_docs.columns, sampling_key, is_sampled.alias("kept")
    )


def _hash_ngrams(text: bytes, num_buckets: int) -> np.ndarray:
    tokens = _TOKEN_PATTERN.findall(text.decode(errors="replace").lower())
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, tokens)), np.uint64, len(tokens)
    )
    return (
        (np.append(hashes, rolling_hashes(hashes, 2)) >> 32) * num_buckets >> 32
    ).astype(np.int64)


def _count_ngrams_by_bucket(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(num_buckets, np.int64)
        for (text,) in rows:
            np.add.at(counts, _hash_ngrams(text, num_buckets), 1)
        nonzero_buckets = np.flatnonzero(counts)
        return zip(nonzero_buckets.tolist(), counts[nonzero_buckets].tolist())

    partial_counts = map_partitions(
        docs.select(to_utf8_bytes("text")),
        count_partition,
        "bucket int, grams long",
        NARROW_BATCH_ROWS,
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("grams").alias("grams")).toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["grams"].to_numpy()
    return counts
