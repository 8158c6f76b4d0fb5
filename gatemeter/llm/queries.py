"""Queries that run the corpus operators on the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from gatemeter.llm.decontamination import flag_contamination
from gatemeter.llm.importance import (
    fit_log_ratios,
    sample_gumbel_top_k,
    compute_importance_weights,
)
from gatemeter.llm.mixing import (
    assign_cyclic_weights,
    packed_blocks,
    plan_mix,
    count_packed_words,
)
from gatemeter.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from gatemeter.llm.quality_rules import evaluate_quality
from gatemeter.llm.repeats import remove_repeats
from gatemeter.llm.sharding import shuffle_into_shards
from gatemeter.llm.style_tree import extract_main_text
from gatemeter.llm.tables import filter_by_doc_ids, save
from gatemeter.sources.tables import read_with_inferred_schema

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles, and keep one per group."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    return find_duplicate_groups(docs, SimilarityConfig(shingle_words=3, percent=85))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes, returning per-document counts and a hash of the rest."""
    return remove_repeats(
        read_with_inferred_schema(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("remaining")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's packed words in a mix whose source weights cycle through 5, 2, 1."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    plan = save(plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))
    return count_packed_words(plan, packed_blocks(docs, plan))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shuffled shards balanced by row count."""
    record_bytes = (
        coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES
    )
    return shuffle_into_shards(
        read_with_inferred_schema(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        record_bytes.alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers by language and source."""
    return evaluate_quality(
        read_with_inferred_schema(spark, data_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents towards the high-quality ones, at the rate that label occurs."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    labels = read_with_inferred_schema(spark, data_dir, "labels")
    is_target = col("quality") == 1
    fraction = labels.agg(coalesce(avg(is_target.cast("double")), lit(1.0))).first()[0]
    target_docs = filter_by_doc_ids(docs, labels.filter(is_target), keep=True)
    return sample_gumbel_top_k(
        compute_importance_weights(docs, fit_log_ratios(target_docs, docs)), fraction
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted = extract_main_text(read_with_inferred_schema(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the matching item."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    return flag_contamination(
        docs, read_with_inferred_schema(spark, data_dir, "benchmark")
    )
