"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes a session, the previous stage's output and the data directory. Every stage
preserves its input columns, and the last adds ``shard`` and ``slot``. See the operators for how
nulls, duplicate rows and extra columns are handled. Empty input produces empty output.

``spark-submit corpus_pipeline.py DATA OUTPUT`` writes one directory per shard.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gatemeter.llm.decontamination import drop_contaminated
from gatemeter.llm.mixing import assign_cyclic_weights, select_mixed_documents, plan_mix
from gatemeter.llm.near_duplicates import drop_near_duplicates
from gatemeter.llm.quality_rules import drop_low_quality
from gatemeter.llm.queries import SHARDS, SOURCE_WEIGHTS
from gatemeter.llm.sharding import shuffle_into_shards, write_shards
from gatemeter.llm.tables import save
from gatemeter.session import start_session
from gatemeter.sources.tables import read_with_inferred_schema


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers within their cohort."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table."""
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights by word count."""
    return select_mixed_documents(
        docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows, including upsampled copies, into equally sized shards."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, saving each result to the shared directory."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean, mix and shard a corpus.")
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(start_session(), options.data), options.output)
