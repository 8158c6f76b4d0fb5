import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit

from gatemeter.llm import queries
from gatemeter.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import is_within_sampling_error


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_sample_documents_are_preserved_in_balanced_shards(spark, sample_dir):
    texts = spark.read.parquet(f"{sample_dir}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    rows = queries.shuffled_shards(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 40)
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts
    )


def test_fisher_yates_permutations_are_uniform(spark):
    permutation_counts = (
        spark.range(12_000).groupBy(fisher_yates(lit(4), col("id"))).count().collect()
    )
    assert len(permutation_counts) == 24 and all(
        is_within_sampling_error(count, 500) for _, count in permutation_counts
    )


def test_shuffle_spreads_duplicates_and_is_independent_of_input_partitioning(spark):
    docs = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id) AS doc_id")

    def get_shuffled_ids(df, seed):
        sharded = shuffle_into_shards(df, 7, seed, bucket_rows=50).collect()
        assert_balanced_and_contiguous(sharded, 7)
        return np.array(
            [row.doc_id for row in sorted(sharded, key=lambda row: row[1:])]
        )

    baseline = get_shuffled_ids(docs, seed=1)
    assert (baseline == get_shuffled_ids(docs.repartition(5), seed=1)).all()
    assert (baseline != get_shuffled_ids(docs, seed=2)).any()
    assert all(
        is_within_sampling_error((chunk == -1).sum(), 100)
        for chunk in np.split(baseline, 10)
    )
    assert abs(np.corrcoef(baseline[baseline >= 0], np.arange(2000))[0, 1]) < 0.1


@pytest.mark.parametrize("shards", [3, 40])
def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path, shards):
    docs = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    docs = docs.withColumn("odd.name", create_map(lit("a"), "doc_id"))
    write_shards(
        shuffle_into_shards(docs, shards, bucket_bytes=50_000), f"{tmp_path}/shards"
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_balanced_and_contiguous(written_df.collect(), shards)
    actual, expected = (df.drop("shard", "slot").collect() for df in (written_df, docs))
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_empty_table(spark):
    assert shuffle_into_shards(make_documents_df(spark, []), 4).collect() == []
