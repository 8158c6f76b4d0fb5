from collections import Counter

import pytest

import corpus_pipeline
from gatemeter.llm.tables import save
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    mutate_text,
    with_conflicting_columns,
)
from tests.llm.test_sharding import assert_balanced_and_contiguous

BENCHMARK_ITEM = random_text("benchmark", 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_is_applied_and_preserves_clean_documents(spark, folder):
    clean_rows = [
        (100 + n, random_text(n, 150 + n), "en", "big" if n % 10 else "a few")
        for n in range(100)
    ]
    bad_rows = [
        (300, random_text("shouting", 200).upper().replace(" ", "!! "), "en", "big"),
        (301, mutate_text(clean_rows[5][1], 0, 1), "en", "big"),
        (302, f"{random_text('leak', 100)} {BENCHMARK_ITEM}", "en", "big"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_rows() + clean_rows + bad_rows)
    )
    columns = docs.columns
    counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns, name
        docs = save(stage(spark, docs, folder))
        counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    raw, quality_filtered, deduplicated, decontaminated, mixed, sharded = counts
    assert set(raw - quality_filtered) == {1, 2, 3, 8, 300}
    assert quality_filtered - deduplicated == Counter([6, 7, 301])
    assert set(deduplicated - decontaminated) == {302}
    assert {mixed[row[0]] for row in clean_rows if row[3] == "a few"} == {3}
    assert max(mixed.values()) == 3 and sharded == mixed
    assert_balanced_and_contiguous(docs.select("shard", "slot").collect(), 40)


def test_empty_table(spark, folder):
    docs = make_documents_df(spark, [])
    docs.write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [*docs.columns, "shard", "slot"] and result_df.isEmpty()
