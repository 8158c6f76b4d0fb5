import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from gatemeter.llm import queries
from gatemeter.llm.importance import (
    fit_log_ratios,
    sample_gumbel_top_k,
    compute_importance_weights,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)


def test_sampling_favours_high_quality_held_out_documents(spark, sample_dir, tmp_path):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.filter("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    held_out_df = queries.importance_sample(spark, str(tmp_path)).filter(
        "doc_id % 2 = 1"
    )
    by_label = held_out_df.join(labels_df, "doc_id").groupBy("quality")
    keep_rates = dict(by_label.agg(avg(col("kept").cast("int"))).collect())
    assert keep_rates[1] >= 0.93 and keep_rates[0] <= 0.2


def test_samples_rows_in_proportion_to_weight(spark):
    weighted_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "1L AS n_grams", f"id % 2 * {math.log(3)}D AS log_weight"
    )
    counts = Counter(
        row.doc_id % 2
        for row in sample_gumbel_top_k(weighted_df, 0.02).filter("kept").collect()
    )
    assert counts.total() == 2000 and counts[1] / counts[0] == pytest.approx(
        3, rel=0.15
    )


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    weighted_df = compute_importance_weights(
        docs, fit_log_ratios(docs.filter("doc_id = 7"), docs)
    )
    rows = sample_gumbel_top_k(weighted_df, 0.1).collect()
    assert len(rows) == len(edge_case_rows())
    assert [row.doc_id for row in rows if row.kept] == [7]
    assert {
        row.doc_id
        for row in sample_gumbel_top_k(weighted_df, 1).collect()
        if not row.kept
    } == {1, 2, 3}


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    log_ratios = fit_log_ratios(empty_df, make_documents_df(spark, [(1, "some text")]))
    assert not log_ratios.any()
    assert (
        sample_gumbel_top_k(
            compute_importance_weights(empty_df, log_ratios), 0.5
        ).collect()
        == []
    )
