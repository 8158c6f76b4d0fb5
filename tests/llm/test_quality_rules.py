import re
from collections import Counter

import numpy as np
import pytest

from gatemeter.llm import queries
from gatemeter.llm.quality_rules import drop_low_quality, evaluate_quality
from gatemeter.llm.robust_distance import chi_square_quantile, fit_ellipsoids
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def assert_base_metrics(result, rows):
    actual = Counter(
        (row.doc_id, *(row[name] for name in BASE_METRIC_COLUMNS)) for row in result
    )
    assert actual == Counter((row[0], *compute_base_metrics(row[1])) for row in rows)


def test_sample_results_agree_with_held_out_labels(spark, sample_dir):
    result = queries.quality_outliers(spark, sample_dir).collect()
    assert_base_metrics(
        result, spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    )
    labels = dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet")[
            "doc_id", "quality"
        ].collect()
    )
    labelled_rows = [
        row for row in result if row.doc_id in labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept for row in labelled_rows if labels[row.doc_id] == 1]) >= 0.99
    )
    assert (
        np.mean([row.kept for row in labelled_rows if labels[row.doc_id] == 0]) <= 0.05
    )
    assert not any(row.kept for row in result if row.base_failed)


def test_ellipsoid_fit_is_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 270.0], [270.0, 225.0]])
    inliers = rng.multivariate_normal([5, -5], covariance, 3000)
    cohorts = [inliers, np.vstack([inliers, rng.normal([40, -50], 3, (1000, 2))])]
    rows = [
        (n, point)
        for n, cohort in enumerate(cohorts)
        for point in cohort.round().tolist()
    ]
    points_df = spark.createDataFrame(rows, "cohort long, vector array<double>")
    for model in fit_ellipsoids(points_df, 2, 0.6).models.collect():
        whitening_matrix = np.reshape(model.whitener, (2, 2))
        assert model.centre == pytest.approx([5, -5], abs=1.5)
        assert np.linalg.inv(whitening_matrix.T @ whitening_matrix) == pytest.approx(
            covariance, rel=0.15
        )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.4494, abs=1e-4)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-4)


def test_baseline_is_fitted_per_source_and_not_biased_by_duplicates(spark):
    rows = [(n, random_text(n, 80 + n), "en", "novels") for n in range(60)]
    rows += [
        (100 + n, random_text(n, 80 + n).upper(), "en", "telegrams") for n in range(60)
    ]
    rows += [(200 + n, random_text(n, 150 + n), "de", "novels") for n in range(60)]
    rows += [
        (300 + n, random_text("spam", 90).upper(), "en", "novels") for n in range(200)
    ]
    rows += [
        (600, random_text(1, 90), "de", "tiny"),
        (601, random_text(1, 90).upper(), "de", "tiny"),
    ]
    result = evaluate_quality(make_documents_df(spark, rows)).collect()
    assert {row.doc_id for row in result if not row.kept} == {*range(300, 500), 601}


def test_edge_case_rows_and_base_rule_thresholds(spark):
    repeated_text = " ".join([random_text("twice", 15)] * 2)
    rows = edge_case_rows() + [
        (10, random_text(1, 49)),
        (11, random_text(1, 50)),
        (12, f"{repeated_text} {random_text(2, 30)}"),
        (13, f"{repeated_text} {random_text(2, 29)}"),
        (14, "a\n \n \na\na\r\nno\xa0break <#>"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = evaluate_quality(docs).collect()
    assert_base_metrics(result, rows)
    assert all(row.distance is None and row.kept != row.base_failed for row in result)


def test_empty_table(spark):
    assert drop_low_quality(make_documents_df(spark, [])).collect() == []
