"""Test the core reports against hand-computed results for a ten-row log."""

import pytest
from pytest import approx

from gatemeter.operators import costs, efficiency, profiling, swaps
from tests.support import (
    assert_rows_equal,
    make_request_logs_df,
    to_records,
    make_request,
    values,
)

FIELDS = (
    "user_id",
    "model",
    "query_category",
    "status",
    "quality_score",
    "cost",
    "latency_ms",
    "input_tokens",
    "output_tokens",
)
ROWS = [
    ("u1", "big", "code_generation", "success", 4.5, 0.030, 400, 100, 100),
    ("u1", "big", "code_generation", "success", 4.3, 0.050, 800, 300, 100),
    ("u2", "mid", "code_generation", "success", 4.25, 0.020, 300, 100, 99),
    ("u2", "small", "code_generation", "success", 4.2, 0.002, 100, 400, 400),
    ("u3", "small", "code_generation", "success", 4.4, 0.004, 300, 400, 399),
    ("u3", "big", "code_generation", "error", None, 0.100, 900, 0, 0),
    ("u1", "big", "translation", "success", 4.8, 0.040, 600, 50, 50),
    ("u2", "small", "translation", "success", 4.0, 0.003, 200, 50, 50),
    ("u3", "mid", None, "success", 4.0, 0.010, 300, 50, 50),
    ("u3", "mid", "translation", "success", None, 0.020, 300, 50, 50),
]


@pytest.fixture(scope="module")
def logs(spark):
    rows = [dict(zip(FIELDS, row, strict=True)) for row in ROWS]
    return make_request_logs_df(
        spark,
        [make_request(request_id=i, **row) for i, row in enumerate(rows, start=1)],
    )


def test_cost_summary(logs):
    (summary,) = values(costs.cost_summary(logs))
    assert summary == approx((0.279, 0.0279, 0.02, 0.030083, 2798, 279.8), rel=1e-5)


def test_cost_summary_falls_back_to_total_tokens_then_zero(logs):
    token_columns = ("total_tokens", "avg_tokens_per_request")
    total_tokens_df = logs.selectExpr("cost", "7 AS total_tokens")
    assert values(costs.cost_summary(total_tokens_df), *token_columns) == [(70, 7)]
    assert values(costs.cost_summary(logs.select("cost")), *token_columns) == [(0, 0)]


def test_breakdowns_exclude_null_keys(logs):
    breakdowns = costs.cost_breakdowns(logs)
    assert_rows_equal(
        breakdowns["cost_by_model"].drop("avg_cost"),
        [("big", 0.22, 4, 1), ("mid", 0.05, 3, 2), ("small", 0.009, 3, 3)],
    )
    assert_rows_equal(
        breakdowns["cost_by_category"].drop("avg_cost"),
        [("code_generation", 0.206, 6, 1), ("translation", 0.063, 3, 2)],
    )
    assert_rows_equal(
        breakdowns["cost_by_user"].drop("avg_cost"),
        [("u1", 0.12, 3), ("u2", 0.025, 3), ("u3", 0.134, 4)],
    )


def test_breakdowns_skip_missing_columns(logs):
    assert list(costs.cost_breakdowns(logs.select("cost", "model"))) == [
        "cost_by_model"
    ]


def test_complexity_buckets_split_at_200_and_800_tokens(logs):
    rows_by_id = {
        row["request_id"]: row for row in to_records(costs.with_token_costs(logs))
    }
    assert [rows_by_id[i]["complexity"] for i in (3, 1, 5, 4)] == [
        "low",
        "medium",
        "medium",
        "high",
    ]
    assert rows_by_id[1]["cost_per_1k_tokens"] == approx(0.15)
    assert rows_by_id[6]["cost_per_1k_tokens"] is None


def test_opportunities_list_most_expensive_model_first(logs):
    rows = to_records(swaps.opportunities(logs))
    assert [(row["current_model"], row["recommended_model"]) for row in rows] == [
        ("big", "small"),
        ("big", "mid"),
        ("mid", "small"),
    ]
    assert [row["cost_reduction_pct"] for row in rows] == approx([92.5, 50, 85])
    assert [row["quality_impact"] for row in rows] == approx([-0.1, -0.15, 0.05])
    assert [row["affected_requests"] for row in rows] == [2, 2, 1]
    assert [row["potential_savings"] for row in rows] == approx([0.074, 0.04, 0.017])


def test_savings_summary(logs):
    (summary,) = values(swaps.savings_summary(swaps.opportunities(logs), logs))
    assert summary == approx((3, 0.131, 0.091, 0.279, 46.9534), rel=1e-5)


def test_efficiency_ranking_normalizes_latency_by_mean_of_model_means(logs):
    ranking = to_records(efficiency.efficiency_ranking(logs))
    assert [row["model"] for row in ranking] == ["small", "mid", "big"]
    assert [row["quality_per_dollar"] for row in ranking] == approx(
        [1400, 275, 113.333333]
    )
    assert [row["value_score"] for row in ranking] == approx(
        [2566.666667, 336.111111, 69.259259]
    )


def test_distributions_skip_missing_columns(logs):
    assert_rows_equal(
        profiling.value_distributions(logs.drop("query_category", "status")),
        [("model", "big", 4, 1), ("model", "mid", 3, 2), ("model", "small", 3, 3)],
    )


def test_missing_values_handles_special_characters_in_column_names(logs):
    renamed_df = logs.select("quality_score", "query_category").toDF("a.b", "c`d")
    assert_rows_equal(profiling.missing_values(renamed_df), [("a.b", 2), ("c`d", 1)])
