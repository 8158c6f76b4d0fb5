"""Test edge cases of the model swap criteria."""

import random

import pytest

from gatemeter.operators.efficiency import model_efficiency
from gatemeter.operators.swap_studies import swap_chains
from gatemeter.operators.swaps import SwapCriteria, opportunities
from tests.support import make_request_logs_df, to_records, make_request, values

INFINITY = float("inf")
MODEL_PAIR_COLUMNS = ("current_model", "recommended_model")


def models(spark, model_metrics):
    """Build a request log DataFrame with one row per ``name: (cost, quality)`` entry."""
    rows = [
        make_request(model=name, cost=c, quality_score=q)
        for name, (c, q) in model_metrics.items()
    ]
    return make_request_logs_df(spark, rows)


@pytest.mark.parametrize(
    ("dear", "cheap", "swaps"),
    [
        ((0.005, 4.0), (0.0, 4.0), False),
        ((0.0051, 4.0), (0.0, 4.0), True),
        ((0.1, 4.0), (0.0, 4.5), False),
        ((0.1, 4.3), (0.0, 4.0), True),
        ((0.1, 0.3), (0.0, 0.0), False),
        ((0.1, 4.0), (None, 4.0), False),
        ((0.0, 4.0), (-1.0, 4.0), True),
        ((INFINITY, 4.0), (0.1, 4.0), True),
        ((INFINITY, 4.0), (INFINITY, 4.0), False),
        ((0.1, INFINITY), (0.0, INFINITY), False),
    ],
)
def test_cost_and_quality_thresholds_are_exclusive_and_unrounded(
    spark, dear, cheap, swaps
):
    opportunities_df = opportunities(models(spark, {"dear": dear, "cheap": cheap}))
    assert values(opportunities_df, *MODEL_PAIR_COLUMNS) == [("dear", "cheap")] * swaps


@pytest.mark.parametrize(
    "rule", [SwapCriteria(), SwapCriteria(quality_gap=0.1, cost_gap=0)]
)
def test_quality_bucketing_matches_brute_force_pairs(spark, rule):
    randrange = random.Random(0).randrange
    model_metrics = {
        f"m{i}": (randrange(30) / 1000, randrange(10, 51) / 10) for i in range(150)
    }
    expected = [
        (a, b)
        for a, (cost_a, quality_a) in model_metrics.items()
        for b, (cost_b, quality_b) in model_metrics.items()
        if cost_a - cost_b > rule.cost_gap
        and abs(quality_a - quality_b) < rule.quality_gap
    ]
    assert sorted(
        values(opportunities(models(spark, model_metrics), rule), *MODEL_PAIR_COLUMNS)
    ) == sorted(expected)


def test_swap_criteria_rejects_negative_cost_gap_to_prevent_cycles():
    with pytest.raises(ValueError):
        SwapCriteria(cost_gap=-0.001)


def test_swap_chains_have_no_depth_limit(spark):
    model_metrics = {f"m{i}": (i / 100, i / 5) for i in range(131)}
    chains_df = swap_chains(models(spark, model_metrics))
    assert set(values(chains_df, "start_model", "final_model", "hops")) == {
        (f"m{i}", "m0", i) for i in range(1, 131)
    }


def test_zero_cost_model_has_null_score_and_ranks_last(spark):
    ranking_df = model_efficiency(
        models(spark, {"free": (0.0, 5.0), "paid": (1.0, 1.0)})
    )
    free_row = next(row for row in to_records(ranking_df) if row["model"] == "free")
    assert (
        free_row["position"],
        free_row["value_score"],
        free_row["quality_score_std"],
    ) == (2, None, None)
