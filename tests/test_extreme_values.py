"""Tests that reports and model fits tolerate synthetic infinite and overflowing values."""

import math

import pytest

from gatemeter.plans import estimates, get_query_registry, spend, traffic
from tests.awkward_tables import INT_MAX, generate_edge_case_tables
from tests.support import at, make_request, values, write_tables

pytestmark = pytest.mark.usefixtures("unsplit")

ARITHMETIC_MODULES = [module.__name__ for module in (spend, traffic, estimates)]
EXTREME_VALUES = [
    ("big", math.inf, 4.0, 5),
    ("highest", math.inf, math.inf, INT_MAX),
    ("lowest", -math.inf, -math.inf, -INT_MAX - 1),
    ("overflowing", 1e308, 1e308, 3),
]


@pytest.fixture(scope="module")
def extreme_dir(spark, tmp_path_factory):
    tables = generate_edge_case_tables(seed=3, size=900)
    tables["request_logs"] += [
        make_request(
            timestamp=at(days=day),
            model=model,
            cost=cost,
            quality_score=quality_score,
            input_tokens=tokens,
            output_tokens=tokens,
            latency_ms=INT_MAX,
        )
        for model, cost, quality_score, tokens in EXTREME_VALUES
        for day in (0, 0, 1, 2, 3, 31, 93)
    ]
    return write_tables(tmp_path_factory.mktemp("extreme"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in get_query_registry().items()
        if query.__module__ in ARITHMETIC_MODULES
    ],
)
def test_query_returns_rows_with_extreme_values(spark, extreme_dir, name):
    assert get_query_registry()[name](spark, extreme_dir).toArrow().num_rows > 0


def test_infinite_costs_are_included_in_totals(spark, extreme_dir):
    totals = dict(
        values(spend.cost_by_model(spark, extreme_dir), "model", "total_cost")
    )
    assert (totals["highest"], totals["lowest"]) == (math.inf, -math.inf)
    assert math.isfinite(totals["mid"])
