"""Compare model fits and optimisations that have a unique solution with NumPy reference solutions."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from gatemeter.learning import vectors
from gatemeter.learning.least_squares import fit_latency, fit_token_prices
from gatemeter.learning.routing_mix import optimise_routing_mix
from gatemeter.learning.strengths import fit_model_strengths
from gatemeter.plans import estimates
from gatemeter.sources.tables import read_logs
from tests.support import (
    assert_rows_equal,
    make_request_logs_df,
    make_request,
    run_sql,
    values,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_token_prices_match_least_squares_solution(spark, folder):
    billed_pdf = run_sql(
        folder,
        "FROM ($logs) WHERE cost > 0 AND input_tokens >= 0 AND output_tokens >= 0",
    ).to_pandas()
    fitted = {
        row[:2]: row[2:] for row in values(estimates.fit_token_prices(spark, folder))
    }
    groups = billed_pdf.groupby(["model", "month_start"])
    assert len(fitted) == len(groups)
    for key, group in groups:
        tokens = group[["input_tokens", "output_tokens"]].to_numpy(float)
        prices, _, rank, _ = np.linalg.lstsq(tokens, group.cost * 1e6)
        assert fitted[key] == approx(
            (len(group), *(prices if rank == 2 else [None] * 2)), abs=1e-6
        )


def test_token_prices_require_non_collinear_counts_at_any_magnitude(spark):
    def make_billed_requests(model, token_counts):
        return [
            make_request(
                model=model,
                input_tokens=a,
                output_tokens=b,
                cost=(2 * a + 6 * b) / 1e6 or 1.0,
            )
            for a, b in token_counts
        ]

    max_int = 2**31 - 1
    logs_df = make_request_logs_df(
        spark,
        make_billed_requests("in line", [(3, 7), (33, 77), (0, 0)])
        + make_billed_requests("huge in line", [(max_int, max_int - 1)] * 9)
        + make_billed_requests("huge", [(max_int, 5), (5, max_int)] * 9),
    )
    assert_rows_equal(
        fit_token_prices(logs_df).select("model", "input_price", "output_price"),
        [("in line", None, None), ("huge in line", None, None), ("huge", 2.0, 6.0)],
    )


def test_latency_regression_handles_zero_variance(spark):
    constant_latency = [
        make_request(model="steady", input_tokens=size) for size in (1, 20, 333)
    ]
    constant_tokens = [
        make_request(model="one size", latency_ms=latency) for latency in (1, 2)
    ]
    assert_rows_equal(
        fit_latency(make_request_logs_df(spark, constant_latency + constant_tokens)),
        [("steady", 3, 500.0, 0.0, None), ("one size", 2, None, None, None)],
    )


def fit_strengths_iteratively(data_dir):
    scored_pdf = run_sql(data_dir, "$scored").to_pandas()
    mean_scores = (
        scored_pdf.groupby(["query_text", "model"]).quality_score.mean().unstack()
    )
    score_diffs = (
        mean_scores.to_numpy()[:, :, None] - mean_scores.to_numpy()[:, None, :]
    )
    wins = (score_diffs > 1e-9).sum(0) + (abs(score_diffs) <= 1e-9).sum(0) / 2
    np.fill_diagonal(wins, 0)
    comparisons = wins + wins.T
    strength = np.ones(len(wins))
    for _ in range(50_000):
        denominator = (comparisons / np.add.outer(strength, strength)).sum(1) + 2 / (
            strength + 1
        )
        strength, previous = (wins.sum(1) + 1) / denominator, strength
        if np.allclose(strength, previous, rtol=1e-15, atol=0):
            break
    stats = zip(comparisons.sum(1), wins.sum(1), strength, strict=True)
    return {
        model: row
        for model, row in zip(mean_scores.columns, stats, strict=True)
        if row[0]
    }


def assert_maximum_likelihood(spark, data_dir):
    expected = fit_strengths_iteratively(data_dir)
    fitted = values(fit_model_strengths(read_logs(spark, data_dir)))
    assert len(fitted) == len(expected)
    for model, *stats in fitted:
        assert stats == approx(expected[model], rel=1e-9)


def test_strengths_maximise_likelihood(spark, folder):
    assert_maximum_likelihood(spark, folder)


@pytest.mark.parametrize("models", [20, 600])
def test_strength_precision_is_independent_of_model_count(spark, tmp_path, models):
    rng = np.random.default_rng(models)
    rows = [
        make_request(
            model=str(model),
            query_text=str(prompt_id),
            quality_score=float(rng.integers(1, 6)),
        )
        for prompt_id in range(2 * models)
        for model in rng.choice(models, 3, replace=False)
    ]
    assert_maximum_likelihood(spark, write_tables(tmp_path, request_logs=rows))


@pytest.mark.parametrize("query", ["model_strength_ranking", "rater_adjusted_quality"])
def test_solver_raises_on_non_convergence(spark, sample_dir, monkeypatch, query):
    monkeypatch.setattr(vectors, "STEPS_PER_UNKNOWN", 0)
    with pytest.raises(ArithmeticError, match="converge"):
        getattr(estimates, query)(spark, sample_dir)


def test_undefeated_model_has_finite_strength(spark):
    rows = [
        make_request(model=model, query_text=str(i), quality_score=score)
        for i in range(2000)
        for model, score in (("strong", 5.0), ("weak", 1.0))
    ]
    strengths = dict(
        values(
            fit_model_strengths(make_request_logs_df(spark, rows)), "model", "strength"
        )
    )
    strong = strengths["strong"]
    weak = strengths["weak"]
    assert strong * weak == approx(1)
    assert 2000 * weak / (strong + weak) + 2 / (strong + 1) == approx(1)


def test_solver_converges_on_imbalanced_comparisons(spark):
    rng = np.random.default_rng(0)
    win_counts = {
        pair: int(10 ** rng.uniform(0, 3)) for pair in combinations(range(16), 2)
    }
    rows = [
        make_request(model=str(model), query_text=f"{pair} {i}", quality_score=score)
        for pair, count in win_counts.items()
        for i in range(count)
        for model, score in zip(pair, (5.0, 1.0), strict=True)
    ]
    fitted = {
        int(model): stats
        for model, *stats in values(
            fit_model_strengths(make_request_logs_df(spark, rows))
        )
    }
    for model, (_, wins, strength) in fitted.items():
        expected_wins = 2 * strength / (strength + 1) + sum(
            count * strength / (fitted[a][2] + fitted[b][2])
            for (a, b), count in win_counts.items()
            if model in (a, b)
        )
        assert expected_wins == approx(wins + 1, abs=1e-6)


def test_adjusted_quality_matches_ridge_solution(spark, folder):
    scored_pdf = run_sql(folder, "$scored").to_pandas()
    model_dummies = pd.get_dummies(scored_pdf.model)
    global_mean = scored_pdf.quality_score.mean()
    design = np.hstack([model_dummies, pd.get_dummies(scored_pdf.user_id)]).astype(
        float
    )
    regularised_gram = design.T @ design + 5 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        regularised_gram, design.T @ (scored_pdf.quality_score - global_mean)
    )
    scores_by_model = scored_pdf.groupby("model").quality_score
    assert_rows_equal(
        estimates.rater_adjusted_quality(spark, folder),
        [
            (model, len(scores), scores.mean(), global_mean + effect)
            for (model, scores), effect in zip(scores_by_model, effects, strict=False)
        ],
    )


def test_routing_mix_is_feasible_and_attains_dual_bound(spark, folder):
    expected_stats = run_sql(
        folder,
        """SELECT query_category, model, count(*), avg(cost), avg(quality_score) FROM ($scored)
        WHERE cost IS NOT NULL AND query_category IS NOT NULL GROUP BY ALL HAVING count(*) >= 10""",
    )
    result = estimates.cheapest_routing_mix(spark, folder).toArrow()
    assert_rows_equal(
        result.drop_columns(["share", "plan_cost"]), values(expected_stats)
    )

    mix = result.to_pandas()
    cost = mix.cost_mean
    quality = mix.quality_score_mean
    categories = mix.query_category
    traffic = mix.row_count.groupby(categories).transform("sum")
    quality_floor = mix.row_count @ quality
    assert (mix.share >= 0).all() and np.allclose(
        mix.share.groupby(categories).sum(), 1
    )
    assert (mix.share * traffic) @ quality >= quality_floor - 1e-6
    assert np.allclose(mix.plan_cost, (mix.share * traffic) @ cost)

    # The Lagrangian relaxation gives a lower bound for any non-negative multiplier. The tightest
    # bound occurs at zero or at a multiplier where two models in a category tie.
    multipliers = [0] + [
        (cost[a] - cost[b]) / (quality[a] - quality[b])
        for a, b in combinations(mix.index, 2)
        if categories[a] == categories[b] and quality[a] != quality[b]
    ]
    dual_bound = max(
        (traffic * (cost - multiplier * quality)).groupby(categories).min().sum()
        + multiplier * quality_floor
        for multiplier in multipliers
        if multiplier >= 0
    )
    assert mix.plan_cost[0] == approx(dual_bound, rel=1e-7, abs=1e-12)


@pytest.mark.parametrize(
    ("means", "shares"),
    [
        ({"only": (0.1, 4.1)}, {"only": 1}),
        ({"cheap": (0.1, 4.5), "dear": (0.2, 4.0)}, {"cheap": 1, "dear": 0}),
        ({"cheap": (0.1, 4.1), "dear": (0.2, 4.1)}, {"cheap": 1, "dear": 0}),
        (
            {"a": (0.1, 3.0), "b": (0.9, 4.0), "c": (1.0, 5.0)},
            {"a": 0.5, "b": 0, "c": 0.5},
        ),
    ],
)
def test_routing_mix_shares_on_small_inputs(spark, means, shares):
    rows = [
        make_request(model=name, cost=c, quality_score=q)
        for name, (c, q) in means.items()
    ] * 11
    mix_df = optimise_routing_mix(make_request_logs_df(spark, rows))
    assert dict(values(mix_df, "model", "share")) == approx(shares)
