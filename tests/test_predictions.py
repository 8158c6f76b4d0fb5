"""Evaluate trained models on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pytest import approx

from gatemeter.functions.prompts import CATEGORIES
from gatemeter.learning import predictors
from gatemeter.learning.forecast import forecast_daily_spend
from gatemeter.learning.holdout import split_by_time
from gatemeter.learning.prompt_classifier import label_prompts, train_and_label
from gatemeter.learning.router import route_requests
from gatemeter.learning.topics import UNNAMED_TOPIC_LABEL, discover_topics
from gatemeter.plans import estimates, get_query_registry
from gatemeter.sources.tables import read_logs, read_table
from tests.support import (
    assert_results_equal,
    at,
    make_request_logs_df,
    to_records,
    make_request,
    run_sql,
    values,
    write_tables,
)

QUERIES = get_query_registry()
ML_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ == estimates.__name__
]


def load_logs_with_period(data_dir):
    sql = "SELECT *, usage_date > max(usage_date) OVER () - 14 AS in_test FROM ($logs)"
    return run_sql(data_dir, sql).to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return load_logs_with_period(sample_dir)


@pytest.fixture(scope="module")
def lone_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("lone"), request_logs=[make_request(request_id=1)]
    )


@pytest.mark.parametrize("name", ML_QUERIES)
def test_schema_is_stable_for_edge_case_single_row_and_empty_inputs(
    spark, name, awkward_dir, lone_dir, empty_dir
):
    edge_case, single_row, empty = (
        QUERIES[name](spark, data_dir).toArrow()
        for data_dir in (awkward_dir, lone_dir, empty_dir)
    )
    assert edge_case.num_rows > 0 and single_row.num_rows <= 1 and empty.num_rows == 0
    assert_results_equal(single_row[:0], edge_case[:0])
    assert_results_equal(empty, edge_case[:0])


@pytest.mark.parametrize(
    "name",
    [
        "predict_output_tokens",
        "predict_quality",
        "predict_failures",
        "learn_prompt_categories",
    ],
)
def test_prediction_is_null_without_training_data(spark, name, lone_dir):
    ((request_id, _, prediction),) = values(QUERIES[name](spark, lone_dir))
    assert (request_id, prediction) == (1, None)


def test_classifier_predictions_match_logged_categories(spark, sample_dir, sample):
    predictions = sample.merge(
        to_pandas(estimates.learn_prompt_categories(spark, sample_dir))
    )
    with_text = predictions.dropna(subset="query_text")
    labelled = with_text[with_text.query_category.isin(CATEGORIES)]
    assert len(predictions) == len(sample)
    assert predictions.predicted_category.isna().equals(predictions.query_text.isna())
    assert with_text.confidence.between(0, 1).all()
    assert with_text.groupby("query_text").confidence.nunique().max() == 1
    assert (labelled.predicted_category == labelled.query_category).mean() >= 0.8


def test_reloaded_classifier_gives_same_predictions(spark, awkward_dir, tmp_path):
    logs_df = read_logs(spark, awkward_dir)
    model_path = str(tmp_path / "classifier")
    labelled_df = train_and_label(
        read_table(spark, awkward_dir, "prompt_pool"), logs_df, model_path
    )
    assert_results_equal(
        label_prompts(logs_df.drop("query_category"), PipelineModel.load(model_path)),
        labelled_df,
    )


def test_output_token_predictions_beat_median_baseline(spark, sample_dir, sample):
    eligible = sample[(sample.status == "success") & (sample.output_tokens >= 0)]
    result = to_pandas(estimates.predict_output_tokens(spark, sample_dir))
    baseline_mae = (
        (result.output_tokens - eligible[~eligible.in_test].output_tokens.median())
        .abs()
        .mean()
    )
    assert sorted(result.request_id) == sorted(eligible[eligible.in_test].request_id)
    assert (result.predicted_tokens >= 0).all()
    assert (
        result.output_tokens - result.predicted_tokens
    ).abs().mean() <= 0.9 * baseline_mae


def test_quality_predictions_beat_mean_baseline(spark, sample_dir, sample):
    eligible = sample[sample.status == "success"]
    result = to_pandas(estimates.predict_quality(spark, sample_dir))

    def rmse(prediction):
        return ((result.quality_score - prediction) ** 2).mean() ** 0.5

    assert sorted(result.request_id) == sorted(eligible[eligible.in_test].request_id)
    assert result.predicted_quality.between(1, 5).all()
    assert rmse(result.predicted_quality) <= 0.9 * rmse(
        eligible[~eligible.in_test].quality_score.mean()
    )


def test_failure_risk_meets_auc_and_calibration_thresholds(spark, sample_dir, sample):
    eligible = sample[
        sample.status.isin(["success", "error"]) & (sample.input_tokens > 0)
    ]
    result = to_pandas(estimates.predict_failures(spark, sample_dir))
    risk = result.failure_risk
    pairwise_diffs = np.subtract.outer(
        risk[result.failed].to_numpy(), risk[~result.failed].to_numpy()
    )
    assert sorted(result.request_id) == sorted(eligible[eligible.in_test].request_id)
    assert risk.between(0, 1).all()
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.6
    assert 0.5 <= risk.mean() / result.failed.mean() <= 2


@pytest.mark.parametrize(
    "predict",
    [
        predictors.predict_output_tokens,
        predictors.predict_quality,
        predictors.predict_failures,
    ],
)
def test_predictors_avoid_target_leakage_and_handle_unseen_values(
    spark, awkward_dir, predict
):
    unseen_features = dict(
        model="new", user_id="new", query_text=None, query_category=None
    )
    outcomes = dict(output_tokens=9, quality_score=1.0, cost=9.0, latency_ms=9)
    requests_df = make_request_logs_df(
        spark,
        [make_request(**unseen_features), make_request(**unseen_features, **outcomes)],
    )
    first, second = values(
        predict(split_by_time(read_logs(spark, awkward_dir)).training, requests_df)
    )
    assert first[-1] is not None and first[-1] == second[-1]


def test_forecast_beats_daily_average_baseline(spark, large_dir):
    logs = load_logs_with_period(large_dir)
    training = logs[~logs.in_test]
    training_days = (logs.usage_date.max() - logs.usage_date.min()).days - 13
    result = to_pandas(estimates.forecast_daily_spend(spark, large_dir))
    result = result.set_index(["model", "usage_date"], verify_integrity=True)
    actual = (
        logs.groupby(["model", "usage_date"])
        .cost.sum()
        .reindex(result.index, fill_value=0)
    )
    baseline_error = (
        actual.sub(training.groupby("model").cost.sum() / training_days, level="model")
        .abs()
        .sum()
    )
    assert len(result) == 14 * training.model.nunique()
    assert np.allclose(result.actual_cost, actual) and (result.forecast_cost >= 0).all()
    assert (result.forecast_cost - actual).abs().sum() <= 0.9 * baseline_error


def test_forecast_follows_weekly_seasonality_and_ignores_holdout_data(spark):
    def seasonal_cost(day):
        return 1.0 if day.weekday() < 5 else 0.25

    history = [
        make_request(timestamp=at(days=d), cost=seasonal_cost(at(days=d)))
        for d in range(42)
    ]
    retired = [
        make_request(model="retired", timestamp=at(days=d), cost=0.0) for d in range(7)
    ]
    holdout_spikes = [
        make_request(model=name, timestamp=at(days=55), cost=99.0)
        for name in ("big", "new")
    ]
    forecasts = to_records(
        forecast_daily_spend(
            make_request_logs_df(spark, history + retired + holdout_spikes)
        )
    )
    assert len(forecasts) == 28
    for row in forecasts:
        assert row["forecast_cost"] == approx(
            seasonal_cost(row["usage_date"]) * (row["model"] == "big")
        )


def test_forecast_uses_full_history(spark):
    rows = [
        make_request(model="seasonal", cost=1.0),
        make_request(timestamp=at(days=200)),
    ]
    assert (
        max(
            values(
                forecast_daily_spend(make_request_logs_df(spark, rows)), "forecast_cost"
            )
        )[0]
        > 0
    )


def test_user_segments_are_compact_and_converged(spark, sample_dir, sample):
    eligible = sample[sample.query_category.isin(CATEGORIES)]
    profiles = pd.crosstab(eligible.user_id, eligible.query_category, normalize="index")
    result = (
        to_pandas(estimates.user_segments(spark, sample_dir))
        .set_index("user_id")
        .sort_index()
    )
    centroids = profiles.groupby(result.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result.row_count.to_dict() == eligible.user_id.value_counts().to_dict()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.segment]
    )
    assert (result.distance <= distances.min(axis=1) + 1e-6).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_router_selects_cheapest_capable_model_per_category(spark):
    strong_categories = {
        "big": CATEGORIES,
        "small": ["translation"],
        "retired": CATEGORIES,
    }
    prices = {"big": 1.0, "small": 0.1, "retired": 0.01}
    training = [
        make_request(
            model=model,
            timestamp=at(days=0 if model == "retired" else 60),
            query_category=category,
            cost=prices[model],
            quality_score=5.0 if category in strong_categories[model] else 1.0,
        )
        for model in prices
        for category in ("translation", "analysis")
    ] * 200
    requests = [
        make_request(
            request_id=1, query_category=None, query_text="Translate this", cost=2.0
        ),
        make_request(request_id=2, query_category="analysis", cost=2.0),
        make_request(
            request_id=3, query_category="translation", model="unheard of", cost=0.3
        ),
        make_request(request_id=4, query_category="analysis", model="small", cost=0.1),
    ]
    routed_df = route_requests(
        make_request_logs_df(spark, training), make_request_logs_df(spark, requests)
    )
    assert values(routed_df, "request_id", "routed_model", "estimated_savings") == [
        (1, "small", approx(1.8)),
        (2, "big", 0),
        (3, "small", approx(0.2)),
        (4, "big", approx(-0.9)),
    ]


def test_router_uses_prompt_text_and_falls_back_to_highest_probability_model(spark):
    good_rating_counts = {
        "List the fruit": {"big": 10, "small": 10},
        "Prove the lemma": {"big": 10, "small": 3},
        "Settle the conjecture": {"big": 5, "small": 0},
    }
    training = [
        make_request(
            model=model,
            query_text=text,
            cost=1.0 if model == "big" else 0.1,
            quality_score=5.0 if i < good_count else 1.0,
        )
        for text, counts_by_model in good_rating_counts.items()
        for model, good_count in counts_by_model.items()
        for i in range(10)
    ] * 50
    requests = [
        make_request(request_id=n, query_text=text)
        for n, text in enumerate(good_rating_counts)
    ]
    routed_df = route_requests(
        make_request_logs_df(spark, training), make_request_logs_df(spark, requests)
    )
    routes = values(routed_df, "request_id", "routed_model", "routed_chance")
    assert [(model, probability >= 0.9) for _, model, probability in routes] == [
        ("small", True),
        ("big", True),
        ("big", False),
    ]


def test_router_probabilities_are_calibrated_on_holdout(spark, sample_dir, sample):
    routed = to_pandas(estimates.learn_model_router(spark, sample_dir))
    rated = routed.merge(sample[sample.status == "success"], on="request_id")
    rated = rated.dropna(subset=["quality_score", "current_chance"])
    is_good = rated.quality_score >= 3.5
    is_confident = rated.current_chance >= 0.9
    assert sorted(routed.request_id) == sorted(sample[sample.in_test].request_id)
    assert rated.current_chance.mean() == approx(is_good.mean(), abs=0.04)
    assert is_good[is_confident].mean() >= 0.9
    assert (routed.routed_chance >= 0.9).mean() >= 0.95
    assert (rated.routed_chance >= rated.current_chance.clip(upper=0.9)).all()
    assert 0.2 <= routed.estimated_savings.sum() / routed.cost.sum() < 1


def test_routing_improves_quality_and_reduces_cost_in_trials(spark, large_dir):
    trials = to_pandas(estimates.router_trial_results(spark, large_dir))
    current_share, routed_share = (
        np.average(trials[f"{variant}_good_share"], weights=trials.request_count)
        for variant in ("current", "routed")
    )
    assert routed_share > current_share and trials.savings.sum() > 0


def test_distinguishes_rare_models_with_high_cardinality_user_agents(spark):
    common_rows = [
        make_request(
            user_agent=f"agent {i % 5000}", status="success" if i % 7 else "error"
        )
        for i in range(150_000)
    ]
    rare_rows = [
        make_request(model=model, status=status, user_agent=f"agent {i}")
        for i in range(25)
        for model, status in (("broken", "error"), ("sound", "success"))
    ]
    risks_df = predictors.predict_failures(
        make_request_logs_df(spark, common_rows + rare_rows),
        make_request_logs_df(spark, rare_rows[:2]),
    )
    risk_by_label = dict(values(risks_df, "failed", "failure_risk"))
    assert risk_by_label[True] > 0.8 and risk_by_label[False] < 1 / 7


def test_discovers_rare_topic_in_large_vocabulary(spark):
    rng = np.random.default_rng(0)
    noise_words = ["".join(rng.choice(list("kmnpqz"), 8)) for _ in range(6000)]
    topic_words = ["harbour", "ferry", "timetable", "tide", "jetty"]
    texts = [" ".join(rng.choice(noise_words, 6)) for _ in range(4950)]
    texts += [
        " ".join([*rng.choice(topic_words, 3, False), *rng.choice(noise_words, 3)])
        for _ in range(50)
    ]
    rows = [make_request(query_text=text) for text in [*texts, "And so?", "Xylophones"]]
    topics = to_records(discover_topics(make_request_logs_df(spark, rows), topics=20))
    matching_topics = [
        row for row in topics if set(row["topic"].split()) <= set(topic_words)
    ]
    assert sum(row["request_count"] for row in matching_topics) >= 40
    assert [
        row["request_count"] for row in topics if row["topic"] == UNNAMED_TOPIC_LABEL
    ] == [2]


def test_separates_synthetic_topics(spark):
    cost_by_topic = {"harbour ferry timetable": 2.0, "garden seeds compost": 1.0}
    rows = [
        make_request(query_text=f"Any {topic} tips, number {i}?", cost=cost)
        for topic, cost in cost_by_topic.items()
        for i in range(20)
    ]
    topics_df = discover_topics(
        make_request_logs_df(spark, [*rows, make_request(query_text="fix the ferry")]),
        topics=2,
    )
    assert [
        (position, set(name.split()), cost)
        for position, name, cost in values(topics_df, "position", "topic", "total_cost")
    ] == [
        (1, {"harbour", "ferry", "timetable"}, 40.0),
        (2, {"garden", "seeds", "compost"}, 20.0),
    ]


def test_topics_cover_all_general_qa_requests(spark, sample_dir):
    totals_sql = (
        "SELECT count(*), sum(cost) FROM ($featured) WHERE category = 'general_qa'"
    )
    topics = to_pandas(estimates.discover_prompt_topics(spark, sample_dir))
    (expected,) = values(run_sql(sample_dir, totals_sql))
    assert (topics.request_count.sum(), topics.total_cost.sum()) == approx(expected)
    assert len(topics) >= 10
