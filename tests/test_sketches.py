"""Test approximate and sampled reports against exact results."""

import math
from collections import Counter, defaultdict

import pytest

from gatemeter.operators.sampling import sample_unrated
from gatemeter.plans import prompts, quality, spend, traffic
from gatemeter.sources.tables import read_logs
from tests.support import is_within_sampling_error, to_records, run_sql, values


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def select_from_logs(data_dir, columns, condition="true"):
    return values(run_sql(data_dir, f"SELECT {columns} FROM ($logs) WHERE {condition}"))


def test_approx_cost_quantiles_are_within_rank_error_tolerance(spark, folder):
    costs_by_model = defaultdict(list)
    for model, cost in select_from_logs(folder, "model, cost", "cost IS NOT NULL"):
        costs_by_model[model].append(cost)
        costs_by_model[None].append(cost)
    approx_rows = values(spend.approx_cost_quantiles(spark, folder))
    assert {row[:2] for row in approx_rows} == {
        (model, len(costs)) for model, costs in costs_by_model.items()
    }
    for model, count, *estimates in approx_rows:
        sorted_costs = sorted(costs_by_model[model])
        assert estimates == sorted(estimates)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((p - 0.001) * count), 1)
            max_rank = min(math.ceil((p + 0.001) * count) + 1, count)
            assert sorted_costs[min_rank - 1] <= estimate <= sorted_costs[max_rank - 1]


def test_approx_active_users_are_within_five_percent(spark, folder):
    users = defaultdict(list)
    for model, day, user in select_from_logs(folder, "model, usage_date, user_id"):
        users[model, day.toordinal()].append(user)
    approx_rows = to_records(traffic.approx_active_users(spark, folder))
    assert len(approx_rows) == len(users)
    for row in approx_rows:
        model, day = row["model"], row["usage_date"].toordinal()
        assert row["row_count"] == len(users[model, day])
        for window_days in (1, 7, 30):
            exact_count = len(
                {
                    u
                    for offset in range(window_days)
                    for u in users.get((model, day - offset), [])
                }
            )
            assert abs(row[f"users_{window_days}d"] - exact_count) <= 0.05 * exact_count


def test_approx_frequent_prompts_match_exact_counts(spark, folder):
    counts = Counter(
        text
        for (text,) in select_from_logs(folder, "query_text", "query_text IS NOT NULL")
    )
    threshold = 0.002 * counts.total()
    expected = {text: count for text, count in counts.items() if count > threshold}
    assert dict(values(prompts.approx_frequent_prompts(spark, folder))) == expected


def test_review_sample_is_uniform_within_strata(spark, folder):
    eligibility_filter = """status = 'success' AND quality_score IS NULL
        AND query_text IS NOT NULL AND query_category IS NOT NULL"""
    strata = defaultdict(list)
    samples = defaultdict(list)
    for *stratum, _, request_id in sorted(
        select_from_logs(
            folder, "model, query_category, timestamp, request_id", eligibility_filter
        )
    ):
        strata[tuple(stratum)].append(request_id)
    for request_id, *stratum, size, weight in values(
        quality.review_sample(spark, folder)
    ):
        assert size == len(strata[tuple(stratum)]) and weight == size / min(size, 20)
        samples[tuple(stratum)].append(request_id)

    older_count, expected_older_count = 0, 0
    for stratum, request_ids in strata.items():
        sampled_ids = samples[stratum]
        older_half = request_ids[: len(request_ids) // 2]
        assert (
            len(sampled_ids)
            == len(set(sampled_ids) & set(request_ids))
            == min(len(request_ids), 20)
        )
        older_count += len(set(sampled_ids) & set(older_half))
        expected_older_count += len(sampled_ids) * len(older_half) / len(request_ids)
    assert is_within_sampling_error(older_count, expected_older_count)


def test_sample_depends_on_seed_but_not_partitioning(spark, sample_dir):
    logs_df = read_logs(spark, sample_dir)
    sample = values(sample_unrated(logs_df))
    assert values(sample_unrated(logs_df.repartition(7))) == sample
    assert values(sample_unrated(logs_df, seed=1)) != sample
