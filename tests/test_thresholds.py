"""Test reports at and just beyond their thresholds, using small inputs and hand-computed results."""

from datetime import date

import pytest

from gatemeter.plans import get_query_registry
from tests.support import (
    NAN,
    assert_rows_equal,
    at,
    make_raw_entry,
    report,
    make_request,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("unsplit")

MARCH, APRIL, MAY, JUNE = (date(2025, month, 1) for month in (3, 4, 5, 6))


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, request_logs=(), **tables):
        data_dir = write_tables(tmp_path, request_logs=list(request_logs), **tables)
        return get_query_registry()[query_name](spark, data_dir)

    return run_query


def test_cost_cube_distinguishes_null_keys_from_subtotals(run):
    cube_df = run(
        "cost_cube",
        [make_request(cost=1.0), make_request(cost=NAN, status=None, user_id="bob")],
    )
    assert cube_df.count() == 12
    assert_rows_equal(
        cube_df.filter("rolled_up >= 6"),
        [
            (6, None, None, "success", 1, 1, 1.0, 150),
            (6, None, None, None, 1, 1, 0.0, 150),
            (7, None, None, None, 2, 2, 1.0, 300),
        ],
    )


def test_cost_outliers_differ_from_median_by_more_than_factor_of_five(run):
    costs = [0.99, 1.0, 5.0, 5.0, 25.0, 25.01]
    rows = [
        make_request(request_id=i, cost=cost, input_tokens=974)
        for i, cost in enumerate(costs)
    ]
    assert_rows_equal(
        run("cost_outliers", rows)["request_id", "direction"], [(0, "low"), (5, "high")]
    )


def test_daily_cost_trend_uses_seven_day_window_and_resets_month_to_date(run):
    rows = [
        make_request(timestamp=at(days=24), cost=1.0),
        make_request(timestamp=at(days=31), cost=2.0),
    ]
    trend_df = run("daily_cost_trend", rows)
    assert trend_df.count() == 8
    assert_rows_equal(
        trend_df.filter("usage_date >= '2025-03-31'"),
        [
            ("big", date(2025, 3, 31), 0, 0.0, 1.0, 1.0),
            ("big", APRIL, 1, 2.0, 2.0, 2.0),
        ],
    )


def test_cost_drivers_decompose_change_for_consecutive_months_only(run):
    rows = [make_request(cost=1.0), make_request(timestamp=at(days=92))]
    rows += [
        make_request(timestamp=at(days=31), cost=5.0, input_tokens=250)
        for _ in range(2)
    ]
    assert_rows_equal(
        run("monthly_cost_drivers", rows), [("big", APRIL, 1.0, 10.0, 1.0, 2.0, 6.0)]
    )


def test_swap_backtest_classifies_next_month_outcome(run):
    rows = [
        row
        for day, rating in ((0, 4.0), (31, 3.75), (61, 3.5), (92, 4.0))
        for row in (
            make_request(timestamp=at(days=day), cost=1.0),
            make_request(
                timestamp=at(days=day), cost=0.25, model="small", quality_score=rating
            ),
        )
    ]
    assert_rows_equal(
        run("swap_backtest", rows)["month_start", "next_quality_impact", "outcome"],
        [(MARCH, -0.25, "held"), (APRIL, -0.5, "failed"), (JUNE, None, "no_data")],
    )


def test_swap_is_safe_only_if_confidence_interval_is_within_tolerance(run):
    ratings = {"narrow": [3.85, 4.15], "wide": [3.84, 4.16], "single": [4.0]}
    rows = [make_request(cost=1.0), make_request(cost=1.0)]
    rows += [
        make_request(model=name, quality_score=r)
        for name in ratings
        for r in ratings[name]
    ]
    assert_rows_equal(
        run("swap_confidence", rows)["recommended_model", "margin", "is_safe"],
        [("narrow", 0.294, True), ("wide", 0.3136, False), ("single", None, False)],
    )


def test_token_adjusted_savings_are_negative_when_cost_per_token_is_higher(run):
    rows = [
        make_request(cost=1.0, input_tokens=950),
        make_request(model="short", cost=0.2, input_tokens=50),
        make_request(model="no tokens", cost=0.2, input_tokens=0, output_tokens=0),
    ]
    assert_rows_equal(
        run("token_adjusted_savings", rows).drop("category", "current_model"),
        [("short", 0.8, 1000, 2.0, -1.0), ("no tokens", 0.8, 1000, None, None)],
    )


def test_swap_savings_are_negative_for_user_with_low_cost_requests(run):
    rows = [
        make_request(cost=1.9),
        make_request(cost=0.1, user_id="bob"),
        make_request(cost=None, user_id="cy"),
    ]
    rows.append(make_request(model="small", cost=0.5))
    assert_rows_equal(
        run("user_swap_savings", rows),
        [("ann", 1, 1.9, 0.5, 1.4), ("bob", 1, 0.1, 0.5, -0.4)],
    )


def test_spend_spike_requires_three_recent_days_and_more_than_triple_baseline(run):
    final_spend_by_user = {
        "spike": (28, 3.01),
        "triple": (28, 3.0),
        "too late": (29, 9.0),
    }
    rows = [
        make_request(user_id=user, timestamp=at(days=day), cost=cost)
        for user, final_spend in final_spend_by_user.items()
        for day, cost in ((0, 1.0), (1, 1.0), (2, 1.0), final_spend)
    ]
    assert_rows_equal(
        run("user_spend_spikes", rows), [("spike", date(2025, 3, 29), 3.01, 3, 1.0)]
    )


def test_export_health_counts_late_and_early_entries_at_microsecond_precision(run):
    raw_entries = [
        make_raw_entry(1, 1),
        make_raw_entry(1, 1),
        make_raw_entry(4, 3, model=None),
    ]
    raw_entries.append(make_raw_entry(2, 1, timestamp=at(microseconds=-1).isoformat()))
    raw_entries.append(make_raw_entry(3, 2, timestamp=at(microseconds=1).isoformat()))
    assert_rows_equal(
        run("export_health", raw_logs=raw_entries), [(MARCH, 5, 4, 1, 1, 1, 1)]
    )


def test_status_conflict_requires_two_distinct_non_null_statuses(run):
    raw_entries = [
        make_raw_entry(1, 1),
        make_raw_entry(1, 1),
        make_raw_entry(2, 2),
        make_raw_entry(3, 3),
    ]
    reports = [report(1, 2), report(2, 2, status=None), report(5, 4), report(5, 4)]
    reports += [report(3, 3), report(4, 3, status="Success")]
    assert_rows_equal(
        run(
            "telemetry_reconciliation", raw_logs=raw_entries, request_telemetry=reports
        ),
        [(1, "no_report", 1, 0), (3, "status_conflict", 1, 2), (4, "no_entry", 0, 1)],
    )


def test_double_billing_requires_exact_timestamp_and_query_text_match(run):
    rows = [make_request(request_id=1, cost=1.0), make_request(request_id=2, cost=3.0)]
    rows += [
        make_request(timestamp=at(microseconds=1)),
        make_request(query_text="hello "),
    ]
    assert_rows_equal(
        run("double_billed_requests", rows), [(1, "ann", at(), "big", 2, 2.0)]
    )
