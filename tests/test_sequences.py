"""Boundary condition tests for sessions, retries, caching, concurrency and bursts."""

from datetime import date

from gatemeter.operators import load, sequences
from tests.support import (
    assert_rows_equal,
    at,
    make_request_logs_df,
    make_request,
    values,
)

INFINITY = float("inf")


def test_session_continues_after_gap_of_exactly_30_minutes(spark):
    timestamps = [at(), at(), at(minutes=30), at(minutes=60, microseconds=1)]
    sessions_df = sequences.user_sessions(
        make_request_logs_df(spark, [make_request(timestamp=t) for t in timestamps])
    )
    assert set(values(sessions_df, "session_start", "session_end", "row_count")) == {
        (timestamps[0], timestamps[2], 3),
        (timestamps[3], timestamps[3], 1),
    }


def test_retry_storm_forms_single_chain_across_partitions(spark):
    failures = [make_request(request_id=i, status="error") for i in range(2000)]
    successes = [
        make_request(request_id=-1, timestamp=at(seconds=300), model="small"),
        make_request(request_id=-2, timestamp=at(seconds=301)),
    ]
    chains_df = sequences.retry_chains(
        make_request_logs_df(spark, failures + successes)
    )
    assert_rows_equal(chains_df, [(0, -1, "ann", 2001, 2, 20.01, True)])


def test_model_switches_break_timestamp_ties_by_request_id(spark):
    rows = [make_request(request_id=i, model="ab"[i % 2]) for i in range(2000)]
    switches_df = sequences.model_switches(make_request_logs_df(spark, rows))
    assert values(switches_df, "from_model", "switch_count") == [
        ("a", 1000),
        ("b", 999),
    ]


def test_cache_hit_refreshes_ttl_and_infinite_cost_miss_adds_no_savings(spark):
    rows = [
        make_request(timestamp=at(), cost=INFINITY),
        make_request(timestamp=at(hours=1), cost=1.0),
        make_request(timestamp=at(hours=25), cost=2.0),
        make_request(timestamp=at(hours=49, microseconds=1), cost=4.0),
    ]
    assert_rows_equal(
        sequences.prompt_cache_savings(make_request_logs_df(spark, rows)),
        [("big", 4, 2, INFINITY, 3.0)],
    )


def test_in_flight_interval_spans_midnight_and_excludes_end_time(spark):
    rows = [
        make_request(timestamp=at(seconds=-1), latency_ms=2000),
        make_request(timestamp=at(seconds=-1), latency_ms=1000),
        make_request(timestamp=at(), latency_ms=5000),
        make_request(timestamp=at(seconds=1), latency_ms=1),
    ]
    assert_rows_equal(
        load.peak_concurrency(make_request_logs_df(spark, rows)),
        [
            ("big", date(2025, 2, 28), 2, at(seconds=-1), 2),
            ("big", date(2025, 3, 1), 2, at(), 2),
        ],
    )


def test_token_peak_uses_sliding_window_with_exclusive_start(spark):
    rows = [
        make_request(timestamp=at(minutes=10, seconds=offset))
        for offset in (-30, -29, 30, 30)
    ]
    peaks_df = load.user_token_peaks(make_request_logs_df(spark, rows))
    assert_rows_equal(peaks_df, [("ann", 450, at(minutes=10, seconds=30), 3)])
