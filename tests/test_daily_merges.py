"""Tests that daily merges are order-independent, idempotent and recoverable after a crash."""

from contextlib import contextmanager
from datetime import date

import pytest

from gatemeter.jobs.daily_exports import DailyCosts, RequestTable
from gatemeter.jobs.late_telemetry import OutcomeTable
from gatemeter.sources import layered_table
from gatemeter.sources.dated_table import DatePartitionedTable
from tests.support import (
    assert_rows_equal,
    at,
    with_read_counter,
    make_raw_entry,
    make_df,
    make_request_logs_df,
    report,
    make_request,
    values,
)
from tests.test_plans import get_executed_plan

pytestmark = pytest.mark.usefixtures("unsplit")

DAY_1, DAY_2, DAY_3, DAY_4, DAY_5 = (date(2025, 3, number) for number in range(1, 6))
MERGE_ORDERS = [[DAY_3, DAY_4, DAY_5], [DAY_5, DAY_3, DAY_5, DAY_4, DAY_3]]

# Request 1 moves from day 1 to day 2. Request 3 is inserted and then corrected twice.
RAW_ENTRIES = [
    make_raw_entry(10, 3, at(days=2), cost=1.0),
    make_raw_entry(10, 3, at(days=2), cost=1.0),
    make_raw_entry(11, 1, at(days=3), timestamp=at(days=1).isoformat(), cost=2.0),
    make_raw_entry(12, 3, at(days=3), cost=3.0, model="mid"),
    make_raw_entry(
        14, 3, at(days=4), timestamp=at(days=3).isoformat(), cost=4.0, model="small"
    ),
    make_raw_entry(13, 3, at(days=4), cost=5.0),
    make_raw_entry(15, 2, at(days=4), cost=None),
]
EXPECTED_COSTS = [(DAY_2, "big", 1, 2.0, 150), (DAY_4, "small", 1, 4.0, 150)]
EXPECTED_REQUESTS = [
    (1, at(days=1), 2.0, None, "kept prompt", "updated"),
    (2, at(), 0.01, None, "hello", "kept"),
    (3, at(days=3), 4.0, None, None, "inserted"),
]
TELEMETRY_REPORTS = [
    report(1, 1, at(days=2), quality_score=3.0),
    report(2, 1, at(days=3), quality_score=9.0),
    report(2, 1, at(days=3), quality_score=9.0),
    report(3, 3, at(days=3)),
    report(4, 3, at(days=4), latency_ms=None, status="error"),
    report(5, 99, at(days=4)),
]
EXPECTED_OUTCOMES = [
    (1, at(days=3), 500, "success", 5.0, 2),
    (2, None, None, None, None, 0),
    (3, at(days=4), None, "error", None, 2),
]


@contextmanager
def stopped_while_replacing(table):
    """Simulate a worst-case crash during a write to ``table``.

    A date-partitioned table loses its old partitions. A layered table is left with a partially
    written metadata file.
    """
    original_replace = DatePartitionedTable.replace
    original_write_note = layered_table.write_note

    def drop_partitions_and_fail(self, rows, dates):
        if self.path != table.path:
            return original_replace(self, rows, dates)
        original_replace(self, rows.limit(0), dates)
        raise InterruptedError

    def write_partial_metadata_and_fail(spark, location, text):
        if not location.startswith(table.path):
            return original_write_note(spark, location, text)
        original_write_note(spark, location, text[: len(text) // 2])
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatePartitionedTable, "replace", drop_partitions_and_fail)
        patch.setattr(layered_table, "write_note", write_partial_metadata_and_fail)
        yield


@pytest.fixture
def raw(spark):
    return make_df(spark, "raw_logs", RAW_ENTRIES)


@pytest.fixture
def telemetry(spark):
    return make_df(spark, "request_telemetry", TELEMETRY_REPORTS)


def create_request_table(spark, base_dir):
    initial_rows = [
        make_request(request_id=1, user_agent="kit", query_text="kept prompt"),
        make_request(request_id=2),
    ]
    table = RequestTable(spark, str(base_dir))
    table.start(make_request_logs_df(spark, initial_rows))
    return table


def create_outcome_table(raw_df, base_dir):
    table = OutcomeTable(raw_df.sparkSession, str(base_dir))
    table.start(raw_df)
    return table


def assert_final_requests(table):
    columns = ("request_id", "timestamp", "cost", "user_agent", "query_text", "outcome")
    assert_rows_equal(table.read().select(*columns), EXPECTED_REQUESTS)


@pytest.mark.parametrize("days", MERGE_ORDERS)
def test_request_merge_is_order_independent(spark, raw, tmp_path, days):
    for day in days:
        create_request_table(spark, tmp_path).merge_export(raw, day)
    table = create_request_table(spark, tmp_path)
    assert_final_requests(table)
    assert values(spark.read.parquet(table.quarantine_path), "entry_id") == [(15,)]


@pytest.mark.parametrize("days_after_stop", [[DAY_4, DAY_5], [DAY_5, DAY_4]])
def test_request_merge_recovers_from_crash(spark, raw, tmp_path, days_after_stop):
    table = create_request_table(spark, tmp_path)
    table.merge_export(raw, DAY_3)
    with stopped_while_replacing(table.table):
        table.merge_export(raw, DAY_4)
    for day in days_after_stop:
        create_request_table(spark, tmp_path).merge_export(raw, day)
    assert_final_requests(table)


@pytest.mark.parametrize("days", MERGE_ORDERS)
def test_cost_merge_is_order_independent(spark, raw, tmp_path, days):
    costs = DailyCosts(spark, str(tmp_path))
    for day in days:
        costs.merge_export(raw, day)
    assert_rows_equal(costs.read(), EXPECTED_COSTS)
    assert spark.read.parquet(costs.costs.path).count() == len(EXPECTED_COSTS)


@pytest.mark.parametrize("stopped_table", ["charges", "costs"])
@pytest.mark.parametrize("days_before_stop", [0, 1])
def test_cost_merge_recovers_from_crash(
    spark, raw, tmp_path, stopped_table, days_before_stop
):
    days = [DAY_4, DAY_5, DAY_3]
    costs = DailyCosts(spark, str(tmp_path))
    for day in days[:days_before_stop]:
        costs.merge_export(raw, day)
    with stopped_while_replacing(getattr(costs, stopped_table)):
        costs.merge_export(raw, days[days_before_stop])
    for day in days[days_before_stop:]:
        DailyCosts(spark, str(tmp_path)).merge_export(raw, day)
    assert_rows_equal(costs.read(), EXPECTED_COSTS)


def test_merge_rewrites_only_affected_partitions(spark, raw, tmp_path):
    def list_partition_files(day):
        return set(tmp_path.glob(f"daily_costs/usage_date={day}/*.parquet"))

    costs = DailyCosts(spark, str(tmp_path))
    costs.merge_export(raw, DAY_4)
    unaffected_files = list_partition_files(DAY_2)
    affected_files = list_partition_files(DAY_4)
    costs.merge_export(raw, DAY_5)
    assert unaffected_files and list_partition_files(DAY_2) == unaffected_files
    assert list_partition_files(DAY_4).isdisjoint(affected_files)


@pytest.mark.parametrize("days", MERGE_ORDERS)
def test_outcome_merge_is_order_independent(spark, raw, telemetry, tmp_path, days):
    for day in days:
        create_outcome_table(raw, tmp_path).merge_reports(telemetry, day)
    table = create_outcome_table(raw, tmp_path)
    assert_rows_equal(table.read(), EXPECTED_OUTCOMES)
    assert values(table.unknown_reports(), "report_id") == [(5,)]


def test_early_report_is_applied_when_request_arrives(spark, raw, telemetry, tmp_path):
    table = create_outcome_table(raw, tmp_path)
    table.merge_reports(telemetry, DAY_5)
    table.add_requests(
        make_df(spark, "raw_logs", [*RAW_ENTRIES, make_raw_entry(16, 99, at(days=4))]),
        DAY_5,
    )
    for _ in ("without a replay", "with one"):
        counts = values(table.read(), "request_id", "report_count")
        assert counts == [(1, 0), (2, 0), (3, 1), (99, 1)]
        assert table.unknown_reports().isEmpty()
        table.merge_reports(telemetry, DAY_5)


def test_outcome_merge_recovers_from_crash(raw, telemetry, tmp_path):
    table = create_outcome_table(raw, tmp_path)
    table.merge_reports(telemetry, DAY_3)
    with stopped_while_replacing(table.table):
        table.merge_reports(telemetry, DAY_4)
    for day in (DAY_4, DAY_5):
        create_outcome_table(raw, tmp_path).merge_reports(telemetry, day)
    assert_rows_equal(table.read(), EXPECTED_OUTCOMES)


@pytest.mark.parametrize("history", [2_000, 20_000])
def test_merge_shuffle_and_write_volume_is_independent_of_table_size(
    spark, raw, tmp_path, history
):
    initial_rows = [
        make_request(request_id=n, timestamp=at(days=n % 20)) for n in range(1, history)
    ]
    requests = RequestTable(spark, str(tmp_path))
    requests.start(make_request_logs_df(spark, initial_rows))
    files_before = set(tmp_path.glob("requests/**/*.parquet"))
    assert requests.table.look_up(raw, []).count() == 3

    requests.merge_export(raw, DAY_4)
    files_after = set(tmp_path.glob("requests/**/*.parquet"))
    new_files = files_after - files_before
    assert files_before <= files_after
    assert len({file.parent for file in new_files}) == len(new_files)
    assert spark.read.parquet(*map(str, new_files)).count() == 4
    assert requests.read().count() == len(initial_rows)


def test_partitions_over_layer_limit_are_compacted_without_changing_data(
    spark, raw, tmp_path, monkeypatch
):
    monkeypatch.setattr(layered_table, "MOST_LAYERS_PER_DATE", 1)
    costs = DailyCosts(spark, str(tmp_path))
    for day in (DAY_3, DAY_4, DAY_5):
        create_request_table(spark, tmp_path).merge_export(raw, day)
        costs.merge_export(raw, day)
    requests = create_request_table(spark, tmp_path)
    assert_final_requests(requests)
    assert_rows_equal(costs.read(), EXPECTED_COSTS)
    unused_dirs = requests.table.unused_folders()
    active_dirs = {
        f.replace(":///", ":/").rpartition("/")[0] for f in requests.read().inputFiles()
    }
    assert unused_dirs and active_dirs.isdisjoint(unused_dirs)


def test_merge_scans_raw_log_once(spark, raw, tmp_path):
    instrumented_df, read_count = with_read_counter(raw)
    create_request_table(spark, tmp_path).merge_export(instrumented_df, DAY_5)
    assert read_count.value == len(RAW_ENTRIES)


def test_merge_fetches_full_rows_only_to_preserve_existing_values(
    spark, raw, tmp_path, monkeypatch
):
    original_look_up = layered_table.LayeredTable.look_up
    full_row_lookups = []

    def look_up_spy(self, keys, columns, dates=None):
        if "query_text" in columns:
            full_row_lookups.append((values(keys, "request_id"), list(dates)))
        return original_look_up(self, keys, columns, dates)

    monkeypatch.setattr(layered_table.LayeredTable, "look_up", look_up_spy)
    table = create_request_table(spark, tmp_path)
    for day in (DAY_3, DAY_4):
        table.merge_export(raw, day)
    assert full_row_lookups == [([], []), ([(1,)], [str(DAY_1)])]


def test_corrections_with_null_or_duplicate_keys_preserve_stored_and_telemetry_values(
    spark, tmp_path
):
    initial_rows = [make_request(request_id=n) for n in (1, 1, 2, 2, None)]
    entries = [
        make_raw_entry(1, 3, at(days=2)),
        make_raw_entry(None, 4, at(days=2)),
        make_raw_entry(2, None, at(days=2)),
    ]
    entries += [make_raw_entry(n + 10, n, at(days=3), cost=2.0) for n in (1, 1, 3, 4)]
    entries += [
        make_raw_entry(3, None, at(days=3), cost=3.0),
        *[make_raw_entry(4, 2, at(days=3), model=None)] * 2,
    ]
    raw_df = make_df(spark, "raw_logs", entries)
    telemetry_df = make_df(
        spark, "request_telemetry", [report(None, 3, at(days=2), latency_ms=7)]
    )
    table = RequestTable(spark, str(tmp_path))
    table.start(make_request_logs_df(spark, initial_rows))
    table.merge_export(raw_df, DAY_3, telemetry_df)
    for day in (DAY_4, DAY_5):
        table.merge_export(raw_df, day)
    assert_rows_equal(
        table.read().select(
            "request_id", "cost", "query_text", "latency_ms", "outcome"
        ),
        [
            (1, 2.0, "hello", 500, "updated"),
            (2, 0.01, "hello", 500, "kept"),
            (2, 0.01, "hello", 500, "kept"),
            (3, 2.0, None, 7, "inserted"),
            (4, 2.0, None, None, "inserted"),
            (None, 0.01, "hello", 500, "kept"),
            (None, 0.01, None, None, "inserted"),
            (None, 3.0, None, None, "inserted"),
        ],
    )
    assert values(spark.read.parquet(table.quarantine_path), "entry_id") == [(4,), (4,)]


def test_merge_scans_telemetry_once_and_reuses_key_filter(
    spark, raw, telemetry, tmp_path, monkeypatch
):
    table = create_request_table(spark, tmp_path)
    table.merge_export(
        raw, DAY_5, make_df(spark, "request_telemetry", [report(6, 7, at(days=4))])
    )
    original_checkpoint = type(raw).checkpoint
    plans = []

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(get_executed_plan(df))
        return checkpointed_df

    monkeypatch.setattr(type(raw), "checkpoint", checkpoint_spy)
    instrumented_df, read_count = with_read_counter(telemetry)
    table.merge_export(raw, DAY_4, instrumented_df)
    assert read_count.value == len(TELEMETRY_REPORTS)
    assert sum(plan.count("partial_bit_or") for plan in plans) == 1


@pytest.mark.parametrize(
    "days", [[DAY_3, DAY_4, DAY_5], [DAY_4, DAY_3, DAY_4, DAY_5, DAY_3]]
)
def test_merge_applies_latest_of_multiple_early_reports(spark, tmp_path, days):
    reports = [
        report(1, 7, at(days=2)),
        *[report(2, 7, at(days=3), latency_ms=None)] * 2,
    ]
    telemetry_df = make_df(
        spark, "request_telemetry", [*reports, report(3, None, at(days=3))]
    )
    raw_df = make_df(spark, "raw_logs", [make_raw_entry(1, 7, at(days=4))])
    table = create_request_table(spark, tmp_path)
    for day in days:
        table.merge_export(raw_df, day, telemetry_df)
    assert_rows_equal(
        table.read().select("request_id", "latency_ms", "status"),
        [(1, 500, "success"), (2, 500, "success"), (7, None, "success")],
    )
