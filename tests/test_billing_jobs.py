"""Tests for the nightly job, monthly chargeback statements and quarantine recovery."""

import json
from collections import defaultdict
from datetime import UTC, date, datetime
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from gatemeter.functions.times import parse_timestamp_with_format
from gatemeter.jobs import chargeback
from gatemeter.jobs.entry_log import EntryLog
from gatemeter.jobs.nightly import NightlyUsage
from gatemeter.operators.efficiency import model_efficiency
from gatemeter.operators.swaps import opportunities
from gatemeter.plans import ingestion
from gatemeter.sources.dated_table import DatePartitionedTable
from gatemeter.sources.schemas import BASE_FIELDS, LOG_FIELDS, OUTCOME_FIELDS
from gatemeter.sources.tables import read_logs, read_table, table_path
from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    at,
    make_raw_entry,
    make_df,
    make_request_logs_df,
    to_records,
    report,
    make_request,
    run_sql,
    values,
    write_tables,
)
from tests.test_daily_merges import stopped_while_replacing

pytestmark = pytest.mark.usefixtures("unsplit")

MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))


def compute_expected_daily_report(spark, data_dir):
    requests = {
        row["request_id"]: row for row in to_records(run_sql(data_dir, "$logs"))
    }
    for row in to_records(run_sql(data_dir, "$latest_entries")):
        current = requests.setdefault(row["request_id"], dict.fromkeys(OUTCOME_FIELDS))
        current.update({name: row[name] for name in BASE_FIELDS})
    for row in to_records(run_sql(data_dir, "$latest_reports")):
        requests.get(row["request_id"], {}).update(
            {name: row[name] for name in OUTCOME_FIELDS}
        )
    rows_by_date_and_model = defaultdict(list)
    for row in [
        *requests.values(),
        *to_records(ingestion.load_log_records(spark, data_dir)),
    ]:
        rows_by_date_and_model[row["timestamp"].date(), row["model"]].append(row)

    for key, rows in rows_by_date_and_model.items():
        scored = [
            r
            for r in rows
            if r["status"] == "success" and r["quality_score"] is not None
        ]
        metrics = ("cost", "quality_score", "latency_ms")
        non_null_values = (
            [row[name] for row in scored if row[name] is not None] for name in metrics
        )
        tokens = sum(row["input_tokens"] + row["output_tokens"] for row in rows)
        cost = sum(row["cost"] or 0.0 for row in rows)
        yield *key, len(rows), cost, tokens, len(scored), *(
            fmean(v) if v else None for v in non_null_values
        )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_nightly_report_matches_full_recomputation(spark, data, request):
    data_dir = request.getfixturevalue(data)
    assert_rows_equal(
        ingestion.daily_usage_run(spark, data_dir),
        compute_expected_daily_report(spark, data_dir),
    )


def test_nightly_run_applies_early_telemetry_and_recovers_from_crash(spark, tmp_path):
    body = {
        name: make_request()[name]
        for name in ("user_id", "cost", "input_tokens", "output_tokens")
    }
    body |= {"timestamp": at().isoformat(), "model": "client"}
    data_dir = write_tables(
        tmp_path / "data",
        request_logs=[make_request(request_id=1, cost=1.0)],
        raw_logs=[
            make_raw_entry(1, 2, at(days=2), model="small"),
            make_raw_entry(2, 3, at(days=2), cost=None),
        ],
        request_telemetry=[
            report(1, 2, at(days=1)),
            report(2, 1, at(days=2), latency_ms=7),
        ],
        log_records=[
            {"record_id": 1, "body": json.dumps(body)},
            {"record_id": 2, "body": ""},
        ],
    )
    raw_df, telemetry_df = (
        read_table(spark, data_dir, name) for name in ("raw_logs", "request_telemetry")
    )
    job = NightlyUsage(spark, str(tmp_path / "state"))

    def run_job(day):
        job.start(read_logs(spark, data_dir), table_path(data_dir, "log_records"))
        job.run(raw_df, telemetry_df, [date(2025, 3, day)])

    run_job(2)
    with stopped_while_replacing(job.daily):
        run_job(3)
    run_job(3)
    assert_rows_equal(
        job.report(),
        [
            (MARCH, "big", 1, 1.0, 150, 1, 1.0, 4.0, 7.0),
            (MARCH, "client", 1, 0.01, 150, 0, None, None, None),
            (date(2025, 3, 3), "small", 1, 0.01, 150, 1, 0.01, 4.0, 500.0),
        ],
    )
    requests_df = job.requests.read().select(*LOG_FIELDS)
    assert values(requests_df, "total_tokens") == [(150,)] * 3
    assert_results_equal(
        spark.read.parquet(f"{job.folder}/model_efficiency"),
        model_efficiency(requests_df),
    )
    assert_results_equal(
        spark.read.parquet(f"{job.folder}/model_swaps"), opportunities(requests_df)
    )
    assert values(
        spark.read.parquet(f"{job.folder}/rejected_records"), "record_id"
    ) == [(2,)]
    assert values(spark.read.parquet(f"{job.folder}/quarantine"), "entry_id") == [(2,)]


def test_corrections_are_posted_once_in_arrival_month(spark, tmp_path):
    logs_df = make_request_logs_df(
        spark,
        [make_request(request_id=1, cost=5.0), make_request(request_id=2, cost=None)],
    )
    entries = [make_raw_entry(1, 1, at(days=31), user_id="bob", cost=3.0)] * 2
    entries += [
        make_raw_entry(2, 1, at(days=61), user_id="bob", cost=3.0),
        make_raw_entry(3, 3, at(days=61)),
    ]
    for received_entries in (entries[:2], entries, entries):
        statements_df = chargeback.issue_statements(
            logs_df, make_df(spark, "raw_logs", received_entries), str(tmp_path)
        )
    assert_rows_equal(
        statements_df,
        [
            ("ann", MARCH, 2, 5.0, 0, 0.0, 5.0),
            ("ann", APRIL, 0, 0.0, 1, -5.0, -5.0),
            ("bob", APRIL, 0, 0.0, 1, 3.0, 3.0),
            ("bob", MAY, 0, 0.0, 2, 0.0, 0.0),
            ("ann", MAY, 1, 0.01, 0, 0.0, 0.01),
        ],
    )
    april_ledger_df = spark.read.parquet(f"{tmp_path}/ledger/month_start={APRIL}")
    assert values(april_ledger_df, "request_id", "entry_id", "kind") == [
        (1, 1, chargeback.REBOOKING),
        (1, 1, chargeback.REVERSAL),
    ]


def test_no_statements_are_issued_when_ledger_reconciliation_fails(
    spark, tmp_path, monkeypatch
):
    original_bookings = chargeback.bookings
    monkeypatch.setattr(
        chargeback,
        "bookings",
        lambda *args: original_bookings(*args).filter("amount > 0"),
    )
    logs_df = make_request_logs_df(spark, [make_request(request_id=1)])
    raw_df = make_df(spark, "raw_logs", [make_raw_entry(1, 1)])
    with pytest.raises(ArithmeticError, match="ledger"):
        chargeback.issue_statements(logs_df, raw_df, str(tmp_path))
    assert not (tmp_path / "statements").exists()


def test_timestamp_format_is_parsed_strictly(spark):
    expected = {
        "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59, tzinfo=UTC),
        "01/02/0001 00:00": datetime(1, 2, 1, tzinfo=UTC),
    }
    invalid_inputs = [
        "29/02/2025 00:00",
        "01/01/0000 00:00",
        "01/01/2025 24:00",
        "1/01/2025 00:00",
    ]
    invalid_inputs += ["01/01/2025 00:00\n", " 01/01/2025 00:00", "01/01/2025 00:00:00"]
    invalid_inputs += ["0١/01/2025 00:00"]
    expected |= dict.fromkeys(invalid_inputs)
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    timestamp_col = parse_timestamp_with_format(col("text"), "DD/MM/YYYY hh:mm")
    assert dict(values(input_df.withColumn("instant", timestamp_col))) == expected
    with pytest.raises(ValueError, match="layout"):
        parse_timestamp_with_format(col("text"), "DD/MM")


def test_quarantine_recovery_is_retryable_and_leaves_other_entries_unchanged(
    spark, tmp_path, monkeypatch
):
    day_first_timestamp = "02/03/2025 10:30"
    rows = [make_raw_entry(1, 1), make_raw_entry(2, 2, timestamp=day_first_timestamp)]
    rows.append(make_raw_entry(3, 3, timestamp=day_first_timestamp, cost=None))
    raw_df = make_df(spark, "raw_logs", rows)
    entry_log = EntryLog(raw_df, str(tmp_path))
    entry_log.add(raw_df)
    entry_log.recover([])
    assert entry_log.quarantine.read().count() == 2

    with monkeypatch.context() as patch:
        patch.setattr(DatePartitionedTable, "rewrite", lambda *_: None)
        entry_log.recover(["DD/MM/YYYY hh:mm"])
    entry_log.recover(["DD/MM/YYYY hh:mm"])
    assert values(entry_log.entries.read(), "entry_id", "recovered") == [
        (1, False),
        (2, True),
    ]
    assert_results_equal(
        entry_log.quarantine.read().drop("export_date"), raw_df.filter("entry_id = 3")
    )
