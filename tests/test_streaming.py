"""Test streaming results across micro-batches, late data, restarts and batch replays."""

from dataclasses import replace
from datetime import date
from shutil import copytree

import pytest

from gatemeter.sources.tables import stream_table
from gatemeter.streaming import ingest, monitors
from tests.support import (
    append_parquet_file,
    assert_rows_equal,
    at,
    make_raw_entry,
    report,
    make_request,
    values,
    write_tables,
)

STREAMS = {
    "stream_ingest_logs": (ingest.ingest_entries, ["raw_logs"]),
    "stream_attach_telemetry": (
        ingest.match_telemetry,
        ["raw_logs", "request_telemetry"],
    ),
    "stream_hourly_costs": (monitors.hourly_costs, ["request_logs"]),
    "stream_model_health": (monitors.model_health, ["request_logs"]),
    "stream_budget_alerts": (monitors.budget_alerts, ["request_logs"]),
    "stream_opportunities": (monitors.swap_advice, ["request_logs"]),
}


class StreamHarness:
    """Append files to a source directory and restart a streaming job over it on each run."""

    def __init__(self, spark, folder, job_factory, tables):
        self.spark = spark
        self.build = job_factory
        self.tables = tables
        self.data = write_tables(folder / "data")
        self.output = str(folder / "output")

    def add(self, days_old=0, **tables):
        for table, rows in tables.items():
            append_parquet_file(self.data, table, rows, days_old)
        return self

    def job(self):
        input_streams = [
            stream_table(self.spark, self.data, name, 1) for name in self.tables
        ]
        return self.build(*input_streams, self.output)

    def run(self):
        return self.job().catch_up()

    def stop_after_saving(self):
        job = self.job()

        def save_and_fail(batch_df, batch_id):
            job.save(batch_df, batch_id)
            raise InterruptedError

        with pytest.raises(Exception, match="InterruptedError"):
            replace(job, save=save_and_fail).catch_up()


def test_category_spend_handles_batch_replay_and_malformed_records(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, monitors.category_spend, ["log_records"])
    # The second JSON payload is intentionally truncated.
    payloads = ['{"query_text": "fix it", "cost": 0.5}', '{"query_text": "fi']
    records = [
        {"record_id": record_id, "body": payload}
        for record_id, payload in enumerate(payloads)
    ]
    harness.add(log_records=records).run()
    harness.add(log_records=records).stop_after_saving()
    assert_rows_equal(harness.run(), [("code_debugging", 2, 1.0)])
    assert_rows_equal(
        harness.add(days_old=30, log_records=records).run(),
        [("code_debugging", 3, 1.5)],
    )


def test_invalid_entries_are_quarantined_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_ingest_logs"])
    rows = [make_raw_entry(1, 1), make_raw_entry(2, 2, model=None)]
    assert values(harness.add(raw_logs=rows).add(raw_logs=rows).run(), "entry_id") == [
        (1,)
    ]
    assert values(spark.read.parquet(f"{harness.output}/quarantine"), "entry_id") == [
        (2,)
    ]


def test_ingestion_ignores_uncommitted_files_from_interrupted_write(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", raw_logs=[make_raw_entry(1, 1)])

    def run_ingestion(output_name):
        raw_df = stream_table(spark, data_dir, "raw_logs")
        return ingest.ingest_entries(raw_df, str(tmp_path / output_name)).catch_up()

    run_ingestion("killed")
    copytree(
        tmp_path / "killed/entries", tmp_path / "resumed/entries/_temporary/0/task_0"
    )
    committer_version_key = "mapreduce.fileoutputcommitter.algorithm.version"
    spark.conf.set(committer_version_key, "1")
    try:
        assert values(run_ingestion("resumed"), "entry_id") == [(1,)]
    finally:
        spark.conf.unset(committer_version_key)


def test_telemetry_join_matches_across_midnight_in_either_arrival_order(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_attach_telemetry"])
    harness.add(
        raw_logs=[make_raw_entry(1, 1, at(minutes=-30))],
        request_telemetry=[
            report(3, 2, at(minutes=-5)),
            report(4, 2, at(minutes=-5, microseconds=-1)),
        ],
    )
    harness.add(
        raw_logs=[make_raw_entry(2, 2, at())],
        request_telemetry=[
            report(1, 1, at(minutes=30)),
            report(2, 1, at(minutes=30, microseconds=1)),
        ],
    )
    assert values(harness.run(), "entry_id", "report_id") == [(1, 1), (2, 3)]


def test_late_data_updates_and_retracts_budget_alert(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_budget_alerts"])

    def add_request_and_get_alerts(day, cost):
        harness.add(request_logs=[make_request(timestamp=at(days=day - 1), cost=cost)])
        return values(harness.run(), "crossed_on")

    assert add_request_and_get_alerts(31, 0.25) == [(date(2025, 3, 31),)]
    assert add_request_and_get_alerts(10, 0.25) == [(date(2025, 3, 10),)]
    assert add_request_and_get_alerts(1, -0.5) == []


def test_late_successful_requests_retract_outage(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_model_health"])
    rows_at_error_threshold = [make_request(status="error")] * 2 + [make_request()] * 8
    assert harness.add(request_logs=rows_at_error_threshold).run().count() == 3
    assert harness.add(request_logs=[make_request()]).run().isEmpty()


def test_watermark_evicts_old_windows_from_state_but_keeps_output_rows(spark, tmp_path):
    def build_watermarked_job(logs_df, folder):
        return monitors.hourly_costs(
            logs_df.withWatermark("timestamp", "1 day"), folder
        )

    harness = StreamHarness(spark, tmp_path, build_watermarked_job, ["request_logs"])
    job = harness.add(
        request_logs=[make_request(), make_request(timestamp=at(days=5))]
    ).job()
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    finally:
        query.stop()
    assert job.read().count() == 2


def test_swap_recommendation_is_retracted_without_restart(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, *STREAMS["stream_opportunities"])
    job = harness.add(
        request_logs=[make_request(), make_request(model="free", cost=0.0)]
    ).job()
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.read().count() == 1
        harness.add(
            request_logs=[make_request(model="free", cost=0.0, quality_score=1.0)]
        )
        query.processAllAvailable()
        assert job.read().isEmpty()
    finally:
        query.stop()
