"""Tests for the command-line interface."""

import pytest

from gatemeter.cli import main
from gatemeter.jobs.daily_exports import DailyCosts, RequestTable
from gatemeter.jobs.late_telemetry import OutcomeTable
from gatemeter.plans import get_query_registry
from tests.support import (
    assert_results_equal,
    make_raw_entry,
    report,
    make_request,
    run_reference_sql,
    values,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("unsplit")


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("data"),
        request_logs=[
            make_request(request_id=1, cost=2.0),
            make_request(request_id=2, model="small"),
        ],
        raw_logs=[make_raw_entry(1, 3)],
        request_telemetry=[report(1, 3)],
        prompt_pool=[
            {"query_id": 1, "query_text": "Draft it", "query_category": "writing"}
        ],
        prompt_templates=[
            {"template_id": 1, "category": "writing", "template_text": "Draft it"}
        ],
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_query_registry())
    assert all(line.endswith(".") for line in lines)


def test_query_prints_or_writes_result(spark, data, tmp_path, capsys):
    main(["query", "cost_by_model", "--data", data])
    assert "small" in capsys.readouterr().out
    output_dir = str(tmp_path / "costs")
    main(["query", "cost_by_model", "--data", data, "--output", output_dir])
    assert_results_equal(
        spark.read.parquet(output_dir), run_reference_sql(data, "cost_by_model")
    )


@pytest.mark.parametrize(("command", "rows"), [("analyse", 1), ("publish", 2)])
def test_tables_are_published_to_selected_environment(
    spark, data, tmp_path, command, rows
):
    main([command, "--data", data, "--environment", "acc", "--location", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/usage_acc/llm_request_logs").count() == rows


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("merge-export", RequestTable, 3),
        ("merge-costs", DailyCosts, 1),
        ("merge-telemetry", OutcomeTable, 1),
        ("nightly", RequestTable, 3),
    ],
)
def test_daily_commands_merge_requested_day(
    spark, data, tmp_path, command, table, rows
):
    main([command, "--data", data, "--folder", str(tmp_path), "--day", "2025-03-01"])
    assert table(spark, str(tmp_path)).read().count() == rows


def test_budget_alerts_stream_uses_budget_option(spark, data, tmp_path, capsys):
    for budget, expect_alert in (("2", True), ("3", False)):
        output_dir = str(tmp_path / budget)
        main(
            [
                "stream",
                "budget-alerts",
                "--data",
                data,
                "--folder",
                output_dir,
                "--budget",
                budget,
            ]
        )
        assert ("ann" in capsys.readouterr().out) == expect_alert


def test_chargeback_writes_statements(spark, data, tmp_path):
    main(["chargeback", "--data", data, "--folder", str(tmp_path)])
    assert values(spark.read.parquet(f"{tmp_path}/statements"), "charge_count") == [
        (3,)
    ]


def test_time_layout_option_applies_to_batch_run_and_quarantine_recovery(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        raw_logs=[
            make_raw_entry(1, 1, timestamp="2025.03.01"),
            make_raw_entry(2, 2, timestamp="soon"),
        ],
        prompt_templates=[
            {"template_id": 1, "category": "writing", "template_text": "Draft it"}
        ],
    )
    output_dir = str(tmp_path / "tables")
    format_args = ["--time-layout", "YYYY.MM.DD"]
    main(["analyse", "--data", data_dir, "--location", output_dir, *format_args])
    assert spark.table("usage_dev.llm_request_logs").count() == 1
    main(["stream", "entries", "--data", data_dir, "--folder", output_dir])
    main(["recover", "--data", data_dir, "--folder", output_dir, *format_args])
    assert values(spark.read.parquet(f"{output_dir}/entries"), "entry_id") == [(1,)]


def test_label_reuses_saved_classifier_without_prompt_pool(spark, data, tmp_path):
    new_data_dir = write_tables(
        tmp_path / "later", request_logs=[make_request(request_id=9)]
    )
    for data_dir, output_dir in (
        (data, tmp_path / "first"),
        (new_data_dir, tmp_path / "second"),
    ):
        main(
            [
                "label",
                "--data",
                data_dir,
                f"--classifier={tmp_path}/model",
                f"--output={output_dir}",
            ]
        )
    assert values(spark.read.parquet(str(output_dir))) == [(9, "writing", 1.0)]


def test_rejects_unknown_environment(data):
    with pytest.raises(SystemExit):
        main(["analyse", "--data", data, "--environment", "test"])
