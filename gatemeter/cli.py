"""Command-line interface for named queries, batch jobs, daily merges and streaming jobs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from gatemeter.functions.draws import DEFAULT_SEED
from gatemeter.jobs.chargeback import issue_statements
from gatemeter.jobs.daily_exports import DailyCosts, RequestTable
from gatemeter.jobs.entry_log import EntryLog
from gatemeter.jobs.late_telemetry import OutcomeTable
from gatemeter.jobs.nightly import NightlyUsage
from gatemeter.jobs.publishing import publish_insights, publish_request_log
from gatemeter.jobs.settings import ENVIRONMENTS, Settings
from gatemeter.jobs.usage_analysis import run_usage_analysis
from gatemeter.learning.prompt_classifier import label_prompts, train_and_label
from gatemeter.plans import get_query_registry
from gatemeter.session import start_session
from gatemeter.sources.files import path_exists
from gatemeter.sources.request_log import load_logs
from gatemeter.sources.tables import (
    register_table,
    read_with_inferred_schema,
    read_logs,
    read_table,
    stream_table,
    table_path,
)
from gatemeter.streaming import ingest, monitors

# Maps each stream name to its job factory and input tables.
STREAMS = {
    "entries": (ingest.ingest_entries, ["raw_logs"]),
    "matches": (ingest.match_telemetry, ["raw_logs", "request_telemetry"]),
    "hourly-costs": (monitors.hourly_costs, ["request_logs"]),
    "model-health": (monitors.model_health, ["request_logs"]),
    "budget-alerts": (monitors.budget_alerts, ["request_logs"]),
    "swap-advice": (monitors.swap_advice, ["request_logs"]),
    "category-spend": (monitors.category_spend, ["log_records"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_query_registry().items():
            print(f"{name:28}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gatemeter").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or start_session(), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a named query's first rows, or write the full result to Parquet."""
    result = get_query_registry()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _run_analysis(spark: SparkSession, options: argparse.Namespace) -> None:
    """Enrich a raw export and save the request log, reports and model swap recommendations."""
    analysis = run_usage_analysis(
        spark,
        raw_table=options.raw_table or register_table(spark, options.data, "raw_logs"),
        templates=read_table(spark, options.data, "prompt_templates"),
        slot_values=read_table(spark, options.data, "slot_values"),
        telemetry=read_table(spark, options.data, "request_telemetry"),
        settings=_build_settings(options),
        seed=options.seed,
        time_layouts=options.time_layout,
    )
    analysis.summary.show(vertical=True, truncate=False)
    analysis.reports["top_opportunities"].orderBy("position").show(truncate=False)


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a stored request log and its model swap recommendations as catalog tables."""
    namespace = _build_settings(options).namespace(spark)
    logs = load_logs(spark, table_path(options.data, "request_logs"))
    publish_insights(publish_request_log(logs, namespace), namespace)


def _run_labelling(spark: SparkSession, options: argparse.Namespace) -> None:
    """Label the log's prompts with a saved classifier, training one first if there is none."""
    logs = read_logs(spark, options.data)
    if path_exists(spark, options.classifier):
        labels = label_prompts(logs, PipelineModel.load(options.classifier))
    else:
        prompt_pool = read_table(spark, options.data, "prompt_pool")
        labels = train_and_label(prompt_pool, logs, options.classifier)
    labels.write.parquet(options.output)


def _merge_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert one day's raw export into the saved request table."""
    requests = RequestTable(spark, options.folder)
    requests.start(read_logs(spark, options.data))
    requests.merge_export(
        read_with_inferred_schema(spark, options.data, "raw_logs"), options.day
    )


def _merge_costs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the daily cost table with one day's raw export."""
    raw = read_with_inferred_schema(spark, options.data, "raw_logs")
    DailyCosts(spark, options.folder).merge_export(raw, options.day)


def _merge_telemetry(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge one day's new requests and telemetry reports into the saved outcome table."""
    raw = read_table(spark, options.data, "raw_logs")
    outcomes = OutcomeTable(spark, options.folder)
    outcomes.start(raw)
    outcomes.add_requests(raw, options.day)
    outcomes.merge_reports(
        read_table(spark, options.data, "request_telemetry"), options.day
    )


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge one day's entries and telemetry into the request table and refresh its reports."""
    job = NightlyUsage(spark, options.folder)
    job.start(read_logs(spark, options.data), table_path(options.data, "log_records"))
    raw = read_with_inferred_schema(spark, options.data, "raw_logs")
    job.run(raw, read_table(spark, options.data, "request_telemetry"), [options.day])


def _run_chargeback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save the ledger and each user's monthly statements."""
    raw = read_with_inferred_schema(spark, options.data, "raw_logs")
    issue_statements(read_logs(spark, options.data), raw, options.folder)


def _recover_quarantined(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reprocess the entry stream's quarantined rows with additional timestamp formats."""
    raw = read_table(spark, options.data, "raw_logs")
    EntryLog(raw, options.folder).recover(options.time_layout)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    build_job, tables = STREAMS[options.name]
    inputs = [stream_table(spark, options.data, table) for table in tables]
    job_kwargs = (
        {"budget": options.budget} if build_job is monitors.budget_alerts else {}
    )
    job = build_job(*inputs, options.folder, **job_kwargs)
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up().show(truncate=60)


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        options.environment,
        options.catalog,
        options.schema,
        options.location,
        options.format,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gatemeter", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    query = add_command("query", _run_query)
    query.add_argument(
        "name",
        choices=get_query_registry(),
        metavar="name",
        help="see the list command",
    )
    query.add_argument("--output", help="new folder for the result as Parquet")
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")

    analyse = add_command("analyse", _run_analysis)
    analyse.add_argument(
        "--raw-table", help="catalog table to read in place of raw_logs"
    )
    analyse.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for subparser in (analyse, add_command("publish", _run_publish)):
        subparser.add_argument(
            "--environment", choices=ENVIRONMENTS, default=Settings.environment
        )
        subparser.add_argument("--catalog", help="by default the session's")
        subparser.add_argument(
            "--schema", default=Settings.schema, help="start of the namespace"
        )
        subparser.add_argument("--location", help="folder for the tables' files")
        subparser.add_argument(
            "--format", default=Settings.table_format, help="table format"
        )

    label = add_command("label", _run_labelling)
    label.add_argument(
        "--classifier", required=True, help="where the classifier is kept"
    )
    label.add_argument(
        "--output", required=True, help="new folder for the labels as Parquet"
    )

    for subparser in (
        add_command("merge-export", _merge_export),
        add_command("merge-costs", _merge_costs),
        add_command("merge-telemetry", _merge_telemetry),
        add_command("nightly", _run_nightly),
    ):
        subparser.add_argument(
            "--folder", required=True, help="where the table is kept"
        )
        subparser.add_argument(
            "--day", required=True, type=date.fromisoformat, help="UTC day to merge"
        )

    recover = add_command("recover", _recover_quarantined)
    for subparser in (add_command("chargeback", _run_chargeback), recover):
        subparser.add_argument(
            "--folder", required=True, help="where the tables are kept"
        )
    for subparser in (analyse, recover):
        subparser.add_argument(
            "--time-layout",
            action="append",
            default=[],
            help="layout to try after ISO time, such as 'DD/MM/YYYY hh:mm'; may be repeated",
        )

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--folder", required=True, help="where the table and the progress are kept"
    )
    stream.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--budget",
        type=float,
        default=monitors.DEFAULT_BUDGET,
        help="dollars per user and month",
    )
    return parser
