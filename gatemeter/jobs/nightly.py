"""Nightly job that updates the request table and refreshes the reports derived from it."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, when

from gatemeter.functions.measures import sum_cost, is_success, token_total, total
from gatemeter.jobs.daily_exports import RequestTable
from gatemeter.operators.rollup import Rollup
from gatemeter.scaling.concurrency import run_concurrently
from gatemeter.scaling.reuse import new_work_dir
from gatemeter.sources.dated_table import DatePartitionedTable
from gatemeter.sources.json_records import load_records

_REPORT_SCHEMA = """
    model string, request_count bigint, total_cost double, total_tokens bigint, scored_rows bigint,
    cost_mean double, quality_score_mean double, latency_ms_mean double, usage_date date"""


class NightlyUsage:
    """Maintains the request table and its daily, efficiency and swap reports under ``folder``.

    Every step is idempotent, and the daily report checkpoints its progress through the table.
    After an interruption, the next run therefore brings all outputs back to a consistent state.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.requests = RequestTable(spark, folder)
        self.daily = DatePartitionedTable(
            spark, f"{folder}/daily_report", _REPORT_SCHEMA, "usage_date"
        )

    def start(self, stored_logs: DataFrame, records_path: str) -> None:
        """Initialise the table from the stored log and valid client records, if not yet done."""
        if not self.requests.table.is_started():
            work_dir = new_work_dir(self.spark, "records")
            valid_df, rejected_df = load_records(
                self.spark, work_dir, path=records_path
            )
            rejected_df.write.parquet(f"{self.folder}/rejected_records", "overwrite")
            self.requests.start(
                stored_logs.unionByName(valid_df, allowMissingColumns=True)
            )

    def run(
        self, raw_df: DataFrame, telemetry: DataFrame, days: Iterable[date]
    ) -> None:
        """Merge each day's raw entries and telemetry, then refresh the reports once."""
        for day in days:
            self.requests.merge_export(raw_df, day, telemetry)
        run_concurrently(
            self.spark,
            lambda: self.requests.table.refresh("daily_report", self._restate),
            self._compare_models,
        )

    def report(self) -> DataFrame:
        """Return request counts, spend, tokens and means of rated successes per day and model."""
        report_df = self.daily.read()
        return report_df.select("usage_date", *report_df.drop("usage_date").columns)

    def _restate(self, requests: DataFrame, days: Sequence[str]) -> None:
        is_scored = is_success() & isnotnull("quality_score")
        means = (
            avg(when(is_scored, col(name))).alias(f"{name}_mean")
            for name in ("cost", "quality_score", "latency_ms")
        )
        totals = requests.groupBy("usage_date", "model").agg(
            count("*").alias("request_count"),
            sum_cost().alias("total_cost"),
            total(token_total()).alias("total_tokens"),
            count_if(is_scored).alias("scored_rows"),
            *means,
        )
        self.daily.replace(totals.repartition(len(days), "usage_date"), days)

    def _compare_models(self) -> None:
        rollup = Rollup.of(self.requests.table.read())
        rollup.model_efficiency().write.parquet(
            f"{self.folder}/model_efficiency", "overwrite"
        )
        rollup.opportunities().write.parquet(f"{self.folder}/model_swaps", "overwrite")
