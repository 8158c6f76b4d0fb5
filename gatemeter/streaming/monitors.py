"""Streaming aggregates, alerts and recommendations over the request log.

No watermark is set, so requests are counted however late they arrive. State holds one row per
group, such as a model and hour, and does not grow with the number of requests.
If late data can be dropped, pass a watermarked stream so that state for old windows is evicted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    dayofmonth,
    element_at,
    isnotnull,
    lit,
    nullifzero,
    transform,
    when,
    window,
    zeroifnull,
    zip_with,
)

from gatemeter.functions.measures import (
    round_money,
    failed,
    nan_to_null,
    sum_cost,
    is_success,
    token_total,
    total,
)
from gatemeter.functions.times import utc_date, utc_month
from gatemeter.operators.prompts import with_category
from gatemeter.operators.swaps import (
    DEFAULT_SWAP_CRITERIA,
    SWAP_EFFECTS,
    SWAP_KEY,
    SwapCriteria,
    category_stats,
    find_swaps,
)
from gatemeter.scaling.reuse import materialize_with_metrics
from gatemeter.sources.dated_table import collect_dates_expr
from gatemeter.sources.json_records import extract_fields
from gatemeter.sources.layered_table import LayeredTable
from gatemeter.streaming.job import StreamJob
from gatemeter.streaming.sinks import create_monthly_upsert_job, create_snapshot_job

DEFAULT_BUDGET = 0.25
MAX_DAYS_IN_MONTH = 31

_BUDGET_SCHEMA = """user_id string, month_start date, crossed_on date, month_cost double,
    row_count bigint, so_far array<double>"""


def hourly_costs(logs: DataFrame, folder: str) -> StreamJob:
    """Aggregate request count, tokens and spend by model and UTC hour."""
    hourly_totals = logs.groupBy(window("timestamp", "1 hour"), "model").agg(
        count("*").alias("row_count"),
        total(token_total()).alias("total_tokens"),
        sum_cost().alias("total_cost"),
        avg(nan_to_null("cost")).alias("avg_cost"),
    )
    output_df = _with_window_start(hourly_totals, "hour_start")
    return create_monthly_upsert_job(
        output_df, folder, "hourly_costs", ["hour_start", "model"]
    )


def model_health(
    logs: DataFrame, folder: str, min_errors: int = 2, min_error_rate: float = 0.2
) -> StreamJob:
    """Report 15-minute windows, sliding every 5 minutes, where a model reaches both error thresholds."""
    window_stats = (
        logs.filter(is_success() | failed())
        .groupBy("model", window("timestamp", "15 minutes", "5 minutes"))
        .agg(
            count("*").alias("row_count"),
            count_if(failed()).alias("error_count"),
            (count_if(failed()) / count("*")).alias("error_rate"),
            avg("latency_ms").alias("avg_latency_ms"),
        )
        .transform(_with_window_start, "span_start")
    )
    is_unhealthy = (col("error_count") >= min_errors) & (
        col("error_rate") >= min_error_rate
    )
    return create_monthly_upsert_job(
        window_stats, folder, "outages", ["model", "span_start"], is_unhealthy
    )


def budget_alerts(
    logs: DataFrame, folder: str, budget: float = DEFAULT_BUDGET
) -> StreamJob:
    """Report each user and month whose spend reached ``budget``, with the date it first did.

    A table stores each user's cumulative spend for every day of the month, so a late request or
    refund can move or retract an alert without reprocessing earlier requests. Executors hold no
    state, and each micro-batch upserts only the users it contains.
    """
    key = ["user_id", "month_start"]
    day = col("day")
    table = LayeredTable(
        logs.sparkSession, f"{folder}/budgets", _BUDGET_SCHEMA, key, "month_start"
    )
    cumulative_costs = (
        total(when(day <= end_day, col("cost")))
        for end_day in range(1, MAX_DAYS_IN_MONTH + 1)
    )
    aggregations = [
        array(*cumulative_costs).alias("added"),
        count("*").alias("added_rows"),
    ]
    budget_reached = transform(
        "so_far",
        lambda spend: round_money(nan_to_null(spend)) >= round_money(lit(budget)),
    )
    first_day_reached = nullifzero(array_position(budget_reached, True)).cast("int")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_label() == str(batch_id):
            return
        batch_totals, (months,) = materialize_with_metrics(
            batch_df.groupBy(*key).agg(*aggregations), collect_dates_expr("month_start")
        )
        updated_spend = zip_with(
            "so_far", "added", lambda previous, delta: previous + delta
        )
        totals = (
            batch_totals.join(
                table.look_up(batch_totals, ["so_far", "row_count"], months),
                key,
                "left",
            )
            .withColumn("so_far", coalesce(updated_spend, "added"))
            .withColumn("row_count", zeroifnull("row_count") + col("added_rows"))
            .withColumn("month_cost", element_at("so_far", -1))
            .withColumn("crossed_on", date_add("month_start", first_day_reached - 1))
        )
        table.merge(totals, label=str(batch_id))

    def read() -> DataFrame:
        return table.read().filter(isnotnull("crossed_on")).drop("so_far")

    charges = logs.select(
        "user_id",
        utc_month("timestamp").alias("month_start"),
        dayofmonth(utc_date("timestamp")).alias("day"),
        nan_to_null("cost").alias("cost"),
    )
    return StreamJob(charges, "append", folder, write_batch, read)


def swap_advice(
    logs: DataFrame, folder: str, rule: SwapCriteria = DEFAULT_SWAP_CRITERIA
) -> StreamJob:
    """Recommend the model swaps that satisfy ``rule``, based on all requests seen so far."""

    def recommend_swaps(stats: DataFrame) -> DataFrame:
        return find_swaps(stats, rule).select(*SWAP_KEY, *SWAP_EFFECTS)

    return create_snapshot_job(
        category_stats(logs), folder, "swap_advice", recommend_swaps
    )


def category_spend(records: DataFrame, folder: str) -> StreamJob:
    """Aggregate record count and spend by keyword category, skipping records with no prompt or cost."""
    totals = (
        with_category(extract_fields(records, ["query_text", "cost"]).dropna())
        .groupBy("category")
        .agg(count("*").alias("record_count"), sum_cost().alias("total_cost"))
    )
    return create_snapshot_job(totals, folder, "category_spend")


def _with_window_start(windows: DataFrame, name: str) -> DataFrame:
    """Replace the ``window`` column with its start time as ``name``, and add ``month_start``."""
    start = col("window.start")
    with_month = windows.withColumns({"window": start, "month_start": utc_month(start)})
    return with_month.withColumnRenamed("window", name)
