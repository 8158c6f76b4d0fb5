"""Check the physical plan properties that determine job performance at scale."""

import re

import pytest

from gatemeter.operators.enrichment import attach_prompts
from gatemeter.operators.prompt_pool import GeneratedPool
from gatemeter.plans import (
    ingestion,
    models,
    get_query_registry,
    prompts,
    quality,
    spend,
    traffic,
)
from gatemeter.sources.tables import read_logs, read_table

REPORT_MODULES = [
    module.__name__ for module in (models, prompts, quality, spend, traffic)
]
REPORT_QUERIES = [
    name
    for name, query in get_query_registry().items()
    if query.__module__ in REPORT_MODULES
]

# These queries scan a second table, or rescan a few columns to avoid shuffling the full log table.
TWO_SCAN_QUERIES = {
    "approx_frequent_prompts",
    "review_sample",
    "savings_summary",
    "telemetry_reconciliation",
}
# These queries aggregate their table in a first pass, then scan it again.
TWO_PASS_QUERIES = {
    "cost_outliers",
    "cost_summary",
    "rejected_raw_logs",
    "user_swap_savings",
}


def execute_and_get_plan(df):
    df.toArrow()
    return get_executed_plan(df)


def get_executed_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1   .*\n)*", "", plan)


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_avoid_extra_scans_python_udfs_and_cross_joins(
    spark, awkward_dir, name
):
    plan = execute_and_get_plan(get_query_registry()[name](spark, awkward_dir))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert plan.count("FileScan") <= (2 if name in TWO_SCAN_QUERIES else 1)


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_scan_limit_holds_across_checkpoints(
    spark, unsplit, awkward_dir, monkeypatch, name
):
    dataframe_class, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_and_record_plan(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(get_executed_plan(df))
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_and_record_plan)
    plans.append(execute_and_get_plan(get_query_registry()[name](spark, awkward_dir)))
    # Exclude samples taken for planning, since they read only key columns.
    scan_count = sum(
        plan.count("FileScan") for plan in plans if "Sample 0.0" not in plan
    )
    assert 1 <= scan_count <= (2 if name in TWO_SCAN_QUERIES | TWO_PASS_QUERIES else 1)


def test_enrichment_scans_and_joins_telemetry_once(spark, awkward_dir):
    plan = execute_and_get_plan(ingestion.enrich_logs(spark, awkward_dir))
    assert len(re.findall(r"FileScan parquet \[report_id", plan)) == 1
    assert len(re.findall(r"FileScan parquet \[entry_id", plan)) == 1
    assert len(re.findall(r"Join \[request_id#\w+, _salt", plan)) == 1


def test_generated_pool_avoids_shuffle_join(spark, awkward_dir):
    source_dfs = (
        read_table(spark, awkward_dir, n) for n in ("prompt_templates", "slot_values")
    )
    pool = GeneratedPool.of(*source_dfs, size=10**12)
    plan = execute_and_get_plan(attach_prompts(read_logs(spark, awkward_dir), pool))
    assert not re.search(r"SortMergeJoin|ShuffledHashJoin|Range \(", plan)


def test_top_opportunities_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir
):
    plan = execute_and_get_plan(models.top_opportunities(spark, awkward_dir))
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        re.sub(r"#\d+", "", columns) == "cost,model,query_category,status,quality_score"
    )
    assert "EqualTo(status,success)" in plan


@pytest.mark.parametrize(
    "name", ["costliest_requests", "review_sample", "top_users_per_model"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, name):
    plan = execute_and_get_plan(get_query_registry()[name](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
