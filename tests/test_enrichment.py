"""Tests for prompt pool generation, log enrichment and the end-to-end batch run."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull
from pytest import approx

from gatemeter.jobs import usage_analysis
from gatemeter.jobs.settings import INSIGHTS_TABLE, REQUEST_LOG_TABLE, Settings
from gatemeter.operators import costs, efficiency, profiling, swaps
from gatemeter.operators.enrichment import attach_prompts, enrich_logs
from gatemeter.operators.prompt_pool import GeneratedPool, build_prompt_pool
from gatemeter.operators.swaps import opportunities
from gatemeter.plans import ingestion
from gatemeter.sources.schemas import BASE_FIELDS, LOG_FIELDS
from gatemeter.sources.tables import register_table, read_table
from tests.support import (
    assert_results_equal,
    is_within_sampling_error,
    make_request_logs_df,
    to_records,
    make_request,
    run_sql,
    read_table_rows,
    values,
)

ENRICHED_WITHOUT_PROMPTS_SQL = """
    SELECT
        request_id, timestamp, user_id, cost, model, user_agent, input_tokens, output_tokens,
        latency_ms, status, quality_score,
        try_cast(input_tokens::BIGINT + output_tokens AS INT) AS total_tokens,
        cost / nullif(total_tokens, 0) * 1000 AS cost_per_1k_tokens
    FROM ($entries) LEFT JOIN ($latest_reports) USING (request_id)
    WHERE is_valid
"""
SUMMARY_WITHOUT_SWAPS_SQL = f"""
    SELECT
        count(*) AS saved_rows,
        (SELECT count(*) FROM raw_logs) - count(*) AS rejected_rows,
        count(DISTINCT user_id) AS unique_users,
        count(DISTINCT model) AS unique_models,
        min(timestamp) AS first_timestamp,
        max(timestamp) AS last_timestamp,
        coalesce(sum(cost), 0) AS total_cost,
        median(cost) AS median_cost,
        coalesce(sum(input_tokens::BIGINT + output_tokens), 0)::BIGINT AS total_tokens,
        count(quality_score) AS scored_rows,
        avg(quality_score) AS quality_score_mean,
        avg(latency_ms) FILTER (quality_score IS NOT NULL) AS latency_ms_mean
    FROM ({ENRICHED_WITHOUT_PROMPTS_SQL})
"""


@pytest.fixture
def wordings(spark, awkward_dir):
    return [
        read_table(spark, awkward_dir, name)
        for name in ("prompt_templates", "slot_values")
    ]


def test_templates_are_filled_literally_and_sampled_by_category(wordings):
    pool_df = build_prompt_pool(*wordings, size=4000)
    assert sorted(values(pool_df, "query_id")) == [
        (query_id,) for query_id in range(4000)
    ]
    expected_shares = {
        ("Draft $1 \\n on é, $1 \\n", "writing", "medium", "synthetic"): 1 / 8,
        ("Draft {b} on é, {b}", "writing", "medium", "synthetic"): 1 / 8,
        ("", "writing", "medium", "synthetic"): 1 / 4,
        ("{$1 \\n} and {unfilled}", "other", None, "synthetic"): 1 / 4,
        ("{{b}} and {unfilled}", "other", None, "synthetic"): 1 / 4,
    }
    counts = Counter(values(pool_df.drop("query_id")))
    assert counts.keys() == expected_shares.keys()
    assert all(
        is_within_sampling_error(counts[prompt], 4000 * share)
        for prompt, share in expected_shares.items()
    )


def test_slots_are_sampled_independently(spark):
    templates_df = spark.sql(
        "SELECT 1 AS template_id, 'writing' AS category, '{a}{b}' template_text"
    )
    slots_df = spark.createDataFrame(
        [(s, v) for s in "ab" for v in "01"], ["slot", "slot_value"]
    )
    counts = Counter(
        values(build_prompt_pool(templates_df, slots_df, 4000), "query_text")
    )
    assert len(counts) == 4 and all(
        is_within_sampling_error(count, 1000) for count in counts.values()
    )


def test_pool_depends_on_seed_but_not_partitioning(wordings):
    pool_rows = values(build_prompt_pool(*wordings))
    assert (
        values(build_prompt_pool(*(df.repartition(5) for df in wordings))) == pool_rows
    )
    assert values(build_prompt_pool(*wordings, seed=7)) != pool_rows


def test_pool_is_empty_without_templates(wordings):
    assert build_prompt_pool(wordings[0].limit(0), wordings[1]).isEmpty()


def test_pool_size_matches_raw_log_row_count(spark, sample_dir):
    size = len(read_table_rows(sample_dir, "raw_logs"))
    categories = {
        row["category"] for row in read_table_rows(sample_dir, "prompt_templates")
    }
    counts = Counter(
        values(ingestion.build_prompt_pool(spark, sample_dir), "query_category")
    )
    assert counts.total() == size
    assert all(
        is_within_sampling_error(counts[name,], size / len(categories))
        for name in categories
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_enrichment(spark, data, request):
    data_dir = request.getfixturevalue(data)
    enriched = ingestion.enrich_logs(spark, data_dir).toArrow()
    sampled_columns = ["query_text", "query_category", "response_text"]
    assert enriched.column_names == ["request_id", *LOG_FIELDS]
    assert_results_equal(
        enriched.drop_columns(sampled_columns),
        run_sql(data_dir, ENRICHED_WITHOUT_PROMPTS_SQL),
    )

    pool = [
        (
            row["query_text"],
            "unknown" if row["query_category"] is None else row["query_category"],
        )
        for row in read_table_rows(data_dir, "prompt_pool")
    ]
    allowed_values = {
        (text, label, f"[Response to: {text[:50]}...]") for text, label in pool
    }
    assert set(values(enriched, *sampled_columns)) <= allowed_values
    counts = Counter(enriched["query_category"].to_pylist())
    for label, prompt_count in Counter(label for _, label in pool).items():
        assert is_within_sampling_error(
            counts[label], enriched.num_rows * prompt_count / len(pool)
        )


def test_duplicate_rows_sample_prompts_independently_and_deterministically(spark):
    duplicates_df = make_request_logs_df(
        spark, [make_request(request_id=1)] * 900
    ).select(*BASE_FIELDS)
    pool_df = spark.createDataFrame([("a",), ("b",), ("b",)], "query_text string")
    counts = Counter(
        values(attach_prompts(duplicates_df, pool_df), "query_text", "query_category")
    )
    assert is_within_sampling_error(
        counts["a", "unknown"], 300
    ) and is_within_sampling_error(counts["b", "unknown"], 600)
    rerun_df = attach_prompts(duplicates_df.repartition(3), pool_df.repartition(2))
    assert Counter(values(rerun_df, "query_text", "query_category")) == counts


@pytest.mark.parametrize("entries", [0, 1])
def test_rejects_empty_pool(spark, empty_dir, entries):
    logs_df = make_request_logs_df(spark, [make_request()] * entries)
    with pytest.raises(ValueError, match="empty"):
        enrich_logs(logs_df, read_table(spark, empty_dir, "prompt_pool"))


def test_outcomes_are_preserved_or_null_without_telemetry(spark):
    logs_df = make_request_logs_df(spark, [make_request()])
    pool_df = spark.sql("SELECT 'a' AS query_text")
    assert values(enrich_logs(logs_df, pool_df), "status") == [("success",)]
    assert values(enrich_logs(logs_df.select(*BASE_FIELDS), pool_df), "status") == [
        (None,)
    ]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_batch_run_summary_matches_saved_data(spark, data, request):
    data_dir = request.getfixturevalue(data)
    summary = ingestion.usage_analysis_run(spark, data_dir).toArrow()
    savings_columns = ["opportunity_count", "total_savings"]
    assert_results_equal(
        summary.drop_columns(savings_columns),
        run_sql(data_dir, SUMMARY_WITHOUT_SWAPS_SQL),
    )

    saved_df = spark.table(f"usage_trial_dev.{REQUEST_LOG_TABLE}")
    savings = [row["potential_savings"] for row in to_records(opportunities(saved_df))]
    assert saved_df.columns == list(LOG_FIELDS)
    assert saved_df.filter(isnull("query_text")).isEmpty()
    assert values(summary, *savings_columns)[0] == approx((len(savings), sum(savings)))


def test_batch_run_is_retryable_after_crash_between_writes(
    spark, unsplit, sample_dir, wordings, tmp_path, monkeypatch
):
    settings = Settings("prd", location=str(tmp_path))
    namespace = settings.namespace(spark)
    raw_table = register_table(spark, sample_dir, "raw_logs")
    telemetry_df = read_table(spark, sample_dir, "request_telemetry")

    def run_job():
        return usage_analysis.run_usage_analysis(
            spark, raw_table, *wordings, telemetry_df, settings
        )

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(usage_analysis, "publish_swaps", simulate_crash)
        run_job()
    first_run_logs = namespace.read(REQUEST_LOG_TABLE).toArrow()

    result = run_job()
    assert_results_equal(result.logs, first_run_logs)
    assert_results_equal(namespace.read(INSIGHTS_TABLE), opportunities(result.logs))
    assert result.reports["first_rows"].count() == 5
    assert result.reports["top_opportunities"].count() == 5
    assert result.reports["missing_values"].count() == len(LOG_FIELDS)
    assert result.reports["prompt_pool"].agg(F.sum("prompt_count")).first()[0] == len(
        first_run_logs
    )


def test_reports_from_shared_scans_match_standalone_reports(
    spark, unsplit, awkward_dir
):
    ingestion.usage_analysis_run(spark, awkward_dir)
    logs_df = spark.table(f"usage_trial_dev.{REQUEST_LOG_TABLE}")
    standalone_reports = {
        "profile": profiling.dataset_profile(logs_df),
        "missing_values": profiling.missing_values(logs_df),
        "distributions": profiling.value_distributions(logs_df),
        "cost_summary": costs.cost_summary(logs_df),
        **costs.cost_breakdowns(logs_df),
        "ratings": efficiency.rating_summary(logs_df),
        "model_efficiency": efficiency.model_efficiency(logs_df),
        "savings": swaps.savings_summary(opportunities(logs_df), logs_df),
    }
    for name, expected_df in standalone_reports.items():
        assert_results_equal(spark.table(f"usage_trial_dev.report_{name}"), expected_df)


def test_generated_pool_attaches_same_prompts_as_materialized_pool(spark, wordings):
    entries_df = make_request_logs_df(
        spark, [make_request() for _ in range(200)]
    ).select("request_id", *BASE_FIELDS)
    pool = GeneratedPool.of(*wordings, size=50)
    assert_results_equal(
        attach_prompts(entries_df, pool), attach_prompts(entries_df, pool.rows())
    )


@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_pool_report_lists_category_counts_and_sample_prompts(spark, data, request):
    data_dir = request.getfixturevalue(data)
    pool_rows = sorted(values(ingestion.build_prompt_pool(spark, data_dir)))
    counts = sorted(
        Counter(row[2] for row in pool_rows).items(),
        key=lambda item: (-item[1], item[0]),
    )
    expected = [
        ("category", rank, name, count, None)
        for rank, (name, count) in enumerate(counts, 1)
    ]
    expected += [("sample", row[0] + 1, row[2], None, row[1]) for row in pool_rows[:5]]
    assert values(ingestion.generated_pool_report(spark, data_dir)) == expected
