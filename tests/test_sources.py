"""Test log loading, validation and publishing."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from gatemeter.jobs.publishing import (
    ingest_raw_table,
    publish_insights,
    publish_request_log,
)
from gatemeter.jobs.settings import INSIGHTS_TABLE, REQUEST_LOG_TABLE, Settings
from gatemeter.plans import ingestion
from gatemeter.sources.files import path_exists
from gatemeter.sources.raw_export import validate_entries
from gatemeter.sources.request_log import load_logs, validate_logs
from gatemeter.sources.schemas import LOG_FIELDS, LOG_SCHEMA, REQUIRED_FIELDS
from gatemeter.sources.tables import register_table, read_table, stream_table
from tests.support import (
    NAN,
    BASE_TIMESTAMP,
    assert_results_equal,
    make_raw_entry,
    make_df,
    make_request_logs_df,
    to_records,
    make_request,
    run_reference_sql,
    values,
)


@pytest.fixture
def namespace(spark, tmp_path):
    return Settings(schema=tmp_path.name, location=str(tmp_path)).namespace(spark)


def test_load_logs_applies_log_schema_to_records(spark):
    logs_df = load_logs(spark, records=[make_request(user_id="bo")])
    assert logs_df.schema == LOG_SCHEMA
    assert values(logs_df, "timestamp", "user_id", "total_tokens") == [
        (BASE_TIMESTAMP, "bo", None)
    ]


def test_load_logs_raises_on_null_required_field(spark):
    with pytest.raises(ValueError, match="cost"):
        load_logs(spark, records=[make_request(cost=None)])


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_load_logs_prefers_path_over_records(spark, tmp_path, file_format):
    path = str(tmp_path / "log")
    make_request_logs_df(spark, [make_request(user_id="stored")]).write.save(
        path, file_format
    )
    logs_df = load_logs(spark, path, [make_request(user_id="given")], file_format)
    assert values(logs_df, "user_id") == [("stored",)]


@pytest.mark.parametrize("nothing", [None, []])
def test_load_logs_raises_without_path_or_records(spark, nothing):
    with pytest.raises(ValueError, match="path"):
        load_logs(spark, records=nothing)


def test_validate_logs_resolves_columns_by_name_and_fills_missing_with_typed_nulls(
    spark,
):
    minimal_df = make_request_logs_df(spark, [make_request()]).select(
        *reversed(REQUIRED_FIELDS), lit(1).alias("extra")
    )
    valid_df = validate_logs(minimal_df).accepted
    assert valid_df.dtypes == [(f.name, f.dataType.simpleString()) for f in LOG_SCHEMA]
    assert values(valid_df, "model", "status", "total_tokens") == [("big", None, 150)]


def test_validate_logs_raises_on_missing_required_column(spark):
    with pytest.raises(ValueError, match="model"):
        validate_logs(make_request_logs_df(spark, [make_request()]).drop("model"))


def test_validate_entries_raises_on_missing_data_column(spark):
    with pytest.raises(ValueError, match="data_user_agent"):
        validate_entries(make_df(spark, "raw_logs", []).drop("data_user_agent"))


def test_validate_entries_casts_column_types(spark):
    raw_df = make_df(spark, "raw_logs", [make_raw_entry(1, 1)]).withColumns(
        {"data_timestamp": col("logged_at"), "data_cost": lit("0.5")}
    )
    assert values(validate_entries(raw_df).accepted, "timestamp", "cost") == [
        (BASE_TIMESTAMP, 0.5)
    ]


def test_ingestion_quarantines_rejected_rows_unchanged(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "raw_logs")
    quarantine_path = str(tmp_path / "quarantine")
    valid_df = ingest_raw_table(
        spark, register_table(spark, awkward_dir, "raw_logs"), quarantine_path
    )
    assert_results_equal(
        spark.read.parquet(quarantine_path), raw_df.join(valid_df, "entry_id", "anti")
    )


def test_publish_overwrites_rows_and_schema(spark, namespace):
    namespace.replace(REQUEST_LOG_TABLE, spark.range(5))
    logs_df = make_request_logs_df(
        spark, [make_request(request_id=1), make_request(request_id=2, cost=NAN)]
    )
    for _ in range(2):
        published_df = publish_request_log(logs_df, namespace)
        assert published_df.columns == ["request_id", *LOG_FIELDS]
        assert values(published_df, "request_id") == [(1,)]
    assert values(namespace.read(f"{REQUEST_LOG_TABLE}_rejected"), "request_id") == [
        (2,)
    ]


def test_publish_supports_managed_orc_tables(spark):
    namespace = Settings(
        "acc", "spark_catalog", "managed", table_format="orc"
    ).namespace(spark)
    published_df = publish_request_log(
        make_request_logs_df(spark, [make_request()]), namespace
    )
    assert spark.table(f"spark_catalog.managed_acc.{REQUEST_LOG_TABLE}").count() == 1
    assert {Path(file).suffix for file in published_df.inputFiles()} == {".orc"}


def test_replace_overwrites_orphaned_table_files(spark):
    namespace = Settings(schema="forgotten").namespace(spark)
    (file,) = namespace.replace("numbers", spark.range(5).coalesce(1)).inputFiles()
    spark.sql(f"DROP NAMESPACE {namespace.name} CASCADE")
    assert path_exists(spark, file)
    assert namespace.replace("numbers", spark.range(2)).count() == 2


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_logs"):
        stream_table(spark, str(tmp_path), "raw_logs")


def test_verify_saved_table_reports_row_count_and_schema(spark, awkward_dir):
    (table_summary,) = to_records(ingestion.verify_saved_table(spark, awkward_dir))
    assert (
        table_summary["row_count"]
        == run_reference_sql(awkward_dir, "publish_request_logs").num_rows
    )
    assert table_summary["table_schema"].endswith(
        LOG_SCHEMA.simpleString().removeprefix("struct<")
    )


def test_publish_insights_skips_empty_results_by_default(spark, namespace):
    single_model_df = make_request_logs_df(spark, [make_request()])
    assert publish_insights(single_model_df, namespace).isEmpty()
    assert not spark.catalog.tableExists(namespace.qualified(INSIGHTS_TABLE))

    two_models_df = make_request_logs_df(
        spark, [make_request(), make_request(model="free", cost=0.0)]
    )
    insights_df = publish_insights(two_models_df, namespace)
    publish_insights(single_model_df, namespace)
    assert insights_df.count() == 1
    assert_results_equal(namespace.read(INSIGHTS_TABLE), insights_df)

    publish_insights(single_model_df, namespace, skip_empty=False)
    assert namespace.read(INSIGHTS_TABLE).isEmpty()


def test_settings_raises_on_unknown_environment():
    with pytest.raises(ValueError, match="prod"):
        Settings("prod")
