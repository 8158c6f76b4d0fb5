"""Helpers for building small test tables and comparing results. All rows are synthetic."""

import math
import os
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatemeter.plans.sql import expand_fragments, load_statements
from gatemeter.sources.schemas import TABLE_SCHEMAS
from gatemeter.sources.tables import table_path

NAN = float("nan")
BASE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=UTC)

_request_id_counter = count(1_000_000)


def at(**offset):
    """Return the timestamp at the given offset from 2025-03-01 00:00 UTC."""
    return BASE_TIMESTAMP + timedelta(**offset)


def make_request(**overrides):
    """Build a ``request_logs`` row."""
    return {
        "request_id": next(_request_id_counter),
        "timestamp": BASE_TIMESTAMP,
        "user_id": "ann",
        "cost": 0.01,
        "model": "big",
        "input_tokens": 100,
        "output_tokens": 50,
        "query_text": "hello",
        "query_category": "writing",
        "latency_ms": 500,
        "status": "success",
        "quality_score": 4.0,
    } | overrides


def make_raw_entry(entry_id, request_id, logged_at=BASE_TIMESTAMP, **overrides):
    """Build a ``raw_logs`` row. Keys in ``overrides`` omit the ``data_`` prefix."""
    data = {
        "timestamp": logged_at.isoformat(),
        "user_id": "ann",
        "cost": 0.01,
        "model": "big",
        "input_tokens": 100,
        "output_tokens": 50,
    } | overrides
    envelope = {"entry_id": entry_id, "request_id": request_id, "logged_at": logged_at}
    return envelope | {f"data_{name}": value for name, value in data.items()}


def report(report_id, request_id, reported_at=BASE_TIMESTAMP, **overrides):
    """Build a ``request_telemetry`` row."""
    envelope = {
        "report_id": report_id,
        "request_id": request_id,
        "reported_at": reported_at,
    }
    return (
        envelope
        | {"latency_ms": 500, "status": "success", "quality_score": 4.0}
        | overrides
    )


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_df(spark, table_name, rows):
    """Create a DataFrame from the rows using the given input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_request_logs_df(spark, rows):
    return make_df(spark, "request_logs", rows)


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts row reads."""
    spark = df.sparkSession
    read_count = spark.sparkContext.accumulator(0)

    def count_read(row):
        read_count.add(1)
        return row

    return (
        spark.createDataFrame(df.coalesce(1).rdd.map(count_read), df.schema),
        read_count,
    )


def append_parquet_file(folder, table_name, rows, days_old=0):
    """Append the rows to a table as a new Parquet file, by default with the latest mtime."""
    path = (
        Path(table_path(folder, table_name))
        / f"part-{next(_request_id_counter)}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    latest_mtime = max(
        (file.stat().st_mtime for file in path.parent.iterdir()), default=None
    )
    pq.write_table(make_arrow_table(table_name, rows), path)
    if latest_mtime:
        mtime = latest_mtime + 1 - timedelta(days=days_old).total_seconds()
        os.utime(path, (mtime, mtime))


def write_tables(folder, files=1, **tables):
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        for part in range(files):
            append_parquet_file(
                folder, table_name, tables.get(table_name, [])[part::files]
            )
    return str(folder)


def read_table_rows(folder, table_name):
    return pq.read_table(table_path(folder, table_name)).to_pylist()


def is_within_sampling_error(observed, expected):
    """Check that a sampled count is within five standard deviations of its expected value."""
    return abs(observed - expected) <= 5 * math.sqrt(expected) + 5


def run_sql(folder, sql):
    """Run DuckDB SQL against a data directory, expanding any shared SQL fragments."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(table_path(folder, table_name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(table_name)
        return connection.sql(expand_fragments(sql)).to_arrow_table()


def run_reference_sql(folder, query_name):
    """Run the named query's reference SQL against a data directory."""
    return run_sql(folder, load_statements()[query_name])


def to_records(result):
    """Convert a DataFrame or Arrow table to a list of dicts with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(pa.schema(_normalize_schema(table))).to_pylist()


def values(result, *columns):
    """Return the rows as sorted tuples of the given columns (all columns by default)."""
    rows = [tuple(row[name] for name in columns or row) for row in to_records(result)]
    return sorted(rows, key=_sort_key)


def assert_results_equal(actual, expected):
    """Assert equal column names, types and rows, ignoring row order and float rounding."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert_rows_equal(actual, values(expected))


def assert_rows_equal(actual, expected):
    """Assert that the rows match the expected tuples, ignoring row order and float rounding."""
    actual = values(actual)
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected, strict=False):
        assert len(got) == len(want) and all(map(_close, got, want)), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def _normalize_schema(table):
    timestamp_type = pa.timestamp("us", "UTC")
    return [
        (f.name, timestamp_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | datetime)
    ]
    timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
    return (
        exact_values,
        timestamps,
        [f"{value:.6e}" for value in row if isinstance(value, float)],
    )


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
