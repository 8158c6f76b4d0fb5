"""Load request logs and enforce the 15-field log schema."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from gatemeter.functions.measures import cost_per_1k, nan_to_null, token_total
from gatemeter.sources.schemas import LOG_SCHEMA, REQUIRED_FIELDS
from gatemeter.sources.screening import ValidationResult


def load_logs(
    spark: SparkSession,
    path: str | None = None,
    records: Sequence[Mapping[str, Any]] | None = None,
    file_format: str = "parquet",
    record_schema: StructType | str = LOG_SCHEMA,
) -> DataFrame:
    """Read the table at ``path`` as stored, or build a DataFrame from ``records`` if there is no path."""
    if not (path or records):
        raise ValueError("nothing to load: give a path or at least one record")
    if path:
        return spark.read.load(path, format=file_format)
    return spark.createDataFrame(records, record_schema)


def has_required_fields() -> Column:
    """Return a predicate that is true when all six required log fields are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in REQUIRED_FIELDS))


def conform_to_log_schema(df: DataFrame) -> DataFrame:
    """Select and cast the 15 log fields by name, preceded by ``request_id`` if present.

    Missing fields, NaN and values that cannot be cast become null. The two derived fields are
    always recomputed, and a token total that overflows 32 bits is null.
    """

    def cast_field(field: StructField) -> Column:
        value = col(field.name) if field.name in df.columns else lit(None)
        value = value.try_cast(field.dataType)
        return (nan_to_null(value) if field.dataType == DoubleType() else value).alias(
            field.name
        )

    key_columns = ["request_id"] if "request_id" in df.columns else []
    return with_derived_fields(df.select(*key_columns, *map(cast_field, LOG_SCHEMA)))


def with_derived_fields(logs: DataFrame) -> DataFrame:
    """Compute ``total_tokens`` and ``cost_per_1k_tokens``."""
    with_totals = logs.withColumn("total_tokens", token_total().try_cast("int"))
    return with_totals.withColumn(
        "cost_per_1k_tokens", cost_per_1k("cost", "total_tokens")
    )


def validate_logs(df: DataFrame) -> ValidationResult:
    """Enforce the log schema and reject rows with a null required field."""
    missing = [name for name in REQUIRED_FIELDS if name not in df.columns]
    if missing:
        raise ValueError(f"the log lacks these required columns: {', '.join(missing)}")
    logs = conform_to_log_schema(df)
    return ValidationResult(
        logs.filter(has_required_fields()), logs.filter(~has_required_fields())
    )
