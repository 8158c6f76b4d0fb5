"""Strict parsing and validation of clients' JSON Lines request records against the log schema."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    isnull,
    lit,
    schema_of_variant,
    size,
    struct,
    try_variant_get,
    when,
    xxhash64,
)

from gatemeter.functions.times import parse_iso_timestamp
from gatemeter.scaling.reuse import with_pushdown_barrier
from gatemeter.sources.request_log import load_logs
from gatemeter.sources.schemas import (
    LOG_FIELDS,
    LOG_SCHEMA,
    REQUIRED_FIELDS,
    TABLE_SCHEMAS,
)
from gatemeter.sources.screening import ValidationResult

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Variant types accepted for each field type. A number with a decimal point is parsed as DECIMAL.
_COMPATIBLE_VARIANT_TYPES = {
    "string": ("STRING",),
    "int": ("BIGINT",),
    "double": ("BIGINT", "DECIMAL", "DOUBLE"),
}


def load_records(
    spark: SparkSession,
    output_path: str,
    path: str | None = None,
    records: Sequence[Mapping[str, Any]] | None = None,
) -> ValidationResult:
    """Load and validate ``record_id`` and ``body`` rows from ``path``, or else from ``records``.

    Complete, correctly typed records are accepted, with ``body`` replaced by the 15 log fields.
    Rejected records keep ``body`` and gain a ``reason``. Parsing is expensive, so both are written
    in one pass to the ``verdict=accepted`` and ``verdict=rejected`` partitions of ``output_path``,
    which must not already exist.
    """
    raw_df = load_logs(spark, path, records, record_schema=TABLE_SCHEMAS["log_records"])
    is_rejected = col("reason") != ""
    validated_df = with_pushdown_barrier(
        _parse_records(raw_df, LOG_FIELDS), reason=_validation_errors()
    ).select(
        "record_id",
        *LOG_FIELDS,
        when(is_rejected, col("body")).alias("body"),
        "reason",
        when(is_rejected, "rejected").otherwise("accepted").alias("verdict"),
    )
    validated_df.write.partitionBy("verdict").parquet(output_path)
    saved_df = spark.read.schema(validated_df.schema).parquet(output_path)
    return ValidationResult(
        accepted=saved_df.filter(saved_df.verdict == "accepted").select(
            "record_id", *LOG_FIELDS
        ),
        rejected=saved_df.filter(saved_df.verdict == "rejected").select(
            "record_id", "body", "reason"
        ),
    )


def extract_fields(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Extract the given log fields from each body, as null if missing, mistyped or unparseable."""
    return _parse_records(records, field_names).select(*field_names)


def _parse_records(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add the parsed JSON (``_object``), its variant types (``_kinds``) and the typed fields."""
    parsed_df = with_pushdown_barrier(
        records, _object=_parse_json_object(col("body"), field_names)
    )
    variant_types = struct(
        *(schema_of_variant(f"_object.{name}").alias(name) for name in field_names)
    )
    return with_pushdown_barrier(parsed_df, _kinds=variant_types).withColumns(
        {name: _cast_field(name) for name in field_names}
    )


def _parse_json_object(body: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields as variants, or return null unless the body is exactly one JSON object.

    Spark ignores trailing content after the first JSON value. To detect it, the body is wrapped in
    a two-element array whose second element is a sentinel. The sentinel holds the body's hash,
    which the body cannot contain, and is reached only if just whitespace follows the object.
    """
    sentinel = xxhash64(body)
    wrapped_json = concat(
        lit("["), body, lit(',{"":'), sentinel.cast("string"), lit("}]")
    )
    fields_ddl = ", ".join(f"`{name}` variant" for name in (*field_names, ""))
    parsed_array = from_json(
        wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )
    parsed_sentinel = try_variant_get(get(parsed_array, 1)[""], "$", "bigint")
    return when(
        (parsed_sentinel == sentinel) & (size(parsed_array) == 2), get(parsed_array, 0)
    )


def _cast_field(name: str) -> Column:
    """Cast a field to its schema type, returning null if it is incompatible or out of range."""
    target_type = LOG_SCHEMA[name].dataType.simpleString()
    read_type = "string" if target_type == "timestamp" else target_type
    allowed_types = ", ".join(
        f"'{variant_type}'" for variant_type in _COMPATIBLE_VARIANT_TYPES[read_type]
    )
    value = expr(f"""
        CASE WHEN substring_index(_kinds.{name}, '(', 1) IN ({allowed_types})
            THEN try_variant_get(_object.{name}, '$', '{read_type}')
        END""")
    return parse_iso_timestamp(value) if target_type == "timestamp" else value


def _validation_errors() -> Column:
    """Return a parsed record's comma-separated validation errors, or an empty string if valid."""
    errors = []
    for name in LOG_FIELDS:
        missing_error = f"'missing {name}'" if name in REQUIRED_FIELDS else "NULL"
        field_error = f"if(_kinds.{name} <> 'VOID', 'invalid {name}', {missing_error})"
        errors.append(expr(f"if({name} IS NULL, {field_error}, NULL)"))
    return when(isnull("_object"), "not one JSON object").otherwise(
        concat_ws(", ", *errors)
    )
