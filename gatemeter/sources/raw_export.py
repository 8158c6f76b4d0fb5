"""Parse and validate the raw gateway export, whose ``data_`` columns hold the seven base fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from gatemeter.functions.measures import nan_to_null
from gatemeter.functions.times import parse_timestamp_with_format, parse_iso_timestamp
from gatemeter.scaling.reuse import with_pushdown_barrier
from gatemeter.sources.request_log import has_required_fields
from gatemeter.sources.schemas import BASE_FIELDS, LOG_SCHEMA
from gatemeter.sources.screening import ValidationResult

RAW_FIELD_PREFIX = "data_"


def with_base_fields(
    raw_df: DataFrame, timestamp_formats: Sequence[str] = ()
) -> DataFrame:
    """Add the typed base fields. Unparseable timestamps and NaN costs become null.

    Timestamps are parsed as ISO 8601, falling back to the first match in ``timestamp_formats``.
    """
    missing = [
        RAW_FIELD_PREFIX + name
        for name in BASE_FIELDS
        if RAW_FIELD_PREFIX + name not in raw_df.columns
    ]
    if missing:
        raise ValueError(f"the raw export lacks these columns: {', '.join(missing)}")
    fields = {
        name: col(RAW_FIELD_PREFIX + name).try_cast(LOG_SCHEMA[name].dataType)
        for name in BASE_FIELDS
        if name != "timestamp"
    }
    fields["cost"] = nan_to_null(fields["cost"])
    return with_pushdown_barrier(
        raw_df, timestamp=_parse_request_time(raw_df, timestamp_formats)
    ).withColumns(fields)


def validate_entries(
    raw_df: DataFrame, timestamp_formats: Sequence[str] = ()
) -> ValidationResult:
    """Split entries into accepted and rejected by whether all required fields are present.

    Accepted entries keep their envelope columns, such as IDs and ``logged_at``, and have the base
    fields in place of the ``data_`` columns. Rejected entries are unchanged.
    """
    typed_df = with_base_fields(raw_df, timestamp_formats)
    envelope_columns = [
        name for name in raw_df.columns if not name.startswith(RAW_FIELD_PREFIX)
    ]
    return ValidationResult(
        accepted=typed_df.filter(has_required_fields()).select(
            *envelope_columns, *BASE_FIELDS
        ),
        rejected=typed_df.filter(~has_required_fields()).select(*raw_df.columns),
    )


def _parse_request_time(raw_df: DataFrame, formats: Sequence[str]) -> Column:
    name = RAW_FIELD_PREFIX + "timestamp"
    if dict(raw_df.dtypes)[name] == "timestamp":
        return col(name)
    text = col(name).cast("string")
    return coalesce(
        parse_iso_timestamp(text),
        *(parse_timestamp_with_format(text, fmt) for fmt in formats),
    )
