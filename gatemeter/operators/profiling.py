"""Data profiling for request logs ahead of analysis. No rows are rejected as invalid."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from gatemeter.functions.measures import nan_to_null, sum_cost
from gatemeter.operators.ranking import with_distributed_row_number

DISTRIBUTION_COLUMNS = ("query_category", "model", "status")
PREVIEW_COLUMNS = (
    "timestamp",
    "user_id",
    "model",
    "query_category",
    "cost",
    "quality_score",
)


def dataset_profile(logs_df: DataFrame) -> DataFrame:
    """Return one row with the record count, distinct users and models, time range and cost."""
    return logs_df.agg(
        F.count("*").alias("total_records"),
        count_distinct("user_id").alias("unique_users"),
        count_distinct("model").alias("unique_models"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        sum_cost().alias("total_cost"),
        avg(nan_to_null("cost")).alias("avg_cost_per_request"),
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Count the nulls and NaNs in each column in a single pass."""
    return unpivot_missing_counts(df, missing_count_exprs(df))


def missing_count_exprs(df: DataFrame) -> dict[str, Column]:
    """Map each column name to an aggregate expression that counts its nulls and NaNs."""
    return {
        name: count_if(value.isNull()) for name, value in _nan_to_null_exprs(df).items()
    }


def unpivot_missing_counts(
    df: DataFrame, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Evaluate the missing-value aggregates and unpivot them to one row per column."""
    count_structs = [
        struct(lit(name).alias("column_name"), count.alias("missing_count"))
        for name, count in count_exprs.items()
    ]
    return df.agg(array(*count_structs).alias("counts")).select(inline("counts"))


def value_distributions(
    df: DataFrame,
    columns: Sequence[str] = DISTRIBUTION_COLUMNS,
    weight: Column | int = 1,
) -> DataFrame:
    """Count rows per non-null value of each column, ranked by descending frequency.

    Each row counts ``weight`` times, and columns missing from ``df`` produce no rows. The input is
    scanned once and aggregated by value combination, so only the aggregated counts are unpivoted.
    """
    column_exprs = {
        name: col(name) if name in df.columns else lit(None) for name in columns
    }
    counts_df = (
        df.groupBy(
            *(value.cast("string").alias(name) for name, value in column_exprs.items())
        )
        .agg(F.sum(lit(weight)).alias("_rows"))
        .unpivot("_rows", list(columns), "column_name", "column_value")
        .dropna(subset="column_value")
        .groupBy("column_name", "column_value")
        .agg(F.sum("_rows").alias("request_count"))
    )
    frequency_order = [-col("request_count"), col("column_value")]
    return with_distributed_row_number(counts_df, frequency_order, ["column_name"])


def preview(
    df: DataFrame,
    order: Sequence[str] = ("request_id",),
    columns: Sequence[str] = PREVIEW_COLUMNS,
    limit: int = 5,
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, selecting the sort columns and ``columns``."""
    column_exprs = _nan_to_null_exprs(df)
    output_cols = [
        column_exprs[name].alias(name) for name in dict.fromkeys((*order, *columns))
    ]
    return df.orderBy(*order).limit(limit).select(*output_cols)


def _nan_to_null_exprs(df: DataFrame) -> dict[str, Column]:
    def quote_col(name: str) -> Column:
        return col("`" + name.replace("`", "``") + "`")

    return {
        name: (
            nan_to_null(quote_col(name))
            if dtype in ("float", "double")
            else quote_col(name)
        )
        for name, dtype in df.dtypes
    }
