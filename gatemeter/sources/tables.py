"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gatemeter.sources.files import path_exists
from gatemeter.sources.schemas import TABLE_SCHEMAS

MAX_FILES_PER_BATCH = 10_000

# By default Spark ignores files over a week older than the newest, which could skip backfills.
MAX_FILE_AGE = "365000d"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate the columns."""
    return spark.read.parquet(table_path(data_dir, table))


def register_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Register a global temp view for jobs that read by name, and return its qualified name."""
    read_with_inferred_schema(spark, data_dir, table).createOrReplaceGlobalTempView(
        table
    )
    return f"{spark.conf.get('spark.sql.globalTempDatabase')}.{table}"


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``request_logs`` table."""
    return read_table(spark, data_dir, "request_logs")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table's files, oldest first, with at most ``files_per_batch`` per micro-batch."""
    if not path_exists(spark, table_path(data_dir, table)):
        raise FileNotFoundError(
            f"there is no table to stream at {table_path(data_dir, table)}"
        )
    # The file source rejects a path to a single file but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{table}}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFileAge", MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
