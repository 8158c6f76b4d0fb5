"""SparkSession setup with configuration tuned for this library's jobs.

Results never depend on these settings, so any existing session can be used instead.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this type has the column statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Merges and model fits repeat more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few hundred date partitions on the driver is faster than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Capturing a call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("gatemeter").config(
        map=DEFAULT_SPARK_CONF | dict(overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
