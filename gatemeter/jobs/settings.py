"""Per-environment catalog and storage settings."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from gatemeter.scaling.reuse import is_single_machine, new_work_dir
from gatemeter.sources.catalog import Namespace
from gatemeter.sources.files import qualify_path

# Development, acceptance and production.
ENVIRONMENTS = ("dev", "acc", "prd")

# Names of the two published tables.
REQUEST_LOG_TABLE = "llm_request_logs"
INSIGHTS_TABLE = "llm_optimization_insights"


@dataclass(frozen=True)
class Settings:
    """Table settings for an environment, using namespace ``<schema>_<environment>`` in ``catalog``.

    If ``location`` is set, data files go in a subdirectory named after the namespace.
    ``table_format`` is any format the cluster supports, such as ``parquet``, ``orc`` or ``delta``.
    """

    environment: str = "dev"
    catalog: str | None = None
    schema: str = "usage"
    location: str | None = None
    table_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.environment not in ENVIRONMENTS:
            raise ValueError(
                f"environment {self.environment!r} is not one of {ENVIRONMENTS}"
            )

    def namespace(self, spark: SparkSession) -> Namespace:
        """Return the environment's namespace."""
        name = f"{self.schema}_{self.environment}"
        location = self.location or self._default_location(spark)
        return Namespace(
            spark,
            name=f"{self.catalog}.{name}" if self.catalog else name,
            location=f"{location}/{name}" if location else None,
            table_format=self.table_format,
        )

    def _default_location(self, spark: SparkSession) -> str | None:
        """Return the warehouse directory when using the in-memory catalog, otherwise None.

        That catalog loses managed table metadata between sessions and then refuses to overwrite
        those tables, so they need an explicit location.
        """
        is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        if self.catalog or not is_in_memory:
            return None
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not is_single_machine(spark) and qualify_path(spark, warehouse).startswith(
            "file:"
        ):
            raise ValueError(
                f"the warehouse {warehouse} is local: give a location that is shared"
            )
        return warehouse


def create_sandbox_settings(
    spark: SparkSession, environment: str = Settings.environment
) -> Settings:
    """Create settings that isolate a run from the environment's real tables and files."""
    return Settings(
        environment, schema="usage_trial", location=new_work_dir(spark, "tables")
    )
