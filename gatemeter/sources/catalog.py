"""Helpers to read, overwrite and describe catalog tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from gatemeter.sources.files import qualify_path


@dataclass(frozen=True)
class Namespace:
    """A catalog namespace such as ``logs`` or ``catalog.logs``.

    If ``location`` is set, tables are external and stored at ``<location>/<table name>``, so their
    data outlives a session-scoped catalog. Otherwise they are managed tables.
    """

    spark: SparkSession
    name: str
    location: str | None = None
    table_format: str = "parquet"

    def qualified(self, table: str) -> str:
        """Return the table name qualified with this namespace."""
        return f"{self.name}.{table}"

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        self.spark.sql("CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(?)", args=[self.name])

    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""
        return self.spark.table(self.qualified(table))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema, creating it if needed, and read it back."""
        self.create()
        writer = df.write.option("overwriteSchema", True)
        if self.location:
            writer = writer.option(
                "path", qualify_path(self.spark, f"{self.location}/{table}")
            )
        writer.saveAsTable(
            self.qualified(table), format=self.table_format, mode="overwrite"
        )
        return self.read(table)

    def describe(self, table: str) -> DataFrame:
        """Return a single row with the table's name, row count and schema."""
        table_df = self.read(table)
        return table_df.agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            lit(table_df.schema.simpleString()).alias("table_schema"),
        )
