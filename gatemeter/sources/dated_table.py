"""Date-partitioned Parquet tables that jobs update incrementally, a few partitions at a time.

Partition values are strings, which can also represent years outside the range of Python's dates.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from secrets import randbits

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import collect_set, sort_array
from pyspark.sql.types import StructType

from gatemeter.sources.files import path_exists, glob_paths, read_text_file, write_note

# Without a cap, highly compressible rows would end up in one small file, read by a single task.
MAX_ROWS_PER_FILE = 1_000_000


def collect_dates_expr(date_col: Column | str) -> Column:
    """Aggregate distinct dates into a sorted string array, whose size the calendar bounds."""
    return sort_array(collect_set(date_col)).cast("array<string>")


def get_distinct_dates(df: DataFrame, date_col: Column | str) -> list[str]:
    """Return the distinct non-null dates in ``df`` as sorted strings."""
    dates_df = df.select(date_col).toDF("day").dropna().distinct()
    return sorted(
        row.day for row in dates_df.select(dates_df.day.cast("string")).collect()
    )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table partitioned by ``date_column``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType | str
    date_column: str

    def by_date(self, df: DataFrame) -> DataFrame:
        """Rebalance by date to write fewer files. Unlike repartition, this splits skewed dates."""
        return df.hint("rebalance", self.date_column)

    def dates(self) -> list[str]:
        """List the dates of the existing partitions."""
        return [
            partition_dir.rpartition("=")[2]
            for partition_dir in glob_paths(self.spark, self._partitions(None))
        ]

    def has_any(self, dates: Collection[str] | None = None) -> bool:
        """Check whether any partition exists, considering only ``dates`` if given."""
        return path_exists(self.spark, self._partitions(dates))

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given dates without listing the other partitions."""
        if not self.has_any(dates):
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        paths = (
            [self.path]
            if dates is None
            else glob_paths(self.spark, self._partitions(dates))
        )
        return reader.parquet(*paths)

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions.

        Hadoop's v1 output committer commits all completed tasks under its attempt ID, including
        those left behind by a killed write. Each append therefore uses its own random attempt ID.
        """
        writer = _create_writer(self.by_date(df))
        writer.option("mapreduce.job.application.attempt.id", randbits(31))
        writer.parquet(self.path, "append", self.date_column)

    def append_unseen(
        self, df: DataFrame, key_cols: Sequence[str], dates: Sequence[str] | None = None
    ) -> None:
        """Append the rows whose key is not already in the table. Keys must be unique in ``df``.

        A key always has the same date, so only the partitions for the dates in ``df`` are read.
        Callers that already know a superset of those dates can pass it as ``dates``. Deduplicating
        against the table catches arbitrarily late duplicates without unbounded streaming state on
        the executors.
        """
        if self.has_any():
            dates = get_distinct_dates(df, self.date_column) if dates is None else dates
            df = df.join(self.read(dates), list(key_cols), "anti")
        self.append(df)

    def replace_date(self, df: DataFrame, partition_date: date | str) -> None:
        """Overwrite one date partition with ``df``, which may omit the date column."""
        partition_dir = f"{self.path}/{self.date_column}={partition_date}"
        _create_writer(df.drop(self.date_column)).parquet(partition_dir, "overwrite")

    def replace(self, df: DataFrame, dates: Collection[str]) -> None:
        """Overwrite the given date partitions with ``df``, emptying any for which it has no rows.

        The input is not repartitioned. Call :meth:`by_date` first if a shuffle has mixed its dates.
        """
        observation = Observation()
        observed_df = df.observe(
            observation, collect_dates_expr(self.date_column).alias("dates")
        )
        writer = _create_writer(observed_df).option("partitionOverwriteMode", "DYNAMIC")
        writer.parquet(self.path, "overwrite", self.date_column)
        for partition_date in set(dates) - set(observation.get["dates"]):
            if self.has_any([partition_date]):
                self.replace_date(df.limit(0), partition_date)

    def rewrite(self, df: DataFrame, dates: Sequence[str]) -> None:
        """Overwrite partitions like :meth:`replace`, for data derived from this table.

        Parquet overwrites are not atomic, so an interrupted one would destroy the only source of
        the new rows. The data is therefore staged first, and a marker file records the pending
        dates until the overwrite completes. Call :meth:`recover` before reading data to rewrite.
        """
        if not self.has_any(dates):
            self.replace(df, dates)
            return
        _create_writer(df).parquet(self._staged, "overwrite")
        write_note(self.spark, self._pending, " ".join(dates) + "\n")
        self.recover()

    def recover(self) -> None:
        """Complete any pending rewrite by overwriting its partitions with the staged data."""
        marker_text = read_text_file(self.spark, self._pending)
        if marker_text.endswith("\n"):
            staged_df = self.spark.read.schema(self.schema).parquet(self._staged)
            self.replace(staged_df, marker_text.split())
            write_note(self.spark, self._pending, "")

    @property
    def _staged(self) -> str:
        return f"{self.path}.staged"

    @property
    def _pending(self) -> str:
        return f"{self._staged}/_pending"

    def _partitions(self, dates: Collection[str] | None) -> str:
        date_glob = "*" if dates is None else "{" + ",".join(dates) + "}"
        return f"{self.path}/{self.date_column}={date_glob}"


def _create_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
