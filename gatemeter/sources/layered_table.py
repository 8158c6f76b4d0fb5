"""Keyed merge-on-read Parquet tables, where an upsert writes only the changed rows.

Each merge writes a new directory, a *layer*, with the new rows partitioned by date and tombstones
for the rows they replace. A manifest listing the active layers is written last, so merges are
atomic: a failed merge has no effect and readers never see partial writes. Data files are immutable.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, explode, lit, struct, when
from pyspark.sql.types import StructType

from gatemeter.functions.measures import total
from gatemeter.operators.ranking import get_latest_records
from gatemeter.scaling.joins import (
    broadcast_if_small,
    bloom_filter_by_keys,
    estimate_row_bytes,
)
from gatemeter.sources.dated_table import MAX_ROWS_PER_FILE, collect_dates_expr
from gatemeter.sources.files import glob_paths, read_text_file, write_note

MOST_LAYERS_PER_DATE = 32

LAYER_COLUMN = "layer"
REPLACES_COLUMN = "replaces"

_PARTITION_STRUCT_TYPE = f"struct<{LAYER_COLUMN} int, date date>"
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class _Manifest:
    """Table metadata: latest layer and its label, directories per date, tombstone bytes per layer."""

    layer: int = 0
    label: str | None = None
    folders: dict[str, list[tuple[int, str]]] = field(default_factory=dict)
    replaced_bytes: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class LayeredTable:
    """A single-writer table with one row per ``key``, partitioned by ``date_column``."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    date_column: str

    @cached_property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    def is_started(self) -> bool:
        """Return whether at least one layer has been committed."""
        return self._note().layer > 0

    def last_label(self) -> str | None:
        """Return the label of the last merge, which lets a writer detect a replayed batch."""
        return self._note().label

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given date partitions."""
        manifest = self._note()
        rows = self._scan(manifest, "rows", dates).select(*self.columns, LAYER_COLUMN)
        if tombstone_layers := {
            layer for layer, _ in self._folders(manifest, "replaced", dates)
        }:
            tombstones = self._scan(manifest, "replaced", dates).select(
                *self.key, f"old.{LAYER_COLUMN}"
            )
            size_bytes = sum(
                manifest.replaced_bytes[str(layer)] for layer in tombstone_layers
            )
            rows = rows.join(
                broadcast_if_small(tombstones, size_bytes),
                [*self.key, LAYER_COLUMN],
                "anti",
            )
        return rows.select(*self.columns)

    def look_up(
        self,
        keys_df: DataFrame,
        columns: Sequence[str],
        dates: Collection[str] | None = None,
    ) -> DataFrame:
        """Return ``columns`` of the current rows matching ``keys_df``, plus any false positives.

        A Bloom filter drops other rows during the scan, so the shuffle does not grow with the
        table. An updated row must carry the ``replaces`` value returned here. If ``dates`` is
        given, it must include the partitions that currently hold the rows.
        """
        stored_df = self._scan(self._note(), "rows", dates)
        location = struct(LAYER_COLUMN, col(self.date_column).alias("date")).alias(
            REPLACES_COLUMN
        )
        versions = bloom_filter_by_keys(
            stored_df.select(*self.key, location, *columns), keys_df, self.key
        )
        return get_latest_records(versions, self.key, [REPLACES_COLUMN])

    def merge(self, rows: DataFrame, label: str | None = None) -> None:
        """Atomically upsert ``rows``. Updates to existing rows must have ``replaces`` set."""
        manifest = self._add_layer(rows, label, instead_of=())
        to_compact = [
            day
            for day, entries in manifest.folders.items()
            if len(dict(entries)) > MOST_LAYERS_PER_DATE
        ]
        if to_compact:
            self._add_layer(self.read(to_compact), label, instead_of=to_compact)

    def refresh(
        self, name: str, recompute: Callable[[DataFrame, Sequence[str]], None]
    ) -> None:
        """Update a derived table by calling ``recompute`` on the dates changed since its last refresh."""
        manifest = self._note()
        checkpoint_path = f"{self.path}/_refreshed_{name}"
        checkpoint = read_text_file(self.spark, checkpoint_path)
        last_layer = int(checkpoint) if checkpoint.endswith("\n") else 0
        if dates := sorted(
            day
            for day, entries in manifest.folders.items()
            if entries[-1][0] > last_layer
        ):
            recompute(self.read(dates), dates)
            write_note(self.spark, checkpoint_path, f"{manifest.layer}\n")

    def unused_folders(self) -> list[str]:
        """List the directories made obsolete by compaction, which can be deleted between merges."""
        manifest = self._note()
        active_dirs = tuple(
            self._folder(layer, kind, day).removeprefix(self.path)
            for day, entries in manifest.folders.items()
            for layer, kind in entries
        )
        return [
            f
            for f in glob_paths(self.spark, self._folder("*", "*", "*"))
            if not f.endswith(active_dirs)
        ]

    def _add_layer(
        self, rows: DataFrame, label: str | None, instead_of: Sequence[str]
    ) -> _Manifest:
        manifest = self._note()
        write_metrics = Observation()
        manifest.layer, manifest.label = manifest.layer + 1, label
        if REPLACES_COLUMN not in rows.columns:
            rows = rows.withColumn(
                REPLACES_COLUMN, lit(None).cast(_PARTITION_STRUCT_TYPE)
            )
        is_data_row = col("kind") == "rows"
        old_location = col(REPLACES_COLUMN)
        kinds = when(old_location.isNull(), lit(["rows"])).otherwise(
            lit(["rows", "replaced"])
        )
        value_columns = {
            c: when(is_data_row, col(c)) for c in self.columns if c not in self.key
        }
        (
            rows.withColumn("kind", explode(kinds))
            .withColumns(value_columns)
            .select(
                *self.columns, "kind", when(~is_data_row, old_location).alias("old")
            )
            .hint("rebalance", "kind", self.date_column)
            .observe(
                write_metrics,
                collect_dates_expr(self.date_column).alias("rows"),
                collect_dates_expr("old.date").alias("replaced"),
                total(when(~is_data_row, estimate_row_bytes(*self.key))).alias("bytes"),
            )
            .write.options(
                maxRecordsPerFile=MAX_ROWS_PER_FILE, partitionOverwriteMode="STATIC"
            )
            .parquet(
                f"{self.path}/{LAYER_COLUMN}={manifest.layer}",
                "overwrite",
                ["kind", self.date_column],
            )
        )
        manifest.folders |= {day: [(manifest.layer, "compacted")] for day in instead_of}
        for kind in ("rows", "replaced"):
            for day in write_metrics.get[kind]:
                manifest.folders.setdefault(day, []).append((manifest.layer, kind))
        manifest.replaced_bytes[str(manifest.layer)] = write_metrics.get["bytes"]
        tombstone_layers = {
            str(layer) for layer, _ in self._folders(manifest, "replaced", None)
        }
        manifest.replaced_bytes = {
            layer: manifest.replaced_bytes[layer] for layer in tombstone_layers
        }
        manifest_path = f"{self.path}/_notes/{manifest.layer:010}"
        write_note(self.spark, manifest_path, json.dumps(asdict(manifest)) + "\n")
        return manifest

    def _note(self) -> _Manifest:
        for manifest_path in sorted(
            glob_paths(self.spark, f"{self.path}/_notes/*"), reverse=True
        ):
            if (text := read_text_file(self.spark, manifest_path)).endswith("\n"):
                return _Manifest(**json.loads(text))
        return _Manifest()

    def _folder(self, layer: int | str, kind: str, day: str) -> str:
        if kind == "replaced" and self.date_column not in self.key:
            day = _NULL_DATE_PARTITION
        return (
            f"{self.path}/{LAYER_COLUMN}={layer}/kind={kind}/{self.date_column}={day}"
        )

    @staticmethod
    def _folders(
        manifest: _Manifest, kind: str, dates: Collection[str] | None
    ) -> list[tuple[int, str]]:
        days = manifest.folders if dates is None else dates
        return [
            (layer, day)
            for day in days
            for layer, dir_kind in manifest.folders.get(day, ())
            if dir_kind == kind
        ]

    def _scan(
        self, manifest: _Manifest, kind: str, dates: Collection[str] | None
    ) -> DataFrame:
        schema = f"{self.schema}, old {_PARTITION_STRUCT_TYPE}, {LAYER_COLUMN} int, kind string"
        paths = {
            self._folder(layer, kind, day)
            for layer, day in self._folders(manifest, kind, dates)
        }
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*sorted(paths))
