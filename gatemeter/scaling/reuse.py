"""Helpers that avoid recomputation: work directories, checkpoints, caching and pushdown barriers."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, inline, struct

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def is_single_machine(spark: SparkSession) -> bool:
    """Check whether Spark runs in local mode, where a local directory acts as shared storage."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out. It gets a temporary folder, which
    goes when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir:
            if not is_single_machine(spark):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="gatemeter-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(configured_dir or temp_dir)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Materialize the DataFrame and collect small aggregate metrics in the same pass."""
    observation = Observation()
    names = [f"_{i}" for i in range(len(aggregates))]
    metric_exprs = [
        aggregate.alias(name) for aggregate, name in zip(aggregates, names, strict=True)
    ]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    metrics = observation.get
    return materialized_df, [metrics[name] for name in names]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Spark pushes a filter through a projection by inlining the projection's expressions. It does
    not push a filter on a generator's output, so the values are passed through a generator.
    """
    other_cols = rows.drop(*columns).columns
    return rows.withColumns(columns).select(
        *other_cols, inline(array(struct(*columns)))
    )
