"""Check that skew-resistant operators match their standard equivalents and balance work across tasks."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, spark_partition_id

from gatemeter.jobs import settings
from gatemeter.operators.load import sum_active_requests
from gatemeter.scaling.concurrency import run_concurrently
from gatemeter.scaling.copies import with_duplicate_index
from gatemeter.scaling.dominance import with_dominator_count
from gatemeter.scaling.joins import (
    KEY_FILTER_SETTING,
    join_lookup,
    join_salted,
    bloom_filter_by_keys,
)
from gatemeter.scaling.ordering import SLICE_COLUMN, RangePartitionedGroups
from gatemeter.scaling.quantiles import exact_quantiles
from gatemeter.scaling.reuse import get_checkpoint_dir
from gatemeter.scaling.sizing import get_shuffle_partitions
from gatemeter.session import changed_settings
from gatemeter.streaming.ingest import join_entries_to_reports
from tests.support import assert_rows_equal, assert_results_equal

NUM_ROWS = 6000
SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key, plus some null keys and values."""
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 301) END AS key",
        "nullif(pmod(hash(id), 50) - 10, 3) AS value",
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_range_partitioned_groups_match_window_functions(skewed, by):
    window = Window.partitionBy(*by).orderBy("value", "id")
    expected_df = (
        skewed.withColumn("before", lag("id").over(window))
        .withColumn("so_far", F.sum("value").over(window))
        .withColumn("highest", F.max("before").over(window))
    )
    groups = (
        RangePartitionedGroups.of(skewed, by, ["value", "id"])
        .with_previous(before="id")
        .with_running_sums(so_far="value")
        .with_running_maxima(highest="before")
    )
    assert_results_equal(groups.rows, expected_df)


def test_range_partitioning_splits_hot_key(skewed):
    sizes_df = (
        RangePartitionedGroups.of(skewed, ["key"], ["id"])
        .sliced.groupBy(SLICE_COLUMN)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < NUM_ROWS / 12


def test_exact_quantiles_match_numpy(skewed):
    probabilities = {"least": 0.0, "median": 0.5, "tail": 0.99, "most": 1.0}
    groups = {}
    for row in skewed.dropna(subset="value").collect():
        groups.setdefault(row.key, []).append(row.value * row.id)
    assert_rows_equal(
        exact_quantiles(skewed, col("value") * col("id"), ["key"], probabilities),
        [
            (
                key,
                len(group),
                *np.quantile(np.array(group, float), list(probabilities.values())),
            )
            for key, group in groups.items()
        ],
    )


def test_exact_quantiles_include_infinite_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("inf"),)], "value double")
    quantiles_df = exact_quantiles(df, col("value"), [], {"median": 0.5, "tail": 0.9})
    assert_rows_equal(quantiles_df, [(3, 2.0, float("inf"))])


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_lookup_join_matches_standard_join(skewed, how, broadcast_limit):
    lookup_df = (
        skewed.filter("key <> '5'").groupBy("key").agg(F.max("id").alias("last"))
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how, broadcast_limit)
    assert_results_equal(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key(spark, skewed):
    with changed_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = join_salted(skewed, skewed.select("key").distinct(), ["key"])
        sizes_df = joined_df.groupBy(spark_partition_id()).count()
        assert sizes_df.agg(F.max("count")).first()[0] < NUM_ROWS / 3


def measure_task_skew(build_df):
    """Return the ratio of the largest partition size to an even split, and the total row count."""
    with changed_settings(SparkSession.active(), SHUFFLE_JOIN_CONF):
        sizes = [
            row[1] for row in build_df().groupBy(spark_partition_id()).count().collect()
        ]
    return max(sizes) / (
        sum(sizes) / get_shuffle_partitions(SparkSession.active())
    ), sum(sizes)


@pytest.mark.parametrize(
    ("hot_entries", "hot_reports"), [(True, True), (True, False), (False, True)]
)
def test_hot_request_id_matches_are_balanced_across_tasks(
    spark, hot_entries, hot_reports
):
    def make_join_input(is_hot, *columns):
        key_expr = (
            "if(id % 3 = 0, 0, id)" if is_hot else "if(id % 3 = 0 AND id < 60, 0, id)"
        )
        return spark.range(3000).selectExpr(f"{key_expr} AS request_id", *columns)

    timestamp_expr = "600000000 + id"
    entries_df = make_join_input(
        hot_entries, "id AS entry_id", f"{timestamp_expr} AS logged_at"
    )
    reports_df = make_join_input(
        hot_reports, "id AS report_id", f"{timestamp_expr} AS reported_at"
    )
    placeholder_cols = (
        "model",
        "cost",
        "logged_date",
        "latency_ms",
        "status",
        "quality_score",
    )
    entries_df = entries_df.withColumns(dict.fromkeys(placeholder_cols, lit(0)))
    skew_ratio, match_count = measure_task_skew(
        lambda: join_entries_to_reports(entries_df, reports_df)
    )
    assert match_count == 2000 + 1000 * (1000 if hot_entries and hot_reports else 20)
    assert skew_ratio <= 2


def test_subsecond_burst_is_balanced_across_tasks(spark):
    logs_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS user_id", "timestamp_micros(id) AS timestamp"
    )
    skew_ratio, start_count = measure_task_skew(
        lambda: sum_active_requests(logs_df, "user_id", lit(5000), level=lit(1)).filter(
            "level > 0"
        )
    )
    assert start_count == 30_000 and skew_ratio <= 2


def test_saturated_bloom_filter_has_no_false_negatives(spark, skewed):
    keys_df = skewed.filter("id % 5 = 0")
    spark.conf.set(KEY_FILTER_SETTING, "64")
    try:
        assert keys_df.exceptAll(
            bloom_filter_by_keys(skewed, keys_df, ["id"])
        ).isEmpty()
    finally:
        spark.conf.unset(KEY_FILTER_SETTING)


def test_rejects_local_warehouse_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(settings, "is_single_machine", lambda _: False)
    with pytest.raises(ValueError, match="local"):
        settings.Settings().namespace(spark)


def test_duplicate_index_is_contiguous_across_chunks(spark):
    counts = Counter({"many": 25, "full": 10, "one": 1, None: 11})
    df = spark.createDataFrame([(text,) for text in counts.elements()], "text string")
    expected = [(text, i) for text, count in counts.items() for i in range(count)]
    assert_rows_equal(with_duplicate_index(df, "copy", chunk_size=10), expected)


def test_dominator_counts_match_brute_force(spark):
    randrange = random.Random(0).randrange
    points = [
        (i, randrange(2), randrange(6), randrange(40), randrange(3)) for i in range(300)
    ] + [(-1, 9, 0, 0, 0)]

    def dominates(a, b):
        return a[1] == b[1] and a[2:] != b[2:] and all(map(int.__le__, a[2:], b[2:]))

    df = spark.createDataFrame(points, "id int, league int, x int, y int, z int")
    assert_rows_equal(
        with_dominator_count(
            df, ["league"], [col(name) for name in "xyz"], "beaten_by"
        ),
        [
            (*point, sum(dominates(other, point) for other in points))
            for point in points
        ],
    )


def test_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
