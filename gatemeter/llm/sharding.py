"""A uniform shuffle of a whole table into equal shards, with built-in functions only.

The first pass scatters the rows into small buckets by a seeded hash. The second shuffles each
bucket by Fisher-Yates. The buckets, laid end to end, are a uniformly random order of all rows,
which is cut into shards. The rows are never sorted as a whole. They cross the network once, or
twice if some are copies that must first be told apart.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from gatemeter.functions.measures import total
from gatemeter.llm.tables import save
from gatemeter.scaling.copies import with_duplicate_index
from gatemeter.scaling.ordering import RangePartitionedGroups

BUCKET_BYTES = 16 * 2**20
# Arrays in SQL are immutable, so each swap copies its bucket's order. This keeps that cheap.
BUCKET_ROWS = 1024


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add to each row a ``shard`` from 0 and a gapless ``slot`` in it, replacing such columns.

    Shards differ by at most one row. The result depends on the rows and the arguments, not on how
    the input is split. All columns are hashed, nulls included, and copies of a row are scattered
    independently, so no key can crowd a bucket. An empty table stays empty.
    """
    if min(shards, bucket_bytes, bucket_rows) < 1:
        raise ValueError("the number of shards and the bucket sizes must be positive")
    rows = rows.drop("shard", "slot")
    fields = [col("record")[name] for name in rows.columns]
    hashable = [
        field.cast("string") if "map<" in kind else field
        for field, (_, kind) in zip(fields, rows.dtypes)
    ]
    content = xxhash64(lit(seed), *hashable, *map(isnull, fields))
    size = sum(coalesce(octet_length(field.cast("string")), lit(0)) for field in fields)

    records = rows.select(struct("*").alias("record"))
    count, all_bytes, repeated = (
        records.groupBy(content)
        .agg(F.count("*").alias("copies"), F.sum(size).alias("bytes"))
        .agg(total("copies"), total("bytes"), count_if(col("copies") > 1))
        .first()
    )
    if repeated:
        # Grouping by the rows themselves would alter the nulls in their maps.
        digest = struct(content, xxhash64(content, *hashable)).alias("digest")
        records = save(with_duplicate_index(records, "copy", digest=digest))
    ticket = xxhash64(content, col("copy") if repeated else lit(0).cast("long"))
    buckets = max(1, -(-all_bytes // bucket_bytes), -(-count // bucket_rows))
    scattered = records.select("record", ticket.alias("ticket")).withColumn(
        "bucket", pmod("ticket", lit(buckets))
    )

    sizes = save(
        scattered.groupBy("bucket").agg(F.count("*").cast("int").alias("size"))
    )
    orders = (
        RangePartitionedGroups.of(sizes, [], ["bucket"])
        .with_running_sums(stop="size")
        .rows
    )
    orders = orders.repartition("bucket").select(
        "bucket",
        (col("stop") - col("size")).alias("first"),
        fisher_yates(col("size"), lit(seed), col("bucket")).alias("order"),
    )
    arrival = row_number().over(Window.partitionBy("bucket").orderBy("ticket"))
    return (
        scattered.withColumn("arrival", arrival)
        .join(orders.hint("merge"), "bucket")
        .withColumn("position", col("first") + element_at("order", col("arrival")))
        .withColumn("shard", expr(f"position * {shards} div {max(count, 1)}"))
        .select(
            "record.*",
            col("shard").cast("int"),
            expr(f"position - (shard * {count} + {shards - 1}) div {shards}").alias(
                "slot"
            ),
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder per shard under a new ``path``, without another shuffle.

    Every file is sorted by slot, so merging a shard's files gives its order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def fisher_yates(count: Column, *key: Column) -> Column:
    """A random order of 0 to ``count - 1``: each is appended and swapped with a random place."""

    def swap_in(order: Column, item: Column) -> Column:
        pick = pmod(xxhash64(*key, item), item + 1).cast("int")
        before = F.slice(order, 1, pick)
        displaced = F.slice(order, pick + 1, 1)
        return concat(before, array(item), F.slice(order, pick + 2, item), displaced)

    return aggregate(sequence(lit(0), count - 1), array().cast("array<int>"), swap_in)
