"""Apply a Python generator to each partition, with Arrow transfer and bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WIDE_BATCH_ROWS = 256
NARROW_BATCH_ROWS = 8192

Item = TypeVar("Item")


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary").alias(column)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = WIDE_BATCH_ROWS,
) -> DataFrame:
    """Apply ``func`` to each partition's rows as tuples and return the rows it yields.

    Output is flushed every ``batch_rows`` rows and at the end of each input batch. Spark caps the
    byte size of input batches, so long texts do not accumulate in memory.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches_read = 0

        def iter_rows() -> Iterator[tuple]:
            nonlocal batches_read
            for batch in batches:
                batches_read += 1
                for start in range(0, batch.num_rows, WIDE_BATCH_ROWS):
                    yield from zip(
                        *(
                            c.to_pylist()
                            for c in batch.slice(start, WIDE_BATCH_ROWS).columns
                        )
                    )

        for _, output_rows in groupby(func(iter_rows()), key=lambda _: batches_read):
            while chunk := list(islice(output_rows, batch_rows)):
                columns = [
                    pa.array(values, f.type)
                    for values, f in zip(zip(*chunk), arrow_schema)
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, output_schema)


def chunk_by_weight(
    items: Iterable[Item], weight: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, ending each once its total weight reaches ``limit``."""
    chunk, chunk_weight = [], 0
    for item in items:
        chunk.append(item)
        chunk_weight += weight(item)
        if chunk_weight >= limit:
            yield chunk
            chunk, chunk_weight = [], 0
    if chunk:
        yield chunk
