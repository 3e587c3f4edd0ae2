"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.session import saved

# Rows handled at once inside a task, so that very long texts in one Arrow
# batch do not multiply a worker's memory.
ROWS_AT_ONCE = 128


def map_rows(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch],
             schema: str) -> DataFrame:
    """Apply ``fn`` to Arrow batches of at most ``ROWS_AT_ONCE`` rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield fn(batch.slice(start, ROWS_AT_ONCE))
    return df.mapInArrow(run, schema)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null is empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def ranked(df: DataFrame, order: list, purpose: str) -> DataFrame:
    """A saved copy of ``df`` with the column ``id``: each row's position, from
    0 and without gaps, in the given order.  Rows are sorted by range over all
    tasks; only one count per sorted range reaches the driver."""
    rows = saved(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), purpose)
    part = F.shiftright("_at", 33)
    sizes = rows.groupBy(part.alias("part")).count().orderBy("part").collect()
    starts, start = [], 0
    for size in sizes:
        starts += [F.lit(size["part"]), F.lit(start)]
        start += size["count"]
    first = F.create_map(*starts)[part] if starts else F.lit(0)
    place = first.cast("bigint") + F.col("_at").bitwiseAND(2**33 - 1)
    return rows.withColumn("id", place.cast("int")).drop("_at")


def parts(df: DataFrame, keys: list[str], rows: int) -> Iterator[tuple[pa.Table, bool]]:
    """A table of any size as Arrow tables of about ``rows`` rows, split by a
    hash of ``keys``, each with whether it is the last.  Each is small enough
    to be sent to every task; a larger table only means more of them."""
    number = df.count() // rows + 1
    part = F.pmod(F.xxhash64(*keys), F.lit(number))
    for i in range(number):
        yield df.where(part == i).toArrow(), i == number - 1
