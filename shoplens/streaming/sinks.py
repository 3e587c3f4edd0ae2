"""Exactly-once outputs for streaming jobs.

``foreachBatch`` may run a micro-batch again after a failure or restart.
Each batch therefore writes into its own ``batch=<id>`` folder with
overwrite, so a replayed batch replaces its earlier attempt instead of
adding rows twice, and readers see every batch exactly once.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


# Tasks that write the folders of a partitioned table.
WRITERS = 32


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=None) -> None:
    """Write one micro-batch's rows to ``path/batch=<batch_id>`` (idempotent),
    optionally partitioned further by ``partition_by`` columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(path, f"batch={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by :func:`write_batch` under ``path`` (``batch`` column
    included); empty when nothing was written yet."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions of a Parquet table that ``df`` holds in full; all
    others stay as they are.  Doing it again gives the same table.

    The number of tasks is given, as Spark would merge few rows into one task,
    which then writes all folders in turn."""
    (df.repartition(WRITERS, partition).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))


def apply_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """``trigger`` as keyword arguments of ``DataStreamWriter.trigger``, for
    example ``{"availableNow": True}`` or ``{"processingTime": "1 minute"}``."""
    return writer.trigger(**trigger) if trigger else writer


def file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
              mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder; the file sink's commit log makes
    the output exactly-once across restarts."""
    writer = (df.writeStream.format("parquet").outputMode(mode)
                .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return apply_trigger(writer, trigger).start()


def batch_sink(df: DataFrame, handler, checkpoint: str, trigger: dict | None = None,
               mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` per micro-batch with a checkpoint."""
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                .foreachBatch(handler))
    if name:
        writer = writer.queryName(name)
    return apply_trigger(writer, trigger).start()


def console_sink(df: DataFrame, label: str | None = None, checkpoint: str | None = None,
                 trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    """Print a stream's rows to standard output, each row tagged with
    ``label`` when given (for watching a job, not for results)."""
    if label:
        df = df.select(F.lit(label).alias("label"), "*")
    writer = df.writeStream.format("console").outputMode(mode).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def late_rows(query: StreamingQuery) -> int:
    """Rows that a query has dropped since it started because the watermark had
    passed them, as far as its recent progress reports reach.  Streams of sliding
    windows drop such rows without counting them."""
    return sum(operator["numRowsDroppedByWatermark"]
               for progress in query.recentProgress for operator in progress["stateOperators"])
