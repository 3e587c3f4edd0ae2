"""Continuous decoding of CSV log files as they land in a folder.

Each new file is read whole so that line numbers are known; its lines are
decoded with the same column expressions as the batch decoder.  Every
micro-batch writes valid rows to the kind's table and bad lines with their
reason to a quarantine table, each into a per-batch folder, so a replayed
batch replaces its earlier attempt and a restart neither loses nor repeats
rows.  File names are stored relative to the landing folder, for example
``behavior/2026-03-02/part-000-00000.csv``.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.rawlog import (
    BEHAVIOR_COLUMNS,
    ORDER_COLUMNS,
    RECEIPT_COLUMNS,
    REJECT_COLUMNS,
    decode_lines,
)
from shoplens.streaming.sinks import batch_sink, read_batches, write_batch

# Scheme and host of a file's address.
ADDRESS = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

KIND_COLUMNS = {"behavior": BEHAVIOR_COLUMNS, "orders": ORDER_COLUMNS,
                "receipts": RECEIPT_COLUMNS}


def landed_lines(spark: SparkSession, landing: str, kind: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw lines (``file_name, line_no, line``) of the files that
    land under ``landing/<kind>/``."""
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(os.path.join(landing, kind))
    # Spark reports full addresses (file:///a, hdfs://host/a); compare paths only.
    root = re.sub(ADDRESS, "", landing) if re.match(ADDRESS, landing) else os.path.abspath(landing)
    root = root.rstrip("/") + "/"
    path = F.regexp_replace(F.input_file_name(), ADDRESS, "")
    rel = F.substring_index(path, root, -1)
    lines = F.split(F.col("value"), "\n", -1)
    # A file ends with a line feed, which leaves one empty piece at the end.
    body = F.when(F.col("value").endswith("\n"), F.slice(lines, 1, F.size(lines) - 1)) \
            .otherwise(lines)
    return (files.select(rel.alias("file_name"), F.posexplode(body).alias("pos", "line"))
                 .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                         "line"))


def ingest_stream(lines: DataFrame, kind: str, output: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Decode a stream of raw lines of one kind: valid rows to
    ``output/rows``, rejects with their reason to ``output/rejects``."""
    columns = KIND_COLUMNS[kind]

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_lines(batch).persist()
        try:
            valid = decoded.where(F.col("reason").isNull() & (F.col("kind") == kind))
            write_batch(valid.select(*columns), os.path.join(output, "rows"), batch_id)
            write_batch(decoded.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS),
                        os.path.join(output, "rejects"), batch_id)
        finally:
            decoded.unpersist()

    return batch_sink(lines, handle, checkpoint, trigger)


def read_ingested(spark: SparkSession, output: str, kind: str) -> DataFrame:
    """Valid rows written by :func:`ingest_stream`."""
    return read_batches(spark, os.path.join(output, "rows")).select(*KIND_COLUMNS[kind])


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Rejected lines written by :func:`ingest_stream`."""
    return read_batches(spark, os.path.join(output, "rejects")).select(*REJECT_COLUMNS)
