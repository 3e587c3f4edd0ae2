"""The hourly shop summary, kept up to date while log lines arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.timecols import ticks
from shoplens.operators.summary import count_activity, dated_lines, summarise
from shoplens.sources.rawlog import REJECT_COLUMNS
from shoplens.streaming.sinks import batch_sink, file_sink, replace_partitions
from shoplens.streaming.statelog import StateLog
from shoplens.streaming.windows import Clock, event_time


def shop_summary_stream(lines: DataFrame, output: str, checkpoint: str, delay,
                        size="1 hour", trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep ``output/summary`` at one row per window, replaced whenever a line of
    that window arrives, and add invalid lines with their reason to
    ``output/quarantine``.

    The two tables are written by a query each, with checkpoints of their own.
    Spark counts per (window, visitor) and drops the counts of windows that lie
    more than ``delay`` behind the latest line; so does the log of counts from
    which changed windows are added up."""
    size_t = ticks(size)
    dated = dated_lines(lines)
    bad = dated.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    quarantine = file_sink(bad, os.path.join(output, "quarantine"),
                           os.path.join(checkpoint, "quarantine"), trigger)

    valid = event_time(dated.where(F.col("reason").isNull()), "time", delay)
    counts = count_activity(valid, F.window("ts", f"{size_t} seconds").alias("window"))
    counts = counts.select(F.unix_seconds("window.start").alias("w"), "visitor", "pv", "created",
                           "payments", "receipts")
    log = StateLog(os.path.join(output, "_state"), ["w", "visitor"])
    clock = Clock(delay)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # The windows still open under the watermark, a short list.
            touched = [row["w"] for row in batch.select("w").distinct().collect()]
            current = log.add(batch, batch_id)
        finally:
            batch.unpersist()
        if touched:
            rows = summarise(current.where(F.col("w").isin(touched)), size)
            # A changed window replaces its own folder only.
            replace_partitions(rows.withColumn("start", F.unix_seconds("window_end") - size_t),
                               os.path.join(output, "summary"), "start")
        passed = clock.watermark_ms() // 1000
        log.finish(current, batch_id, F.col("w") + size_t > passed, passed)

    clock.query = batch_sink(counts, handle, os.path.join(checkpoint, "summary"), trigger,
                             mode="update")
    return [clock.query, quarantine]


def read_shop_summary(spark: SparkSession, output: str) -> DataFrame:
    """The summary written by :func:`shop_summary_stream`."""
    return (spark.read.parquet(os.path.join(output, "summary"))
            .select("window_end", "pv", "uv", "created", "payments", "receipts"))
