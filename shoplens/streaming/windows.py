"""Windowed traffic and marketing counts on streams.

Tumbling counts use Spark's own watermarked aggregation in append mode: an
hour is written once, when the watermark passes its end.

Sliding windows are not aggregated per window on the stream (a 1-hour
window sliding by 5 seconds would put every event into 720 state rows).
Instead every micro-batch adds its counts per key and pane to a stored log, and
the batch sliding-window operator computes the windows that a micro-batch closes
or changes from them (see :mod:`shoplens.streaming.statelog`).  The counts of all
open panes so lie in files, not in the memory of a state store.  Results are Parquet
tables partitioned by blocks of time; a micro-batch replaces the blocks it
touches as a whole, so a table holds each window once and a repeated
micro-batch changes nothing.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.hashing import bitmap_offset
from shoplens.functions.timecols import floor_to, ticks, to_timestamp_col
from shoplens.operators.sliding import counts_from_panes, pane_counts, top_n_from_panes
from shoplens.operators.traffic import BITMAP_BITS, PAGE_VIEW
from shoplens.streaming.sinks import batch_sink, file_sink, replace_partitions
from shoplens.streaming.statelog import StateLog


# Sets that an hour's visitors are kept in.
USER_PARTS = 1024


def event_time(df: DataFrame, time_col: str, delay, time_unit: str = "s") -> DataFrame:
    """Add the ``ts`` event-time column and a watermark ``delay`` behind the
    latest event time seen."""
    return (df.withColumn("ts", to_timestamp_col(time_col, time_unit))
              .withWatermark("ts", f"{int(ticks(delay))} seconds"))


def _page_views(events: DataFrame, delay) -> DataFrame:
    return event_time(events.where(F.col("behavior") == F.lit(PAGE_VIEW)), "timestamp", delay)


def page_views_stream(events: DataFrame, output: str, checkpoint: str, delay,
                      size="1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Append each hour's page-view count (``window_end, pv``) once the
    watermark passes the hour."""
    counts = (_page_views(events, delay)
              .groupBy(F.window("ts", f"{int(ticks(size))} seconds"))
              .agg(F.count(F.lit(1)).alias("pv"))
              .select(F.col("window.end").alias("window_end"), "pv"))
    return file_sink(counts, output, checkpoint, trigger)


def unique_visitors_stream(events: DataFrame, output: str, checkpoint: str, delay,
                           size="1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Append each hour's exact distinct page-view users (``window_end, uv``)
    once complete: the sets of users per (hour, part of the users) first, then
    their sizes added up per hour, as two chained watermarked aggregations.  A
    set takes far less state than a row for each user."""
    part = F.pmod(F.xxhash64("user_id"), F.lit(USER_PARTS)).alias("part")
    sets = (_page_views(events, delay)
            .groupBy(F.window("ts", f"{int(ticks(size))} seconds"), part)
            .agg(F.collect_set("user_id").alias("users")))
    counts = (sets.groupBy("window").agg(F.sum(F.size("users")).alias("uv"))
                  .select(F.col("window.end").alias("window_end"), "uv"))
    return file_sink(counts, output, checkpoint, trigger)


def unique_visitors_bloom_stream(events: DataFrame, output: str, checkpoint: str, delay,
                                 size="1 hour", bits: int = BITMAP_BITS,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Keep each hour's bitmap estimate of distinct page-view users current.

    State is the set of bits found in each (hour, chunk of 32,768 bits), so it
    grows with the visitors and an hour never holds more than ``bits`` of them.
    The output is a Parquet table with one row per hour, ``window_end, uv``,
    replaced as the hour goes on."""
    size_t = ticks(size)
    pos = bitmap_offset(F.col("user_id"), bits) + 1
    # Grouping by the event-time window lets the watermark drop an hour's
    # chunks from state once the hour can no longer change.
    chunks = (_page_views(events, delay)
              .select(F.window("ts", f"{size_t} seconds").alias("window"),
                      F.bitmap_bucket_number(pos).alias("chunk"),
                      F.bitmap_bit_position(pos).alias("bit"))
              .groupBy("window", "chunk")
              .agg(F.collect_set("bit").alias("bits"))
              .select(F.unix_seconds(F.col("window.start")).alias("w"), "chunk",
                      F.size("bits").cast("bigint").alias("set_bits")))
    log = StateLog(os.path.join(output, "_state"), ["w", "chunk"])
    clock = Clock(delay)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            # The hours still open under the watermark, a short list.
            touched = [r[0] for r in batch.select("w").distinct().collect()]
            current = log.add(batch, batch_id)
        finally:
            batch.unpersist()
        if touched:
            hours = (current.where(F.col("w").isin(touched))
                            .groupBy(F.col("w").alias("hour")).agg(F.sum("set_bits").alias("uv")))
            replace_partitions(
                hours.withColumn("window_end", to_timestamp_col(F.col("hour") + size_t)),
                output, "hour")
        passed = clock.watermark_ms() // 1000
        log.finish(current, batch_id, F.col("w") + size_t > passed, passed)

    clock.query = batch_sink(chunks, handle, checkpoint, trigger, mode="update")
    return clock.query


def read_bloom_stream(spark: SparkSession, output: str) -> DataFrame:
    """Hourly estimates written by :func:`unique_visitors_bloom_stream`."""
    return spark.read.parquet(output).select("window_end", "uv")


class Clock:
    """The watermark of the micro-batch that a query is running, from its last
    progress report: the latest event time seen before, less the delay.  In the
    first micro-batch after a start it is not known yet and taken as 0."""

    def __init__(self, delay):
        self.delay_ms = int(ticks(delay)) * 1000
        self.query: StreamingQuery | None = None

    def watermark_ms(self) -> int:
        progress = self.query and self.query.lastProgress
        seen = progress["eventTime"] if progress else {}
        times = [(name, datetime.fromisoformat(seen[name])) for name in ("watermark", "max")
                 if name in seen]
        return max([round(time.timestamp() * 1000) - (name == "max") * self.delay_ms
                    for name, time in times], default=0)


# --- sliding windows from panes ---------------------------------------------

def _sliding_stream(events: DataFrame, keys: list[str], time_col: str, time_unit: str,
                    delay, size_t: int, slide_t: int, compute: Callable, output: str,
                    checkpoint: str, trigger: dict | None, live: bool = False) -> StreamingQuery:
    """Keep the table of sliding windows that ``compute`` makes of pane counts.
    Each window appears once it is complete, or if ``live`` with its first row,
    to be replaced whenever it changes."""
    pane_t = math.gcd(size_t, slide_t)
    delay_t = ticks(delay, time_unit)
    log = StateLog(os.path.join(output, "_state"), [*keys, "pane_start"], sums=True,
                   spark=events.sparkSession)
    # Windows are stored in blocks as long as a window, by their end.
    block = floor_to("window_end", size_t)
    pane = F.col("pane_start")

    def publish(current: DataFrame, blocks: Callable) -> None:
        rows = compute(current).withColumn("block", block).where(blocks(F.col("block")))
        for name in ("window_start", "window_end"):
            if name in rows.columns:
                rows = rows.withColumn(name, to_timestamp_col(name, time_unit))
        replace_partitions(rows, output, "block")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = log.progress(batch, batch_id)
        if before is not None:
            # Rows of panes that have been handed over are too late.
            batch = batch.where(floor_to(time_col, pane_t) + pane_t > before)
        current = log.add(pane_counts(batch, keys, time_col, pane_t), batch_id)
        changed = (batch.groupBy(floor_to(time_col, size_t).alias("block"))
                        .agg(F.max(time_col).alias("last")).collect())
        # All rows before this time have arrived.
        passed = max([before or 0, *[r["last"] - delay_t for r in changed]])
        if live:
            # A pane's rows lie in windows that end in its own block or the next.
            touched = sorted({r["block"] + i for r in changed for i in (0, size_t)})
            if touched:
                publish(current.where(floor_to(pane, size_t).isin(
                            sorted({b - i for b in touched for i in (0, size_t)}))),
                        lambda b: b.isin(touched))
        elif passed > (before or 0):
            first = (before or 0) // size_t * size_t
            publish(current.where((pane >= first - size_t) & (pane < passed)),
                    lambda b: (b >= first) & (F.col("window_end") <= passed))
        log.finish(current, batch_id, pane >= passed // size_t * size_t - 2 * size_t, passed)

    rows = events.where(F.col(time_col).isNotNull()).select(*keys, time_col)
    return batch_sink(rows, handle, checkpoint, trigger)


def _top_n_compute(key: str, scope: list[str], size_t: int, slide_t: int, n: int):
    def compute(panes: DataFrame) -> DataFrame:
        top = top_n_from_panes(panes, key, size_t, slide_t, n, scope)
        return top.select("window_end", *scope, "rank", key, F.col("count").alias("view_count"))
    return compute


def _channel_compute(size_t: int, slide_t: int):
    def compute(panes: DataFrame) -> DataFrame:
        return counts_from_panes(panes, ["channel", "behavior"], size_t, slide_t)
    return compute


def top_n_stream(events: DataFrame, output: str, checkpoint: str, delay, key: str = "item_id",
                 scope=(), size="1 hour", slide="5 minutes", n: int = 3,
                 trigger: dict | None = None, live: bool = False) -> StreamingQuery:
    """Keep a table of each sliding window's top ``n`` values of ``key`` by page
    views (per ``scope`` columns, such as the category); rows with a null
    ``key`` or scope value are ignored.  A window appears once complete or, if
    ``live``, after the first micro-batch with a row in it, and its ranking is
    replaced whenever it changes.  Read it with :func:`read_top_n_stream`."""
    scope = list(scope)
    size_t, slide_t = ticks(size), ticks(slide)
    rows = events.where(F.col("behavior") == F.lit(PAGE_VIEW))
    for c in [key, *scope]:
        rows = rows.where(F.col(c).isNotNull())
    return _sliding_stream(rows, [*scope, key], "timestamp", "s", delay, size_t, slide_t,
                           _top_n_compute(key, scope, size_t, slide_t, n), output, checkpoint,
                           trigger, live)


def read_top_n_stream(spark: SparkSession, output: str, key: str = "item_id",
                      scope=()) -> DataFrame:
    """Rankings written by :func:`top_n_stream`:
    ``window_end, scope..., rank, key, view_count``."""
    return spark.read.parquet(output).select("window_end", *scope, "rank", key, "view_count")


def hot_items_stream(events: DataFrame, output: str, checkpoint: str, delay,
                     size="1 hour", slide="5 minutes", n: int = 3,
                     trigger: dict | None = None, live: bool = False) -> StreamingQuery:
    """The ``n`` most viewed items of each sliding window, as a stream
    (:func:`top_n_stream` by ``item_id``)."""
    return top_n_stream(events, output, checkpoint, delay, "item_id", (), size, slide, n,
                        trigger, live)


def read_hot_items_stream(spark: SparkSession, output: str) -> DataFrame:
    """Rankings written by :func:`hot_items_stream`."""
    return read_top_n_stream(spark, output, "item_id")


def channel_counts_stream(events: DataFrame, output: str, checkpoint: str, delay,
                          size="1 day", slide="5 seconds", exclude: str = "uninstall",
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of each complete sliding window's counts per (channel,
    behaviour); read with :func:`read_channel_counts_stream`."""
    size_t, slide_t = ticks(size, "ms"), ticks(slide, "ms")
    kept = events.where(F.col("behavior").isNull() | (F.col("behavior") != F.lit(exclude)))
    return _sliding_stream(kept, ["channel", "behavior"], "timestamp", "ms", delay,
                           size_t, slide_t, _channel_compute(size_t, slide_t), output,
                           checkpoint, trigger)


def read_channel_counts_stream(spark: SparkSession, output: str) -> DataFrame:
    """Counts written by :func:`channel_counts_stream`."""
    return spark.read.parquet(output).select("window_start", "window_end", "channel",
                                             "behavior", "count")
