"""One line per hour of traffic, orders and receipts, straight from raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timecols import floor_to, ticks, to_timestamp_col
from shoplens.operators.traffic import PAGE_VIEW
from shoplens.sources.rawlog import decode_lines

# Years 2000 to 2099.  Other times are mistakes, such as milliseconds.
FIRST_TIME, END_TIME = 946_684_800, 4_102_444_800


def dated_lines(raw: DataFrame) -> DataFrame:
    """Decoded lines with their event ``time`` in epoch seconds.  Valid lines
    whose time lies outside 2000 to 2099 get the reason ``bad_time``."""
    time = F.coalesce("timestamp", "event_time")
    wrong = F.col("reason").isNull() & ((time < FIRST_TIME) | (time >= END_TIME))
    return (decode_lines(raw).withColumn("time", time)
            .withColumn("reason", F.when(wrong, "bad_time").otherwise(F.col("reason"))))


def count_activity(lines: DataFrame, window) -> DataFrame:
    """Counts per ``window`` and page-view user of the valid lines.  All lines
    that are no page views count under a null ``visitor``."""
    order = F.col("kind") == "orders"
    viewed = (F.col("kind") == "behavior") & (F.col("behavior") == PAGE_VIEW)
    return (lines.where(F.col("reason").isNull())
            .groupBy(window, F.when(viewed, F.col("user_id")).alias("visitor"))
            .agg(F.count_if(viewed).alias("pv"),
                 F.count_if(order & (F.col("event_type") == "create")).alias("created"),
                 F.count_if(order & F.col("tx_id").isNotNull()).alias("payments"),
                 F.count_if(F.col("kind") == "receipts").alias("receipts")))


def summarise(activity: DataFrame, size="1 hour") -> DataFrame:
    """One line per window start ``w`` of :func:`count_activity`:
    ``window_end, pv, uv, created, payments, receipts``."""
    return (activity.groupBy("w").agg(
                F.sum("pv").alias("pv"), F.count("visitor").alias("uv"),
                *[F.sum(name).alias(name) for name in ("created", "payments", "receipts")])
            .select(to_timestamp_col(F.col("w") + ticks(size)).alias("window_end"),
                    "pv", "uv", "created", "payments", "receipts"))


def shop_summary(raw: DataFrame, size="1 hour") -> DataFrame:
    """Page views, distinct visitors, orders created, payments and receipts of
    every window with a valid line."""
    return summarise(count_activity(dated_lines(raw), floor_to("time", ticks(size)).alias("w")),
                     size)
