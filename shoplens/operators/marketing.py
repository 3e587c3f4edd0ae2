"""App-promotion analytics over the marketing log
(``user_id, behavior, channel, timestamp`` with millisecond times)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timecols import epoch_day, to_timestamp_col
from shoplens.operators.sliding import sliding_counts

UNINSTALL = "uninstall"


def channel_counts(df: DataFrame, size="1 day", slide="5 seconds",
                   exclude: str = UNINSTALL, channel_col: str = "channel",
                   behavior_col: str = "behavior", time_col: str = "timestamp",
                   time_unit: str = "ms") -> DataFrame:
    """Events per channel and behaviour in every sliding window, without the
    ``exclude`` behaviour: ``window_start, window_end, channel, behavior, count``.

    Values are compared exactly as stored and a null channel is its own
    group.  With a one-day window sliding by five seconds each event lies in
    17,280 windows; the counts come from change points per (channel,
    behaviour) pair, so the work grows with the output, not with events
    times windows."""
    kept = df.where(F.col(behavior_col).isNull() | (F.col(behavior_col) != F.lit(exclude)))
    counts = sliding_counts(kept, [channel_col, behavior_col], time_col, size, slide, time_unit)
    return counts.select(to_timestamp_col("window_start", time_unit).alias("window_start"),
                         to_timestamp_col("window_end", time_unit).alias("window_end"),
                         F.col(channel_col), F.col(behavior_col), F.col("count"))


def channel_unique_users_daily(df: DataFrame, user_col: str = "user_id",
                               channel_col: str = "channel", behavior_col: str = "behavior",
                               time_col: str = "timestamp", time_unit: str = "ms") -> DataFrame:
    """Distinct users and rows per UTC day, channel and behaviour (all
    behaviours kept, values compared as stored): ``day, channel, behavior,
    users, events``."""
    return (df.groupBy(epoch_day(time_col, time_unit).alias("day"),
                       F.col(channel_col), F.col(behavior_col))
              .agg(F.count_distinct(user_col).alias("users"),
                   F.count(F.lit(1)).alias("events")))
