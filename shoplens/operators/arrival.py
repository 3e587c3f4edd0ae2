"""Out-of-order arrival in sequenced logs.

A row is late when its event time is behind the greatest event time of the
rows that arrived before it (smaller ``seq``).  That running maximum runs
over the whole log, so it is computed in levels: rows are cut into blocks of
consecutive ``seq`` values and blocks into super-blocks; each level's maxima
are carried forward with a window over one row per block (within its
super-block) or per super-block, and the running maximum inside a block is a
window over that block only.  No task ever orders the whole log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def late_rows(df: DataFrame, time_col: str = "event_time", seq_col: str = "seq",
              block: int = DEFAULT_BLOCK) -> DataFrame:
    """Rows whose time is behind an earlier-arrived row:
    ``seq, event_time, max_before, lag_seconds``."""
    b = F.floor(F.col(seq_col) / block)
    rows = df.select(F.col(seq_col).alias("seq"), F.col(time_col).alias("event_time"),
                     b.alias("_blk"))
    per_block = (rows.groupBy("_blk").agg(F.max("event_time").alias("_bmax"))
                     .withColumn("_sup", F.floor(F.col("_blk") / block)))
    # Blocks are grouped into super-blocks of ``block`` blocks: the maximum
    # before a block is the maximum over earlier super-blocks (one row each,
    # at most rows / block**2 of them) combined with earlier blocks of its own
    # super-block.
    per_sup = per_block.groupBy("_sup").agg(F.max("_bmax").alias("_smax"))
    prior_sup = per_sup.select(
        "_sup", F.max("_smax").over(Window.orderBy("_sup").rowsBetween(
            Window.unboundedPreceding, -1)).alias("_sprior"))
    prior = (per_block.withColumn("_inblk", F.max("_bmax").over(
                 Window.partitionBy("_sup").orderBy("_blk").rowsBetween(
                     Window.unboundedPreceding, -1)))
             .join(prior_sup, "_sup")
             .select("_blk", F.greatest("_inblk", "_sprior").alias("_prior")))
    inner = F.max("event_time").over(
        Window.partitionBy("_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    with_max = (rows.withColumn("_inner", inner)
                    .join(prior, "_blk")
                    .withColumn("max_before", F.greatest("_inner", "_prior")))
    return (with_max.where(F.col("event_time") < F.col("max_before"))
                    .select("seq", "event_time", "max_before",
                            (F.col("max_before") - F.col("event_time")).alias("lag_seconds")))


def late_arrivals(sources: dict[str, DataFrame], time_col: str = "event_time",
                  seq_col: str = "seq", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Late rows of several logs, each measured on its own:
    ``source, seq, event_time, max_before, lag_seconds``."""
    parts = [late_rows(df, time_col, seq_col, block).select(F.lit(name).alias("source"), "*")
             for name, df in sources.items()]
    return reduce(DataFrame.unionByName, parts)
