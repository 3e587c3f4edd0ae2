"""Stream-stream band join of payments and receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.timecols import ticks
from shoplens.operators.payments import payments, receipts
from shoplens.streaming.sinks import file_sink


def match_payments_stream(orders: DataFrame, receipt_log: DataFrame, output: str,
                          checkpoint: str, delay, lower="-3 seconds", upper="5 seconds",
                          trigger: dict | None = None) -> StreamingQuery:
    """Append every payment/receipt pair of a transaction with
    ``pay_time + lower <= receipt_time <= pay_time + upper`` as soon as both
    rows have arrived.  Both sides carry a watermark and the join condition
    bounds the time gap, so Spark drops each side's join state once no row
    within the band can still arrive."""
    lo, hi = ticks(lower), ticks(upper)
    d = f"{int(ticks(delay))} seconds"
    p = (payments(orders).withColumn("pts", F.timestamp_seconds("pay_time"))
         .withWatermark("pts", d).alias("p"))
    r = (receipts(receipt_log).withColumnRenamed("tx_id", "r_tx_id")
         .withColumn("rts", F.timestamp_seconds("receipt_time"))
         .withWatermark("rts", d).alias("r"))
    cond = ((F.col("tx_id") == F.col("r_tx_id"))
            & (F.col("rts") >= F.col("pts") + F.expr(f"INTERVAL {lo} SECONDS"))
            & (F.col("rts") <= F.col("pts") + F.expr(f"INTERVAL {hi} SECONDS")))
    pairs = p.join(r, cond).select("tx_id", "order_id", "pay_time", "pay_seq",
                                   "receipt_time", "receipt_seq", "pay_channel")
    return file_sink(pairs, output, checkpoint, trigger)
