"""Payment and receipt matching over the order log
(``order_id, event_type, tx_id, event_time, seq``) and the provider's
receipt log (``tx_id, pay_channel, event_time, seq``).

A payment is any order row whose ``tx_id`` is neither null nor empty.

Band joins use a coarse time bucket as a second equi-join key: each payment
falls in exactly one bucket and each receipt is copied to the (at most two)
payment buckets its band can reach.  Every pair is then found exactly once,
and a transaction id that repeats many times is spread over its buckets
instead of landing in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timecols import epoch_day, floor_to, ticks, to_timestamp_col
from shoplens.operators import sequences

PAIR_COLUMNS = ["tx_id", "order_id", "pay_time", "pay_seq",
                "receipt_time", "receipt_seq", "pay_channel"]
DEFAULT_BUCKET = 60


def payments(orders: DataFrame) -> DataFrame:
    """Payment rows: ``tx_id, order_id, pay_time, pay_seq``."""
    tx = F.col("tx_id")
    return (orders.where(tx.isNotNull() & (tx != F.lit("")))
                  .select("tx_id", "order_id", F.col("event_time").alias("pay_time"),
                          F.col("seq").alias("pay_seq")))


def receipts(receipt_log: DataFrame) -> DataFrame:
    """Receipt rows: ``tx_id, receipt_time, receipt_seq, pay_channel``."""
    return receipt_log.select("tx_id", F.col("event_time").alias("receipt_time"),
                              F.col("seq").alias("receipt_seq"), "pay_channel")


def _bucketed(left: DataFrame, left_time: str, right: DataFrame, right_time: str,
              lo: int, hi: int, bucket: int):
    """Bucket keys so that ``left_time + lo <= right_time <= left_time + hi``
    pairs share ``_b``: ``left`` in one bucket, ``right`` copied to every
    bucket of a left time its band can reach."""
    left_b = left.withColumn("_b", floor_to(left_time, bucket))
    r = F.col(right_time)
    right_b = right.withColumn("_b", F.explode(F.sequence(floor_to(r - hi, bucket),
                                                          floor_to(r - lo, bucket),
                                                          F.lit(bucket))))
    return left_b, right_b


def match_payments(orders: DataFrame, receipt_log: DataFrame, lower="-3 seconds",
                   upper="5 seconds", bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Every payment and receipt with equal ``tx_id`` and
    ``pay_time + lower <= receipt_time <= pay_time + upper`` (inclusive,
    many-to-many): ``tx_id, order_id, pay_time, pay_seq, receipt_time,
    receipt_seq, pay_channel``."""
    lo, hi = ticks(lower), ticks(upper)
    p, r = _bucketed(payments(orders), "pay_time", receipts(receipt_log), "receipt_time",
                     lo, hi, max(bucket, hi - lo))
    cond = ((p["tx_id"] == r["tx_id"]) & (p["_b"] == r["_b"])
            & r["receipt_time"].between(p["pay_time"] + lo, p["pay_time"] + hi))
    return p.join(r, cond).select(p["tx_id"], "order_id", "pay_time", "pay_seq",
                                  "receipt_time", "receipt_seq", "pay_channel")


def payments_without_receipt(orders: DataFrame, receipt_log: DataFrame,
                             lower="-3 seconds", upper="5 seconds",
                             bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Payments with no receipt of the same ``tx_id`` inside the band:
    ``tx_id, order_id, event_time, seq``."""
    lo, hi = ticks(lower), ticks(upper)
    p, r = _bucketed(payments(orders), "pay_time", receipts(receipt_log), "receipt_time",
                     lo, hi, max(bucket, hi - lo))
    cond = ((p["tx_id"] == r["tx_id"]) & (p["_b"] == r["_b"])
            & r["receipt_time"].between(p["pay_time"] + lo, p["pay_time"] + hi))
    return p.join(r, cond, "left_anti").select(
        "tx_id", "order_id", F.col("pay_time").alias("event_time"),
        F.col("pay_seq").alias("seq"))


def receipts_without_payment(orders: DataFrame, receipt_log: DataFrame,
                             lower="-3 seconds", upper="5 seconds",
                             bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Receipts with no payment of the same ``tx_id`` whose band holds them,
    that is no payment in ``[receipt_time - upper, receipt_time - lower]``:
    ``tx_id, pay_channel, event_time, seq``."""
    lo, hi = ticks(lower), ticks(upper)
    r, p = _bucketed(receipts(receipt_log), "receipt_time", payments(orders), "pay_time",
                     -hi, -lo, max(bucket, hi - lo))
    cond = ((r["tx_id"] == p["tx_id"]) & (r["_b"] == p["_b"])
            & p["pay_time"].between(r["receipt_time"] - hi, r["receipt_time"] - lo))
    return r.join(p, cond, "left_anti").select(
        "tx_id", "pay_channel", F.col("receipt_time").alias("event_time"),
        F.col("receipt_seq").alias("seq"))


RECONCILE_CHUNK = "1 minute"


def reconcile_payments(orders: DataFrame, receipt_log: DataFrame, pay_wait="5 seconds",
                       receipt_wait="3 seconds", chunk=RECONCILE_CHUNK) -> DataFrame:
    """One-to-one reconciliation per ``tx_id``.

    Both sides are taken in ``(time, payments first, seq)`` order, keeping at
    most one waiting row: a row pairs with the waiting row when that is of
    the other side and the new row is at most its wait later (payment 5 s,
    receipt 3 s); otherwise the waiting row is unmatched and the new row
    waits.  Every input row appears exactly once, with ``status`` ``matched``,
    ``pay_only`` or ``receipt_only``.

    The walk is expressed with window functions: a row is *linked* to its
    predecessor when the sides differ and the gap is within the
    predecessor's wait.  Maximal linked runs pair up as (1, 2), (3, 4), ...,
    and an odd run's last row is unmatched.  Sides alternate within a run, so a
    row's position is odd exactly when it is on the side of the run's first row.

    An id's rows are ordered within time chunks, and one summary row per chunk
    is ordered across them, so no task orders all rows of a frequent id."""
    waits = ticks(pay_wait), ticks(receipt_wait)
    p = payments(orders).select("tx_id", F.lit(0).alias("side"),
                                F.col("pay_time").alias("t"), F.col("pay_seq").alias("s"),
                                "order_id", F.lit(None).cast("string").alias("pay_channel"))
    r = receipts(receipt_log).select("tx_id", F.lit(1).alias("side"),
                                     F.col("receipt_time").alias("t"),
                                     F.col("receipt_seq").alias("s"),
                                     F.lit(None).cast("bigint").alias("order_id"),
                                     "pay_channel")
    row = F.struct("t", "side", "s", "order_id", "pay_channel")
    inside = Window.partitionBy("tx_id", "chunk").orderBy("t", "side", "s")
    rows = (p.unionByName(r).withColumn("chunk", floor_to("t", ticks(chunk)))
            .withColumn("row", row)
            .select("tx_id", "chunk", "row", "t", "side", "s",
                    F.lag("row").over(inside).alias("before"),
                    F.lead("row").over(inside).alias("after")))
    opens_inside = F.col("before").isNotNull() & ~_linked("before", "row", waits)
    chunks = rows.groupBy("tx_id", "chunk").agg(
        F.min("row").alias("first"), F.max("row").alias("last"),
        F.max(F.when(opens_inside, F.col("row")))["side"].alias("opener"))
    across = Window.partitionBy("tx_id").orderBy("chunk")
    chunks = (chunks.withColumn("before_chunk", F.lag("last").over(across))
              .withColumn("after_chunk", F.lead("first").over(across))
              .withColumn("opener", F.coalesce("opener", F.when(
                  ~_linked("before_chunk", "first", waits), F.col("first.side"))))
              .select("tx_id", "chunk", "before_chunk", "after_chunk",
                      F.last("opener", ignorenulls=True).over(
                          across.rowsBetween(Window.unboundedPreceding, -1)).alias("entering")))
    placed = (rows.join(chunks, ["tx_id", "chunk"])
              .withColumn("before", F.coalesce("before", "before_chunk"))
              .withColumn("after", F.coalesce("after", "after_chunk")))
    opener = F.last(F.when(~_linked("before", "row", waits), F.col("side")), ignorenulls=True)
    odd = (placed.withColumn("opener", F.coalesce(opener.over(
               inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "entering"))
           .where("side = opener"))
    return _pair_columns(odd.select("tx_id", "row.*", F.when(
        _linked("row", "after", waits), F.col("after")).alias("mate")))


def _linked(earlier: str, later: str, waits: tuple[int, int]):
    """Whether ``later`` answers ``earlier``; false if either is null."""
    wait = F.when(F.col(earlier)["side"] == 0, waits[0]).otherwise(waits[1])
    return F.coalesce((F.col(earlier)["side"] != F.col(later)["side"])
                      & (F.col(later)["t"] <= F.col(earlier)["t"] + wait), F.lit(False))


def _pair_columns(rows: DataFrame) -> DataFrame:
    """Output columns from a run's odd rows and their ``mate``, if any."""
    is_pay = F.col("side") == 0
    matched = F.col("mate").isNotNull()

    def pick(pay_value, receipt_value):
        return F.when(is_pay, pay_value).otherwise(receipt_value)

    status = (F.when(matched, F.lit("matched"))
               .when(is_pay, F.lit("pay_only")).otherwise(F.lit("receipt_only")))
    return rows.select(
        "tx_id", status.alias("status"),
        pick(F.col("order_id"), F.col("mate.order_id")).alias("order_id"),
        pick(F.col("t"), F.col("mate.t")).alias("pay_time"),
        pick(F.col("s"), F.col("mate.s")).alias("pay_seq"),
        pick(F.col("mate.t"), F.col("t")).alias("receipt_time"),
        pick(F.col("mate.s"), F.col("s")).alias("receipt_seq"),
        pick(F.col("mate.pay_channel"), F.col("pay_channel")).alias("pay_channel"))


def reconcile_summary_daily(reconciled: DataFrame) -> DataFrame:
    """Daily counts of reconciliation results; a row's day is that of its
    payment (matched, pay_only) or receipt (receipt_only):
    ``day, matched, pay_only, receipt_only, match_rate``."""
    s = F.col("status")
    day = epoch_day(F.when(s == "receipt_only", F.col("receipt_time")).otherwise(F.col("pay_time")))
    counts = (reconciled.groupBy(day.alias("day"))
                        .agg(*[F.count(F.when(s == v, 1)).alias(v)
                               for v in ("matched", "pay_only", "receipt_only")]))
    denom = F.col("matched") + F.col("pay_only")
    return counts.withColumn("match_rate",
                             F.when(denom > 0, F.col("matched") / denom).cast("double"))


def duplicate_payment_tx(orders: DataFrame) -> DataFrame:
    """Transaction ids carried by two or more payment rows:
    ``tx_id, payment_count, order_count, first_time, last_time``."""
    return (payments(orders).groupBy("tx_id")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.min("pay_time").alias("first_time"),
                 F.max("pay_time").alias("last_time"))
            .where(F.col("payment_count") >= 2))


def orphan_payments(orders: DataFrame, create_value: str = "create") -> DataFrame:
    """Payment rows whose order has no ``create`` row at any time:
    ``order_id, tx_id, event_time, seq``."""
    created = (orders.where(F.col("event_type") == F.lit(create_value))
                     .select("order_id").distinct())
    return (payments(orders).join(created, "order_id", "left_anti")
            .select("order_id", "tx_id", F.col("pay_time").alias("event_time"),
                    F.col("pay_seq").alias("seq")))


def receipt_channel_counts(receipt_log: DataFrame, size="1 hour") -> DataFrame:
    """Receipts and distinct transactions per tumbling window and payment
    channel (null is its own group): ``window_end, pay_channel, receipts,
    transactions``."""
    size_t = ticks(size)
    return (receipt_log.groupBy(floor_to("event_time", size_t).alias("w"), "pay_channel")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.count_distinct("tx_id").alias("transactions"))
            .select(to_timestamp_col(F.col("w") + size_t).alias("window_end"),
                    "pay_channel", "receipts", "transactions"))
