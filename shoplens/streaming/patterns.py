"""Ordered per-key patterns on streams: login-failure bursts, consecutive
failures, order payment timeouts and one-to-one payment reconciliation.

Rows arrive unsorted and spread over micro-batches.  They therefore stay in list
state, shared by a bucket of keys, until they are complete: once the watermark
has passed a row's event time, every row at or before that time has arrived.  An
event-time timer then hands each key's rows to the pattern in ``(time, seq)``
order, exactly as the batch operators define them, and is set again for the
next time at which something can become certain.  Bursts, waits and timeouts
so close even if the key sees no more rows.  What a pattern must remember of
rows it has passed, such as a payment that waits for its receipt, is one row a
key in a second state.  Results are appended to a Parquet sink whose commit log
makes them exactly-once across restarts.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoplens.functions.timecols import ticks
from shoplens.operators.payments import payments, receipts
from shoplens.streaming.sinks import apply_trigger
from shoplens.streaming.windows import event_time

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Keys are dealt to this many buckets, which share one state each.
BUCKETS = 1024


class OrderedPattern(StatefulProcessor):
    """Calls ``step(key, rows, carry, watermark_ms)`` for the keys of a bucket when
    its timer expires.  ``step`` returns ``(results, rows to keep, carry,
    deadline_ms)``: the key is due again once the watermark is past the deadline.

    Access to state costs as much for one row as for thousands.  So a bucket's
    rows of one micro-batch are one entry, their JSON texts joined by commas."""

    def __init__(self, step: Callable, result: StructType):
        self.step, self.result = step, result.names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rows = handle.getListState("rows", "texts string")
        self.carry = handle.getValueState("carry", "texts string")
        self.due = handle.getValueState("due", "at bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for part in rows:
            self.rows.appendValue((",".join(part["row"]),))
            earliest = int(part["ms"].min())
            first = earliest if first is None else min(first, earliest)
        # No row is complete yet: the watermark only moves between micro-batches.
        due = self.due.get()
        if due is None or first + 1 < due[0]:
            if due is not None:
                self.handle.deleteTimer(due[0])
            self._set_timer(first + 1)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        waiting = defaultdict(list)
        for texts, in self.rows.get():
            for row in json.loads(f"[{texts}]"):
                name, *values = row.values() if isinstance(row, dict) else row
                waiting[name].append(tuple(values))
        carried = self.carry.get()
        carried = {name: tuple(row) for name, row in json.loads(carried[0])} if carried else {}
        watermark = timerValues.getCurrentWatermarkInMs()
        found, rows, carry, deadlines = [], [], [], []
        for name in waiting.keys() | carried.keys():
            results, kept, last, deadline = self.step((name,), waiting.get(name, []),
                                                      carried.get(name), watermark)
            found += results
            rows += [(name, *row) for row in kept]
            if last is not None:
                carry.append((name, last))
            if deadline is not None:
                deadlines.append(deadline)
        if rows:
            self.rows.put([(json.dumps(rows)[1:-1],)])
        else:
            self.rows.clear()
        if carry:
            self.carry.update((json.dumps(carry),))
        else:
            self.carry.clear()
        if deadlines:
            self._set_timer(min(deadlines) + 1)
        else:
            self.due.clear()
        if found:
            # As objects, whole numbers stay exact beside missing ones.
            yield pd.DataFrame(found, columns=self.result, dtype=object)

    def _set_timer(self, at: int) -> None:
        self.handle.registerTimer(at)
        self.due.update((at,))


def _run(events: DataFrame, key: str, columns: list[str], step: Callable, result: StructType,
         output: str, checkpoint: str, trigger: dict | None,
         partition_by: list[str] = ()) -> StreamingQuery:
    """Start a pattern over the rows of each ``key``, which ``step`` gets as tuples
    of ``columns``, the event time first."""
    # Spark also starts the pattern in a process that has no access to this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    row = F.to_json(F.struct(key, *columns), {"ignoreNullFields": "false"})
    matches = (events.select(F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("bucket"), "ts",
                             F.unix_millis("ts").alias("ms"), row.alias("row"))
               .groupBy("bucket")
               .transformWithStateInPandas(OrderedPattern(step, result), result, "append",
                                           "eventTime"))
    writer = (matches.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Lists and timers need this state store; a started query keeps its own settings.
    conf = events.sparkSession.conf
    before = conf.get(PROVIDER)
    conf.set(PROVIDER, ROCKSDB)
    try:
        return apply_trigger(writer, trigger).start()
    finally:
        conf.set(PROVIDER, before)


def _ms(t) -> int:
    return int(t) * 1000


# --- login failures -------------------------------------------------------

BURST_SCHEMA = StructType([StructField("user_id", LongType()), StructField("ip", StringType()),
                           StructField("event_time", LongType()), StructField("seq", LongType()),
                           StructField("fail_count", LongType())])


def burst_step(user_id, rows: list[tuple], wm: int, within: int, min_count: int):
    """Bursts that are closed once the watermark is ``wm`` (milliseconds):
    ``(results, rows to keep, deadline)`` for an account's ``(time, seq, ip)``
    failures in any order.  An attacked account may have millions of them, so
    each is visited once."""
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    out = []
    first = 0
    while first < len(rows) and _ms(rows[first][0] + within) < wm:
        t0, seq, ip = rows[first]
        end = first
        while end < len(rows) and rows[end][0] <= t0 + within:
            end += 1
        if end - first >= min_count:
            out.append((user_id, ip, t0, seq, end - first))
        first = end
    rows = rows[first:]
    return out, rows, _ms(rows[0][0] + within) if rows else None


def login_fail_bursts_stream(logins: DataFrame, output: str, checkpoint: str, delay,
                             within="2 seconds", min_count: int = 2, fail_value: str = "fail",
                             trigger: dict | None = None) -> StreamingQuery:
    """Append one alert per closed burst of at least ``min_count`` failures
    (same rows as :func:`shoplens.operators.sequences.login_fail_bursts`)."""
    w = ticks(within)

    def step(key, buffer, carry, wm):
        out, keep, deadline = burst_step(key[0], buffer, wm, w, min_count)
        return out, keep, None, deadline

    fails = event_time(logins.where(F.col("event_type") == F.lit(fail_value)), "event_time", delay)
    return _run(fails, "user_id", ["event_time", "seq", "ip"], step, BURST_SCHEMA, output,
                checkpoint, trigger)


CONSECUTIVE_SCHEMA = StructType([StructField("user_id", LongType()),
                                 StructField("ip", StringType()),
                                 StructField("event_time", LongType()),
                                 StructField("seq", LongType()),
                                 StructField("prev_seq", LongType())])


def consecutive_login_fails_stream(logins: DataFrame, output: str, checkpoint: str, delay,
                                   within="2 seconds", fail_value: str = "fail",
                                   trigger: dict | None = None) -> StreamingQuery:
    """Append each failure directly preceded by another failure of the account
    less than ``within`` earlier (same rows as the batch operator)."""
    w = ticks(within)

    def step(key, buffer, carry, wm):
        rows = sorted(buffer, key=lambda r: (r[0], r[1]))      # (time, seq, type, ip)
        out = []
        i = 0
        while i < len(rows) and _ms(rows[i][0]) < wm:
            t, s, kind, ip = rows[i]
            if (kind == fail_value and carry is not None and carry[2] == fail_value
                    and t - carry[0] < w):
                out.append((key[0], ip, t, s, carry[1]))
            carry = (t, s, kind)
            i += 1
        rows = rows[i:]
        if carry is not None and _ms(carry[0] + w) <= wm:
            carry = None          # no later row can be within the limit of it
        if rows:
            deadline = _ms(rows[0][0])
        elif carry is not None:
            deadline = _ms(carry[0] + w)
        else:
            deadline = None
        return out, rows, carry, deadline

    rows = event_time(logins, "event_time", delay)
    return _run(rows, "user_id", ["event_time", "seq", "event_type", "ip"], step,
                CONSECUTIVE_SCHEMA, output, checkpoint, trigger)


# --- orders ----------------------------------------------------------------

TIMEOUT_SCHEMA = StructType([StructField("order_id", LongType()), StructField("seq", LongType()),
                             StructField("event_time", LongType()),
                             StructField("status", StringType())])


def order_timeout_step(order_id, rows: list[tuple], wm: int, within: int):
    """Outcomes that are certain once the watermark is ``wm`` (milliseconds):
    ``(results, rows to keep, deadline)`` for an order's ``(time, seq, type)``
    rows in any order.

    Rows at or after the watermark are kept even without a pending ``create``
    before them, since an earlier ``create`` may still arrive."""
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    out = []
    keep = next((i for i, r in enumerate(rows) if _ms(r[0]) >= wm), len(rows))
    for i, (t, s, kind) in enumerate(rows):
        if kind != "create":
            continue
        if _ms(t + within) > wm:
            return out, rows[min(i, keep):], _ms(t + within)
        following = rows[i + 1] if i + 1 < len(rows) else None
        if following is None or following[0] >= t + within:
            out.append((order_id, s, t, "timeout"))
        elif following[2] == "pay":
            out.append((order_id, s, t, "success"))
    rows = rows[keep:]
    return out, rows, _ms(rows[0][0]) if rows else None


def order_timeouts_stream(orders: DataFrame, output: str, checkpoint: str, delay,
                          within="15 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Append ``success`` for a create whose next row is a pay less than
    ``within`` later and ``timeout`` once the limit passes with no row;
    written partitioned by ``status`` so successes and timeouts land in
    separate outputs."""
    w = ticks(within)

    def step(key, buffer, carry, wm):
        out, keep, deadline = order_timeout_step(key[0], buffer, wm, w)
        return out, keep, None, deadline

    rows = event_time(orders, "event_time", delay)
    return _run(rows, "order_id", ["event_time", "seq", "event_type"], step, TIMEOUT_SCHEMA,
                output, checkpoint, trigger, partition_by=["status"])


# --- payments and receipts -------------------------------------------------

RECONCILE_SCHEMA = StructType([StructField("tx_id", StringType()),
                               StructField("status", StringType()),
                               StructField("order_id", LongType()),
                               StructField("pay_time", LongType()),
                               StructField("pay_seq", LongType()),
                               StructField("receipt_time", LongType()),
                               StructField("receipt_seq", LongType()),
                               StructField("pay_channel", StringType())])


def reconcile_payments_stream(orders: DataFrame, receipt_log: DataFrame, output: str,
                              checkpoint: str, delay, pay_wait="5 seconds",
                              receipt_wait="3 seconds",
                              trigger: dict | None = None) -> StreamingQuery:
    """Append matched pairs at once and unmatched payments or receipts once
    their wait has passed, partitioned by ``status`` (same rows as
    :func:`shoplens.operators.payments.reconcile_payments`)."""
    waits = {0: ticks(pay_wait), 1: ticks(receipt_wait)}

    def single(tx, r):
        t, side, s, order_id, channel = r
        if side == 0:
            return (tx, "pay_only", order_id, t, s, None, None, None)
        return (tx, "receipt_only", None, None, None, t, s, channel)

    def step(key, buffer, carry, wm):
        tx = key[0]
        rows = sorted(buffer, key=lambda r: (r[0], r[1], r[2]))  # (t, side, seq, ...)
        out = []
        i = 0
        while i < len(rows) and _ms(rows[i][0]) < wm:
            r = rows[i]
            if carry is not None and carry[1] != r[1] and r[0] <= carry[0] + waits[carry[1]]:
                p, q = (carry, r) if carry[1] == 0 else (r, carry)
                out.append((tx, "matched", p[3], p[0], p[2], q[0], q[2], q[4]))
                carry = None
            else:
                if carry is not None:
                    out.append(single(tx, carry))
                carry = r
            i += 1
        rows = rows[i:]
        if carry is not None and _ms(carry[0] + waits[carry[1]]) < wm:
            out.append(single(tx, carry))
            carry = None
        due = [_ms(r[0]) for r in rows[:1]]
        if carry is not None:
            due.append(_ms(carry[0] + waits[carry[1]]))
        return out, rows, carry, min(due, default=None)

    p = payments(orders).select("tx_id", F.lit(0).alias("side"), F.col("pay_time").alias("t"),
                                F.col("pay_seq").alias("s"), "order_id",
                                F.lit(None).cast("string").alias("pay_channel"))
    r = receipts(receipt_log).select("tx_id", F.lit(1).alias("side"),
                                     F.col("receipt_time").alias("t"),
                                     F.col("receipt_seq").alias("s"),
                                     F.lit(None).cast("bigint").alias("order_id"), "pay_channel")
    both = event_time(p, "t", delay).unionByName(event_time(r, "t", delay))
    columns = ["t", "side", "s", "order_id", "pay_channel"]
    return _run(both, "tx_id", columns, step, RECONCILE_SCHEMA, output, checkpoint, trigger,
                partition_by=["status"])
