"""Ordered event patterns per key: neighbours in (time, seq) order, anchored
bursts, consecutive failures and order payment timeouts.

A single key can carry a large share of a log (an attacked account, for
example), so no operator here sorts all of one key's rows in one task.
Rows are ordered within each (key, second); only one summary row per
(key, second) is ordered across a key, so the largest ordered group is
bounded by the time span in seconds, not by the key's number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.functions.timecols import floor_to, ticks, to_timestamp_col


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def ordered_neighbor(df: DataFrame, keys, time_col: str, seq_col: str,
                     direction: str = "prev", carry=(), prefix: str | None = None) -> DataFrame:
    """Attach the previous (``direction="prev"``) or next (``"next"``) row of
    the same key in ``(time, seq)`` order, or both (``"both"``, prefixes
    ``prev_`` and ``next_``), as ``<prefix>time``, ``<prefix>seq`` and
    ``<prefix><c>`` for each column in ``carry``; null when there is none.
    ``seq_col`` may hold any orderable value, a struct included.

    Rows are ranked inside each (key, time) group, and the neighbour across
    a time boundary is the last (or first) row of the key's adjacent
    non-empty time, found by ordering one summary row per (key, time)."""
    keys = _cols(keys)
    if direction not in ("prev", "next", "both"):
        raise ValueError("direction must be 'prev', 'next' or 'both'")
    steps = ["prev", "next"] if direction == "both" else [direction]
    prefixes = {d: (prefix if prefix is not None and direction != "both" else f"{d}_")
                for d in steps}
    fields = [time_col, seq_col, *carry]
    row = F.struct(*[F.col(c).alias(c) for c in fields])
    within_w = Window.partitionBy(*keys, time_col).orderBy(seq_col)
    across_w = Window.partitionBy(*keys).orderBy(time_col)
    with_inner = df
    edges, outer = [], []
    for d in steps:
        step = F.lag if d == "prev" else F.lead
        pick = F.max_by if d == "prev" else F.min_by
        with_inner = with_inner.withColumn(f"_inner_{d}", step(row).over(within_w))
        edges.append(pick(row, F.col(seq_col)).alias(f"_edge_{d}"))
        outer.append(step(f"_edge_{d}").over(across_w).alias(f"_outer_{d}"))
    per_time = df.groupBy(*keys, time_col).agg(*edges).select(*keys, time_col, *outer)
    out = with_inner.join(per_time, [*keys, time_col], "left")
    for d in steps:
        nb = F.coalesce(F.col(f"_inner_{d}"), F.col(f"_outer_{d}"))
        for c in fields:
            out = out.withColumn(f"{prefixes[d]}{c}", nb[c])
        out = out.drop(f"_inner_{d}", f"_outer_{d}")
    return out


def _walk_runs(keys: list[str], time_col: str, within: int):
    """Arrow function over rows sorted by key, run and time: adds the time that
    opens each row's burst.  One pass; only the last row is remembered."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, anchor = None, 0
        for batch in batches:
            runs = zip(*[batch.column(name).to_pylist() for name in (*keys, "_run")])
            times = batch.column(time_col)
            anchors = []
            for current, time in zip(runs, times.to_pylist()):
                if current != run or time > anchor + within:
                    run, anchor = current, time
                anchors.append(anchor)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keys), times, pa.array(anchors, pa.int64())],
                [*keys, time_col, "_anchor"])
    return walk


def anchored_bursts(rows: DataFrame, keys, time_col: str, seq_col: str, within,
                    min_count: int = 2, first_cols=(), distinct_col: str | None = None,
                    time_unit: str = "s", with_last: bool = False) -> DataFrame:
    """Greedy bursts per key: in ``(time, seq)`` order the first row not yet in
    a burst, at ``t0``, opens a burst holding every row of the key with
    ``time <= t0 + within``; the next row after those opens the next one.

    Returns one row per burst with at least ``min_count`` rows: the keys,
    the opening row's ``time``, ``seq`` and ``first_cols``, ``burst_count``
    and, when ``distinct_col`` is given, ``distinct_count``; ``with_last`` adds
    the last row's ``time`` and ``seq`` as the structure ``burst_last``.

    Which times open bursts depends only on the key's distinct times, so
    rows are first reduced to one per (key, time).  A gap longer than
    ``within`` always closes a burst, which splits each key into
    independent runs.  A run spanning at most ``within`` is one burst; longer
    ones (sustained attacks) are walked in one pass over their sorted distinct
    times, so the walk is bounded by a run's length in seconds, never by its
    rows.  Everything else is joins and aggregations."""
    keys = _cols(keys)
    within_t = ticks(within, time_unit)
    times = rows.select(*keys, time_col).distinct()
    w = Window.partitionBy(*keys).orderBy(time_col)
    gap = F.col(time_col) - F.lag(time_col).over(w)
    new_run = F.when(gap.isNull() | (gap > within_t), 1).otherwise(0)
    runs = times.withColumn("_run", F.sum(new_run).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # A run no longer than the limit is a single burst opened by its first
    # time; only longer runs (sustained attacks) need the sequential walk.
    w_run = Window.partitionBy(*keys, "_run")
    runs = runs.withColumn("_first", F.min(time_col).over(w_run)) \
               .withColumn("_last", F.max(time_col).over(w_run))
    short = (runs.where(F.col("_last") - F.col("_first") <= within_t)
                 .select(*keys, time_col, F.col("_first").alias("_anchor")))
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    walked = (runs.where(F.col("_last") - F.col("_first") > within_t)
              .select(*keys, F.col(time_col).cast("bigint").alias(time_col), "_run")
              .repartition(*keys, "_run").sortWithinPartitions(*keys, "_run", time_col)
              .mapInArrow(_walk_runs(keys, time_col, within_t),
                          StructType([*key_fields, StructField(time_col, LongType()),
                                      StructField("_anchor", LongType())])))
    anchors = short.unionByName(walked)

    opening = F.min_by(F.struct(*[F.col(c).alias(c) for c in (seq_col, *first_cols)]),
                       F.struct(F.col(time_col), F.col(seq_col)))
    aggs = [F.count(F.lit(1)).alias("burst_count"), opening.alias("_first")]
    if distinct_col:
        aggs.append(F.count_distinct(distinct_col).alias("distinct_count"))
    if with_last:
        aggs.append(F.max(F.struct(time_col, seq_col)).alias("burst_last"))
    bursts = (rows.join(anchors, [*keys, time_col])
                  .groupBy(*keys, "_anchor").agg(*aggs)
                  .where(F.col("burst_count") >= min_count))
    cols = [*[F.col(k) for k in keys], F.col("_anchor").alias(time_col),
            F.col("_first")[seq_col].alias(seq_col),
            *[F.col("_first")[c].alias(c) for c in first_cols], "burst_count"]
    if distinct_col:
        cols.append("distinct_count")
    if with_last:
        cols.append("burst_last")
    return bursts.select(*cols)


FAIL = "fail"


def login_fail_bursts(df: DataFrame, within="2 seconds", min_count: int = 2,
                      fail_value: str = FAIL) -> DataFrame:
    """Bursts of at least ``min_count`` failures of one account within
    ``within`` of the burst's first failure (successes are ignored):
    ``user_id, ip, event_time, seq, fail_count`` of the opening failure."""
    fails = df.where(F.col("event_type") == F.lit(fail_value))
    b = anchored_bursts(fails, ["user_id"], "event_time", "seq", within, min_count,
                        first_cols=["ip"])
    return b.select("user_id", "ip", "event_time", "seq",
                    F.col("burst_count").alias("fail_count"))


def ip_fail_bursts(df: DataFrame, within="2 seconds", min_count: int = 2,
                   fail_value: str = FAIL) -> DataFrame:
    """Bursts of failures from one address across accounts:
    ``ip, event_time, seq, fail_count, accounts`` of each burst."""
    fails = df.where((F.col("event_type") == F.lit(fail_value)) & F.col("ip").isNotNull())
    b = anchored_bursts(fails, ["ip"], "event_time", "seq", within, min_count,
                        distinct_col="user_id")
    return b.select("ip", "event_time", "seq", F.col("burst_count").alias("fail_count"),
                    F.col("distinct_count").alias("accounts"))


def login_fail_then_success(df: DataFrame, within="2 seconds", min_count: int = 2,
                            follow="60 seconds", fail_value: str = FAIL,
                            success_value: str = "success") -> DataFrame:
    """Likely account takeovers: a failure burst, then at most ``follow`` after its
    last failure a success from an address new to the account.

    One row per burst: ``burst_seq, user_id, burst_time, fail_count,
    success_seq, success_time, ip, known_ips``, where ``known_ips`` counts the
    addresses from which the account had succeeded before.  A success without
    an address is no takeover and makes none known.

    An address is new at its first success only, so successes are reduced to
    one per account and address before anything is ordered.  Bursts and these
    first successes meet within pieces of time as long as ``follow``, so an
    attacked account is spread over many tasks."""
    follow_t = ticks(follow)
    bursts = anchored_bursts(df.where(F.col("event_type") == F.lit(fail_value)), ["user_id"],
                             "event_time", "seq", within, min_count, with_last=True)
    at = F.struct("event_time", "seq")
    new = (df.where((F.col("event_type") == F.lit(success_value)) & F.col("ip").isNotNull())
             .groupBy("user_id", "ip").agg(F.min(at).alias("at"))
             .withColumn("piece", floor_to("at.event_time", follow_t)))
    # Addresses known before: those of earlier pieces of time, then those within.
    account = Window.partitionBy("user_id").orderBy("piece")
    earlier = (new.groupBy("user_id", "piece").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("earlier", F.sum("n").over(account) - F.col("n")).drop("n"))
    within_piece = Window.partitionBy("user_id", "piece").orderBy("at")
    new = (new.join(earlier, ["user_id", "piece"])
              .withColumn("known_ips", F.col("earlier") + F.row_number().over(within_piece) - 1))
    success = F.struct("at", "ip", "known_ips")
    ends = bursts.select("user_id", floor_to("burst_last.event_time", follow_t).alias("piece"),
                         F.col("burst_last").alias("at"), F.struct(
                             F.col("seq").alias("burst_seq"), F.col("event_time").alias("burst_time"),
                             F.col("burst_count").alias("fail_count")).alias("burst"))
    # The next new address in the burst's piece of time, else the first one in the next piece.
    following = within_piece.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    together = ends.withColumn("success", F.lit(None).cast(new.select(success).schema[0].dataType))
    together = together.unionByName(
        new.select("user_id", "piece", "at", success.alias("success")), allowMissingColumns=True)
    first = (new.groupBy("user_id", (F.col("piece") - follow_t).alias("piece"))
                .agg(F.min(success).alias("later")))
    return (together.withColumn("success", F.min("success").over(following))
                    .where(F.col("burst").isNotNull())
                    .join(first, ["user_id", "piece"], "left")
                    .withColumn("success", F.coalesce("success", "later"))
                    .where(F.col("success.at.event_time") <= F.col("at.event_time") + follow_t)
                    .select("burst.burst_seq", "user_id", "burst.burst_time", "burst.fail_count",
                            F.col("success.at.seq").alias("success_seq"),
                            F.col("success.at.event_time").alias("success_time"), "success.ip",
                            "success.known_ips"))


def consecutive_login_fails(df: DataFrame, within="2 seconds",
                            fail_value: str = FAIL) -> DataFrame:
    """Each failure whose directly preceding row of the same account (any
    event type, ``(event_time, seq)`` order) is a failure less than
    ``within`` earlier: ``user_id, ip, event_time, seq, prev_seq``."""
    within_t = ticks(within)
    nb = ordered_neighbor(df, ["user_id"], "event_time", "seq", "prev", carry=["event_type"])
    hit = ((F.col("event_type") == F.lit(fail_value))
           & (F.col("prev_event_type") == F.lit(fail_value))
           & (F.col("event_time") - F.col("prev_event_time") < within_t))
    return nb.where(hit).select("user_id", "ip", "event_time", "seq", "prev_seq")


CREATE, PAY = "create", "pay"


def order_create_outcomes(df: DataFrame, within="15 seconds") -> DataFrame:
    """Outcome of every ``create`` row by the order's next row in
    ``(event_time, seq)`` order: ``success`` when it is a ``pay`` less than
    ``within`` later, ``timeout`` when there is none or it comes at or after
    the limit, else ``interrupted``.  Returns ``order_id, seq, event_time,
    status, next_seq, delay_seconds``."""
    within_t = ticks(within)
    nb = ordered_neighbor(df, ["order_id"], "event_time", "seq", "next", carry=["event_type"])
    creates = nb.where(F.col("event_type") == F.lit(CREATE))
    late = F.col("next_seq").isNull() | (F.col("next_event_time") >= F.col("event_time") + within_t)
    status = (F.when(late, F.lit("timeout"))
               .when(F.col("next_event_type") == F.lit(PAY), F.lit("success"))
               .otherwise(F.lit("interrupted")))
    return (creates.withColumn("status", status)
                   .select("order_id", "seq", "event_time", "status", "next_seq",
                           F.when(F.col("status") == "success",
                                  F.col("next_event_time") - F.col("event_time"))
                            .alias("delay_seconds")))


def order_timeouts(df: DataFrame, within="15 seconds") -> DataFrame:
    """Creates labelled ``success`` (paid in time) or ``timeout``; creates
    interrupted by another row yield nothing: ``order_id, seq, event_time, status``."""
    return (order_create_outcomes(df, within)
            .where(F.col("status").isin("success", "timeout"))
            .select("order_id", "seq", "event_time", "status"))


def order_outcomes_hourly(df: DataFrame, within="15 seconds", size="1 hour") -> DataFrame:
    """Creates per hour of creation by outcome:
    ``window_end, success, timeout, interrupted``."""
    size_t = ticks(size)
    out = order_create_outcomes(df, within)
    s = F.col("status")
    return (out.groupBy(floor_to("event_time", size_t).alias("w"))
               .agg(*[F.count(F.when(s == v, 1)).alias(v)
                      for v in ("success", "timeout", "interrupted")])
               .select(to_timestamp_col(F.col("w") + size_t).alias("window_end"),
                       "success", "timeout", "interrupted"))
