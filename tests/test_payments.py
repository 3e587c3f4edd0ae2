"""Payment matching and reconciliation on small hand-built logs."""

import random

import pytest

from shoplens.operators import payments
from shoplens.sources.tables import ORDER_EVENTS, RECEIPT_EVENTS


def logs(spark, pays, recs):
    """pays: (tx, time); recs: (tx, time).  seq follows list order per log."""
    p = [(100 + i, "pay", tx, t, i + 1) for i, (tx, t) in enumerate(pays)]
    r = [(tx, "card", t, i + 1) for i, (tx, t) in enumerate(recs)]
    return (spark.createDataFrame(p, ORDER_EVENTS), spark.createDataFrame(r, RECEIPT_EVENTS))


@pytest.mark.parametrize("pays,recs,statuses,pairs", [
    ([("t", 0)], [("t", 5)], ["matched"], 1),
    ([("t", 0)], [("t", 6)], ["pay_only", "receipt_only"], 0),
    ([("t", 0)], [("t", -3)], ["matched"], 1),
    ([("t", 0)], [("t", -4)], ["pay_only", "receipt_only"], 0),
    ([("t", 0), ("t", 1)], [("t", 2)], ["matched", "pay_only"], 2),
    ([("t", 0)], [("t", 1), ("t", 2)], ["matched", "receipt_only"], 2),
    ([("t", 0)], [("u", 0)], ["pay_only", "receipt_only"], 0),
])
def test_matching_cases(spark, pays, recs, statuses, pairs):
    o, r = logs(spark, pays, recs)
    got = sorted(x.status for x in payments.reconcile_payments(o, r).collect())
    assert got == sorted(statuses)
    assert payments.match_payments(o, r).count() == pairs


def test_repeated_payment_first_is_unmatched(spark):
    o, r = logs(spark, [("t", 0), ("t", 1)], [("t", 2)])
    rows = {x.pay_time: x.status for x in payments.reconcile_payments(o, r).collect()}
    assert rows == {0: "pay_only", 1: "matched"}


def test_equal_times_put_payments_first(spark):
    # A receipt at the same second as the payment pairs with it even though
    # it arrived first.
    o, r = logs(spark, [("t", 10)], [("t", 10)])
    assert [x.status for x in payments.reconcile_payments(o, r).collect()] == ["matched"]


def test_empty_and_null_tx_are_not_payments(spark):
    rows = [(1, "create", "", 0, 1), (2, "create", None, 0, 2), (3, "pay", "x", 0, 3)]
    o = spark.createDataFrame(rows, ORDER_EVENTS)
    assert [x.tx_id for x in payments.payments(o).collect()] == ["x"]
    assert [x.order_id for x in payments.orphan_payments(o).collect()] == [3]


def _model(pays, recs, pw=5, rw=3):
    """Sequential model of one-to-one reconciliation."""
    rows = [(tx, t, 0, s) for tx, t, s in pays] + [(tx, t, 1, s) for tx, t, s in recs]
    out = []
    for tx in sorted({r[0] for r in rows}):
        waiting = None
        for row in sorted((r for r in rows if r[0] == tx), key=lambda r: (r[1], r[2], r[3])):
            if waiting and waiting[2] != row[2] and row[1] <= waiting[1] + (pw if waiting[2] == 0 else rw):
                out.append(("matched", tx))
                waiting = None
            else:
                if waiting:
                    out.append(("pay_only" if waiting[2] == 0 else "receipt_only", tx))
                waiting = row
        if waiting:
            out.append(("pay_only" if waiting[2] == 0 else "receipt_only", tx))
    return sorted(out)


@pytest.mark.parametrize("chunk", ["1 minute", "1 second", "7 seconds"])
def test_reconcile_equals_sequential_model_and_covers_every_row(spark, chunk):
    rng = random.Random(11)
    pays = [(f"t{rng.randint(0, 40)}", rng.randint(0, 60), i) for i in range(1, 120)]
    recs = [(f"t{rng.randint(0, 40)}", rng.randint(0, 60), i) for i in range(1, 110)]
    o = spark.createDataFrame([(1, "pay", tx, t, s) for tx, t, s in pays], ORDER_EVENTS)
    r = spark.createDataFrame([(tx, None, t, s) for tx, t, s in recs], RECEIPT_EVENTS)
    out = payments.reconcile_payments(o, r, chunk=chunk).collect()
    assert sorted((x.status, x.tx_id) for x in out) == _model(pays, recs)
    seen_p = sorted(x.pay_seq for x in out if x.pay_seq is not None)
    seen_r = sorted(x.receipt_seq for x in out if x.receipt_seq is not None)
    assert seen_p == sorted(s for _, _, s in pays)
    assert seen_r == sorted(s for _, _, s in recs)


def test_band_queries_agree_with_pairs(spark):
    rng = random.Random(5)
    pays = [(f"t{rng.randint(0, 30)}", rng.randint(0, 200)) for _ in range(150)]
    recs = [(f"t{rng.randint(0, 30)}", rng.randint(0, 200)) for _ in range(150)]
    o, r = logs(spark, pays, recs)
    pairs = payments.match_payments(o, r).collect()
    want = sum(1 for tp, a in pays for tr, b in recs if tp == tr and a - 3 <= b <= a + 5)
    assert len(pairs) == want
    lonely_p = {x.seq for x in payments.payments_without_receipt(o, r).collect()}
    lonely_r = {x.seq for x in payments.receipts_without_payment(o, r).collect()}
    assert lonely_p == set(range(1, 151)) - {x.pay_seq for x in pairs}
    assert lonely_r == set(range(1, 151)) - {x.receipt_seq for x in pairs}


def test_reconcile_one_id_with_many_rows(spark):
    """100,000 rows of one transaction: payments and receipts in turn, one a second."""
    from pyspark.sql import functions as F
    ids = spark.range(50_000)
    o = ids.select(F.lit(1).alias("order_id"), F.lit("pay").alias("event_type"),
                   F.lit("t").alias("tx_id"), (F.col("id") * 2).alias("event_time"),
                   (F.col("id") + 1).alias("seq"))
    r = ids.select(F.lit("t").alias("tx_id"), F.lit("card").alias("pay_channel"),
                   (F.col("id") * 2 + 1).alias("event_time"), (F.col("id") + 1).alias("seq"))
    out = payments.reconcile_payments(o, r)
    assert out.where("status = 'matched' AND pay_seq = receipt_seq").count() == 50_000
    assert out.count() == 50_000
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (0, 50000") <= 4  # each side read at most twice
