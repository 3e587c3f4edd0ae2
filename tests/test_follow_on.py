"""Takeover alerts, items viewed together and the raw log load on made-up rows
with results worked out by hand."""

import random

from shoplens.operators.sequences import login_fail_then_success
from shoplens.plans.sinks import load_raw_logs, read_loaded
from shoplens.sources.tables import LOGIN_EVENTS

DAY = 86400


def test_takeover_needs_a_new_address_soon_after_a_burst(spark):
    # Made-up accounts and documentation addresses.
    home, cafe, thief = "192.0.2.1", "192.0.2.2", "198.51.100.7"
    rows = [
        (1, home, "success", 1000, 1), (1, cafe, "success", 1100, 2),
        (1, thief, "fail", 5000, 3), (1, thief, "fail", 5001, 4), (1, None, "fail", 5002, 5),
        (1, home, "success", 5003, 6),                              # known address
        (1, None, "success", 5004, 7),                              # no address
        (1, thief, "success", 5062, 8),                             # exactly 60 s later
        (2, thief, "fail", 70, 9), (2, thief, "success", 70, 10),   # one failure is no burst
        (3, thief, "fail", 119, 11), (3, thief, "fail", 119, 12),   # over a minute's border
        (3, thief, "success", 119, 10), (3, cafe, "success", 121, 13),
        (4, thief, "fail", 10, 20), (4, thief, "fail", 11, 21), (4, thief, "success", 72, 22),
        (5, thief, "fail", 10, 30), (5, thief, "fail", 11, 31), (5, thief, "fail", 20, 32),
        (5, thief, "fail", 21, 33), (5, home, "success", 30, 34),   # one success, two bursts
    ]
    got = login_fail_then_success(spark.createDataFrame(rows, LOGIN_EVENTS)).collect()
    assert sorted(map(tuple, got)) == [
        (3, 1, 5000, 3, 8, 5062, thief, 2),
        (11, 3, 119, 2, 13, 121, cafe, 1),
        (30, 5, 10, 2, 34, 30, home, 0),
        (32, 5, 20, 2, 34, 30, home, 0),
    ]


def test_reloading_a_corrected_file_changes_only_that_file(spark, tmp_path):
    schema = "file_name string, line_no bigint, line string"
    first = [("orders/a.csv", 1, "7,pay,t,11"), ("orders/a.csv", 2, "7,pay,t,x"),
             ("orders/b.csv", 1, "oops"), ("other/c.csv", 1, "1,2,3"),
             ("receipts/d.csv", 1, "t,card,12")]
    path = str(tmp_path)
    for _ in range(2):  # loading again changes nothing
        audit = load_raw_logs(spark.createDataFrame(first, schema), path).collect()
        assert sorted(map(tuple, audit)) == [
            ("orders/a.csv", "orders", 2, 1, 1), ("orders/b.csv", "orders", 1, 0, 1),
            ("other/c.csv", "unknown", 1, 0, 1), ("receipts/d.csv", "receipts", 1, 1, 0)]
        assert read_loaded(spark, path, "orders").count() == 1
    corrected = [("orders/a.csv", 1, "8,create,,10")]
    audit = load_raw_logs(spark.createDataFrame(corrected, schema), path).collect()
    assert list(map(tuple, audit)) == [("orders/a.csv", "orders", 1, 1, 0)]
    assert [r.order_id for r in read_loaded(spark, path, "orders").collect()] == [8]
    left = read_loaded(spark, path, "quarantine").collect()
    assert sorted((r.file_name, r.reason) for r in left) == [
        ("orders/b.csv", "field_count"), ("other/c.csv", "unknown_file")]
