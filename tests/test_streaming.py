"""Streaming jobs equal their batch operators: rows land out of order in two
rounds, the job restarts from its checkpoint, and a far-future row per input
moves the watermark past every real row."""

import os
import time

from pyspark.sql import functions as F

from shoplens.operators import payments, sequences, traffic
from shoplens.sources.tables import (
    LOGIN_EVENTS,
    ORDER_EVENTS,
    RECEIPT_EVENTS,
    USER_BEHAVIOR,
    read_table_stream,
)
from shoplens.streaming import joins, patterns, sinks, windows

T0 = 1_772_409_600
ONCE = {"availableNow": True}
END = 10 ** 6   # seconds after T0 for the closing row


def land(spark, folder, rows, schema, parts=2):
    spark.createDataFrame(rows, schema).repartition(parts).write.mode("append").parquet(folder)


def run_twice(spark, tmp, inputs, start):
    """inputs: {name: (schema, first_rows, second_rows, closing_row)}."""
    query = None
    for round_ in (0, 1):
        for name, (schema, first, second, closing) in inputs.items():
            land(spark, os.path.join(tmp, name), first if round_ == 0 else second, schema)
            if round_ == 1:
                land(spark, os.path.join(tmp, name), [closing], schema, parts=1)
        streams = {name: read_table_stream(spark, os.path.join(tmp, name), table, 1)
                   for name, table in (("ub", "user_behavior"), ("lg", "login_events"),
                                       ("od", "order_events"), ("rc", "receipt_events"))
                   if name in inputs}
        query = start(streams)
        query.awaitTermination()
        assert query.exception() is None
    return query


def split(rows):
    return rows[1::2], rows[0::2]


def test_page_views_and_hot_items_stream(spark, tmp_path):
    tmp = str(tmp_path)
    rows = [(i % 7, i % 5, 1, "pv" if i % 9 else "cart", T0 + (i * 613) % 9000)
            for i in range(300)]
    closing = (-1, -1, 1, "pv", T0 + END)
    first, second = split(rows)
    run_twice(spark, tmp, {"ub": (USER_BEHAVIOR, first, second, closing)},
              lambda s: windows.page_views_stream(s["ub"], f"{tmp}/pv", f"{tmp}/pv_chk",
                                                  delay=20000, trigger=ONCE))
    batch = traffic.page_views(spark.createDataFrame(rows, USER_BEHAVIOR))
    assert sorted(map(tuple, spark.read.parquet(f"{tmp}/pv").collect())) == \
        sorted(map(tuple, batch.collect()))

    want = sorted(map(tuple, traffic.hot_items(spark.createDataFrame(rows, USER_BEHAVIOR))
                      .collect()))
    for live in (False, True):
        out = f"{tmp}/hot{live}"
        run_twice(spark, out, {"ub": (USER_BEHAVIOR, first, second, closing)},
                  lambda s: windows.hot_items_stream(s["ub"], f"{out}/t", f"{out}/c", delay=20000,
                                                     slide="5 minutes", trigger=ONCE, live=live))
        got = windows.read_hot_items_stream(spark, f"{out}/t").where(F.col("item_id") >= 0)
        assert sorted(map(tuple, got.collect())) == want, live


def test_login_and_order_patterns_stream(spark, tmp_path):
    tmp = str(tmp_path)
    # Made-up accounts and private addresses for the test.
    logins = [(i % 4, f"10.0.0.{i % 3}", ["fail", "fail", "success", "FAIL"][i % 4 if i % 5 else 0],
               T0 + (i * 7) % 400, i) for i in range(1, 400)]
    closing = (-1, None, "fail", T0 + END, 10 ** 9)
    first, second = split(logins)
    run_twice(spark, tmp, {"lg": (LOGIN_EVENTS, first, second, closing)},
              lambda s: patterns.login_fail_bursts_stream(s["lg"], f"{tmp}/b", f"{tmp}/b_chk",
                                                          delay=1000, trigger=ONCE))
    got = spark.read.schema(patterns.BURST_SCHEMA).parquet(f"{tmp}/b").where("user_id >= 0")
    want = sequences.login_fail_bursts(spark.createDataFrame(logins, LOGIN_EVENTS))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

    orders = [(i % 30, ["create", "pay", "modify", "pay"][i % 4], f"tx{i % 50}" if i % 4 != 0 else "",
               T0 + (i * 11) % 600, i) for i in range(1, 500)]
    orders += [(100, "create", "", T0 + 5, 1001), (100, "pay", "txz", T0 + 7, 1002)]
    closing = (-1, "pay", "end", T0 + END, 10 ** 9)
    first, second = split(orders)
    run_twice(spark, tmp + "/o", {"od": (ORDER_EVENTS, first, second, closing)},
              lambda s: patterns.order_timeouts_stream(s["od"], f"{tmp}/t", f"{tmp}/t_chk",
                                                       delay=1000, trigger=ONCE))
    got = spark.read.parquet(f"{tmp}/t").where("order_id >= 0") \
        .select("order_id", "seq", "event_time", "status")
    want = sequences.order_timeouts(spark.createDataFrame(orders, ORDER_EVENTS))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {p.name for p in os.scandir(f"{tmp}/t") if p.is_dir()} >= \
        {"status=success", "status=timeout"}


def test_payment_streams(spark, tmp_path):
    tmp = str(tmp_path)
    pays = [(i, "pay", f"tx{i % 40}", T0 + (i * 13) % 300, i) for i in range(1, 200)]
    recs = [(f"tx{i % 45}", "card" if i % 3 else None, T0 + (i * 17) % 300, i)
            for i in range(1, 180)]
    inputs = {"od": (ORDER_EVENTS, *split(pays), (-1, "pay", "end-p", T0 + END, 10 ** 9)),
              "rc": (RECEIPT_EVENTS, *split(recs), ("end-r", None, T0 + END, 10 ** 9))}
    run_twice(spark, tmp, inputs,
              lambda s: patterns.reconcile_payments_stream(s["od"], s["rc"], f"{tmp}/r",
                                                           f"{tmp}/r_chk", delay=1000,
                                                           trigger=ONCE))
    cols = ["tx_id", "status", "order_id", "pay_time", "pay_seq", "receipt_time",
            "receipt_seq", "pay_channel"]
    got = spark.read.parquet(f"{tmp}/r").where(~F.col("tx_id").startswith("end")).select(*cols)
    o = spark.createDataFrame(pays, ORDER_EVENTS)
    r = spark.createDataFrame(recs, RECEIPT_EVENTS)
    want = payments.reconcile_payments(o, r)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

    run_twice(spark, tmp + "/m", inputs,
              lambda s: joins.match_payments_stream(s["od"], s["rc"], f"{tmp}/m_out",
                                                    f"{tmp}/m_chk", delay=1000, trigger=ONCE))
    got = spark.read.parquet(f"{tmp}/m_out").where(~F.col("tx_id").startswith("end"))
    want = payments.match_payments(o, r)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_batch_sink_replay_overwrites(spark, tmp_path):
    df = spark.range(3)
    sinks.write_batch(df, str(tmp_path), 7)
    sinks.write_batch(df, str(tmp_path), 7)
    assert sinks.read_batches(spark, str(tmp_path)).count() == 3


def test_top_items_per_category_stream(spark, tmp_path):
    tmp = str(tmp_path)
    rows = [(i % 7, i % 5, None if i % 11 == 0 else i % 3, "pv", T0 + (i * 389) % 8000)
            for i in range(300)]
    closing = (-1, -1, -1, "pv", T0 + END)
    first, second = split(rows)
    run_twice(spark, tmp, {"ub": (USER_BEHAVIOR, first, second, closing)},
              lambda s: windows.top_n_stream(s["ub"], f"{tmp}/c", f"{tmp}/c_chk", delay=20000,
                                             key="item_id", scope=["category_id"], trigger=ONCE))
    got = windows.read_top_n_stream(spark, f"{tmp}/c", "item_id", ["category_id"]) \
        .where(F.col("item_id") >= 0)
    want = traffic.hot_items_per_category(spark.createDataFrame(rows, USER_BEHAVIOR))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_console_sink_labels_rows(spark, tmp_path):
    folder = str(tmp_path / "in")
    land(spark, folder, [(1, 2, 3, "pv", T0)], USER_BEHAVIOR, parts=1)
    stream = read_table_stream(spark, folder, "user_behavior")
    query = sinks.console_sink(stream.select("item_id"), label="views",
                               checkpoint=str(tmp_path / "chk"), trigger=ONCE)
    query.awaitTermination()
    assert query.exception() is None
    # The rows are printed by the JVM; the progress shows the sink and the row.
    progress = query.recentProgress
    assert any("Console" in p["sink"]["description"] for p in progress)
    assert sum(p["numInputRows"] for p in progress) == 1


def test_order_timeout_steps_equal_the_outcomes_in_any_arrival_order():
    """Random orders arrive in random order and batches while the watermark
    trails what has yet to come; results must equal those of the sorted log."""
    import random

    from shoplens.streaming.patterns import order_timeout_step
    for seed in range(300):
        rng = random.Random(seed)
        log = [(rng.randint(0, 60), seq, rng.choice(["create", "create", "pay", "modify"]))
               for seq in range(8)]
        ordered = sorted(log)
        want = []
        for row, following in zip(ordered, [*ordered[1:], None]):
            if row[2] == "create":
                if following is None or following[0] >= row[0] + 15:
                    want.append((1, row[1], row[0], "timeout"))
                elif following[2] == "pay":
                    want.append((1, row[1], row[0], "success"))
        rng.shuffle(log)
        got, kept = [], []
        while log:
            size = rng.randint(1, 3)
            kept, log = kept + log[:size], log[size:]
            watermark = min([t for t, _, _ in log], default=1000) * 1000
            out, kept, _ = order_timeout_step(1, kept, watermark, 15)
            got += out
        assert sorted(got) == sorted(want), seed


def test_landing_folder_given_as_an_address(spark, tmp_path):
    from shoplens.streaming import ingest
    landing = tmp_path / "landing"
    (landing / "orders").mkdir(parents=True)
    (landing / "orders" / "a.csv").write_text("7,pay,t,11\n")
    for name, place in (("plain", str(landing)), ("address", landing.as_uri())):
        out = str(tmp_path / name)
        ingest.ingest_stream(ingest.landed_lines(spark, place, "orders"), "orders", out,
                             str(tmp_path / f"checkpoint-{name}"),
                             {"availableNow": True}).awaitTermination()
        rows = ingest.read_ingested(spark, out, "orders").collect()
        assert [(r.file_name, r.line_no, r.order_id) for r in rows] == [("orders/a.csv", 1, 7)]


def test_rankings_change_while_the_window_is_open(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = []
    for i in range(4):
        new = [(1, (i * 7 + j) % 4, 1, "pv", T0 + i * 900 + j) for j in range(1 + i % 3)]
        rows += new
        land(spark, folder, new, USER_BEHAVIOR, parts=1)
        stream = read_table_stream(spark, folder, "user_behavior")
        windows.hot_items_stream(stream, out, str(tmp_path / "chk"), delay=3600, trigger=ONCE,
                                 live=True).awaitTermination()
        want = traffic.hot_items(spark.createDataFrame(rows, USER_BEHAVIOR)).collect()
        got = windows.read_hot_items_stream(spark, out).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want)), i


def test_several_tasks_write_the_folders_of_a_table(spark, tmp_path):
    rows = spark.range(40).withColumn("day", F.col("id"))
    for _ in range(2):
        sinks.replace_partitions(rows, str(tmp_path), "day")
    files = list(tmp_path.glob("day=*/part-*.parquet"))
    assert len(files) == 40
    assert len({file.name.split("-")[1] for file in files}) > 4  # the writing task's number


def test_late_rows_are_dropped_and_counted(spark, tmp_path):
    """A failure that arrives after the watermark has passed it joins no burst."""
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    late = 0
    # Made-up accounts; ids too large for a double must stay exact.
    user = 2**53 + 1
    for rows in ([(user, None, "fail", T0 + i, i) for i in range(2)],
                 [(7, None, "fail", T0 + 5000, 5)],
                 [(user, None, "fail", T0 + 2, 9), (7, None, "fail", T0 + 5001, 6)],
                 [(8, None, "fail", T0 + END, 7)]):
        land(spark, folder, rows, LOGIN_EVENTS, parts=1)
        query = patterns.login_fail_bursts_stream(
            read_table_stream(spark, folder, "login_events"), out, str(tmp_path / "chk"),
            delay=100, trigger=ONCE)
        query.awaitTermination()
        late += sinks.late_rows(query)
    got = spark.read.schema(patterns.BURST_SCHEMA).parquet(out).collect()
    assert sorted((r.user_id, r.seq, r.fail_count) for r in got) == [(7, 5, 2), (user, 0, 2)]
    assert late == 1


def test_visitor_estimates_are_one_row_an_hour(spark, tmp_path):
    tmp = str(tmp_path)
    rows = [(i % 90, 1, 1, "pv", T0 + (i * 613) % 9000) for i in range(300)]
    first, second = split(rows)
    run_twice(spark, tmp, {"ub": (USER_BEHAVIOR, first, second, (-1, -1, 1, "pv", T0 + END))},
              lambda s: windows.unique_visitors_bloom_stream(s["ub"], f"{tmp}/out", f"{tmp}/chk",
                                                             delay=20000, trigger=ONCE))
    got = spark.read.parquet(f"{tmp}/out").orderBy("window_end").collect()
    want = traffic.unique_visitors_bloom(spark.createDataFrame(rows, USER_BEHAVIOR)) \
        .orderBy("window_end").collect()
    assert [(r.window_end, r.uv) for r in got][:-1] == [tuple(r) for r in want]


def stored_rows(query):
    return max(operator["numRowsTotal"] for progress in query.recentProgress
               for operator in progress["stateOperators"])


MANY = 12_000    # far more keys than the patterns have states


def test_accounts_share_the_state_of_consecutive_failures(spark, tmp_path):
    # Made-up accounts, each with one failure.
    land(spark, str(tmp_path / "in"), [(i, None, "fail", T0 + i % 50, i) for i in range(MANY)],
         LOGIN_EVENTS)
    query = patterns.consecutive_login_fails_stream(
        read_table_stream(spark, str(tmp_path / "in"), "login_events"), str(tmp_path / "out"),
        str(tmp_path / "chk"), delay=100, trigger=ONCE)
    query.awaitTermination()
    assert stored_rows(query) < MANY


def test_visitors_of_an_hour_are_kept_in_sets(spark, tmp_path):
    land(spark, str(tmp_path / "in"), [(i, 1, 1, "pv", T0 + i % 50) for i in range(MANY)],
         USER_BEHAVIOR)
    query = windows.unique_visitors_stream(
        read_table_stream(spark, str(tmp_path / "in"), "user_behavior"), str(tmp_path / "out"),
        str(tmp_path / "chk"), delay=100, trigger=ONCE)
    query.awaitTermination()
    assert stored_rows(query) < MANY


def test_visitor_estimates_take_little_state_for_few_visitors(spark, tmp_path):
    visitors = 2000
    land(spark, str(tmp_path / "in"), [(i, 1, 1, "pv", T0 + i % 50) for i in range(visitors)],
         USER_BEHAVIOR)
    query = windows.unique_visitors_bloom_stream(
        read_table_stream(spark, str(tmp_path / "in"), "user_behavior"), str(tmp_path / "out"),
        str(tmp_path / "chk"), delay=100, trigger=ONCE)
    query.awaitTermination()
    used = max(operator["memoryUsedBytes"] for progress in query.recentProgress
               for operator in progress["stateOperators"])
    assert used < 2000 * visitors


def test_bursts_of_a_long_attack_are_closed_in_one_pass():
    # Made-up attack: a failure every second on one account.
    attack = [(T0 + i, i, None) for i in range(600_000)]
    start = time.process_time()
    found, kept, deadline = patterns.burst_step(1, attack, (T0 + 599_999) * 1000, 2, 2)
    assert time.process_time() - start < 10
    assert len(found) == 199_999 and found[-1] == (1, None, T0 + 599_994, 599_994, 3)
    assert len(kept) == 3 and deadline == (T0 + 599_999) * 1000


def test_sliding_windows_leave_their_counts_in_files(spark, tmp_path):
    """Open panes take no memory of a state store, and late rows change nothing."""
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = [(i, i, 1, "pv", T0 + i % 50) for i in range(200)]
    for new in (rows, [(1, 1, 1, "pv", T0 + 20_000)], [(1, 199, 1, "pv", T0)] * 5,
                [(1, 1, 1, "pv", T0 + END)]):
        land(spark, folder, new, USER_BEHAVIOR, parts=1)
        query = windows.hot_items_stream(read_table_stream(spark, folder, "user_behavior"), out,
                                         str(tmp_path / "chk"), delay=5000, trigger=ONCE)
        query.awaitTermination()
        assert not any(progress["stateOperators"] for progress in query.recentProgress)
    want = traffic.hot_items(spark.createDataFrame([*rows, (1, 1, 1, "pv", T0 + 20_000)],
                                                   USER_BEHAVIOR))
    assert sorted(map(tuple, windows.read_hot_items_stream(spark, out).collect())) == \
        sorted(map(tuple, want.collect()))
