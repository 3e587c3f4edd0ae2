"""Traffic operators on small hand-built logs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import traffic
from shoplens.plans.session import configure
from shoplens.sources.tables import USER_BEHAVIOR

BASE = 1772586000  # 2026-03-04 01:00:00 UTC


def ts(offset):
    return dt.datetime.fromtimestamp(BASE + offset, dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture
def sample(spark):
    """Ten page views of four items by ten users, one exactly on an hour edge;
    made up for these tests."""
    views = {501: [10, 700, 1500, 3600], 77: [20, 800], 9: [900], 640: [2000, 2100, 2200]}
    rows, user = [], 1
    for item, offsets in views.items():
        for off in offsets:
            rows.append((user, item, 1, "pv", BASE + off))
            user += 1
    return spark.createDataFrame(rows, USER_BEHAVIOR)


def test_hot_items_sample(sample):
    out = traffic.hot_items(sample, n=3).collect()
    assert len(out) == 55
    windows = {r.window_end for r in out}
    assert len(windows) == 24
    by_end = {}
    for r in out:
        by_end.setdefault(r.window_end, []).append((r.rank, r.item_id, r.view_count))
    assert sorted(by_end[ts(900)]) == [(1, 77, 2), (2, 501, 2)]
    assert sorted(by_end[ts(3600)]) == [(1, 501, 3), (2, 640, 3), (3, 77, 2)]
    assert sorted(by_end[ts(3900)]) == [(1, 501, 3), (2, 640, 3), (3, 9, 1)]
    assert sorted(by_end[ts(7200)]) == [(1, 501, 1)]


def test_page_views_and_visitors_sample(sample):
    pv = {r.window_end: r.pv for r in traffic.page_views(sample).collect()}
    uv = {r.window_end: r.uv for r in traffic.unique_visitors(sample).collect()}
    # The hour ending 02:00 holds nine views; the row on the boundary belongs to
    # the next hour.
    assert pv == uv == {ts(3600): 9, ts(7200): 1}


def test_stray_behaviours_and_repeats(spark):
    rows = [(1, 10, 1, "pv", BASE), (1, 10, 1, "pv", BASE), (2, 10, 1, "PV", BASE),
            (3, 10, 1, "pv ", BASE), (4, 10, None, "", BASE), (5, 11, 2, "buy", BASE + 1)]
    df = spark.createDataFrame(rows, USER_BEHAVIOR)
    assert [tuple(r) for r in traffic.page_views(df).collect()] == [(ts(3600), 2)]
    assert [tuple(r) for r in traffic.unique_visitors(df).collect()] == [(ts(3600), 1)]
    groups = {r.behavior: (r.events, r.users) for r in traffic.behavior_counts(df).collect()}
    assert groups == {"pv": (2, 1), "PV": (1, 1), "pv ": (1, 1), "": (1, 1), "buy": (1, 1)}
    summary = traffic.traffic_summary(df).collect()[0]
    assert (summary.pv, summary.uv, summary.views_per_visitor, summary.buy) == (2, 1, 2.0, 1)


def test_five_second_slide_matches_brute_force(spark):
    """Pruned top-N at a fine slide equals ranking every window directly."""
    rows = []
    for i in range(400):
        item = [7, 7, 7, 8, 9, 10 + i % 13][i % 6]
        rows.append((i, item, 1, "pv", BASE + (i * 37) % 5000))
    df = spark.createDataFrame(rows, USER_BEHAVIOR)
    got = {(r.window_end, r.rank, r.item_id, r.view_count)
           for r in traffic.hot_items(df, size="10 minutes", slide="5 seconds").collect()}
    counts = {}
    for _, item, _, _, t in rows:
        first = (t - 600) // 5 * 5 + 5
        for s in range(first, t - t % 5 + 1, 5):
            counts.setdefault(s, {}).setdefault(item, 0)
            counts[s][item] += 1
    want = set()
    for s, per_item in counts.items():
        ranked = sorted(per_item.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        for rank, (item, c) in enumerate(ranked, 1):
            want.add((ts(s + 600 - BASE), rank, item, c))
    assert got == want


def test_bloom_never_exceeds_exact_and_collides_on_tiny_bitmap(spark, sf001):
    from shoplens.sources.tables import read_table
    ub = read_table(spark, sf001, "user_behavior")
    exact = {r.window_end: r.uv for r in traffic.unique_visitors(ub).collect()}
    full = {r.window_end: r.uv for r in traffic.unique_visitors_bloom(ub).collect()}
    tiny = {r.window_end: r.uv for r in traffic.unique_visitors_bloom(ub, bits=64).collect()}
    assert full.keys() == exact.keys() == tiny.keys()
    assert all(exact[k] * 0.99 <= full[k] <= exact[k] for k in exact)
    assert all(tiny[k] <= 64 and tiny[k] <= exact[k] for k in exact)
    assert any(tiny[k] < exact[k] for k in exact)


def test_running_estimate_is_monotone_and_ends_at_hourly(spark, sf001):
    from shoplens.sources.tables import read_table
    ub = read_table(spark, sf001, "user_behavior")
    running = traffic.unique_visitors_running(ub).collect()
    hourly = {r.window_end: r.uv for r in traffic.unique_visitors_bloom(ub).collect()}
    last = {}
    for r in sorted(running, key=lambda r: (r.window_end, r.timestamp)):
        assert r.uv >= last.get(r.window_end, (0, 0))[1]
        last[r.window_end] = (r.timestamp, r.uv)
    assert {k: v[1] for k, v in last.items()} == hourly
    pv_seconds = (ub.where("behavior = 'pv'").select("timestamp").distinct().count())
    assert len(running) == pv_seconds


def test_hll_within_error_bounds(spark, sf001):
    from shoplens.sources.tables import read_table
    ub = read_table(spark, sf001, "user_behavior")
    exact = {r.window_end: r.uv for r in traffic.unique_visitors(ub).collect()}
    est = {r.window_end: r.uv for r in traffic.unique_visitors_hll(ub).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.20
    assert sum(errors) / len(errors) <= 0.06
    sketches = traffic.unique_visitor_sketches(ub)
    daily = traffic.rollup_sketches(sketches, "1 day").collect()
    assert len(daily) == len({(k - dt.timedelta(hours=1)).date() for k in exact})


def test_report_text(sample):
    out = {r.window_end: r.report for r in traffic.hot_items_report(sample).collect()}
    assert out[ts(900)] == ("window_end: 2026-03-04 01:15:00\nNO.1 item=77 views=2\n"
                            "NO.2 item=501 views=2")
    assert out[ts(7200)] == "window_end: 2026-03-04 03:00:00\nNO.1 item=501 views=1"


def test_daily_rollup_close_to_exact(spark, sf001):
    from shoplens.plans import jobs
    from shoplens.sources.tables import read_table
    ub = read_table(spark, sf001, "user_behavior").where("behavior = 'pv'")
    exact = {r.d: r.n for r in ub.groupBy(F.floor(F.col("timestamp") / 86400).alias("d"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()) // 86400 - 1: r.uv
           for r in jobs.unique_visitors_daily_hll(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_polynomial_hash_matches_python_model(spark):
    from shoplens.functions.hashing import bitmap_offset
    ids = [0, 7, 1000000092177, 123456789]
    df = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    got = [r[0] for r in df.select(bitmap_offset(F.col("user_id"), 1 << 29, "polynomial")).collect()]

    def model(v, seed=61, bits=1 << 29):
        h = 0
        for ch in str(v):
            h = (h * seed + ord(ch)) & 0xFFFFFFFF
        return h & (bits - 1)

    assert got == [model(v) for v in ids]


def test_bloom_with_polynomial_hash_bounded(spark, sf001):
    from shoplens.sources.tables import read_table
    ub = read_table(spark, sf001, "user_behavior")
    exact = {r.window_end: r.uv for r in traffic.unique_visitors(ub).collect()}
    est = {r.window_end: r.uv for r in
           traffic.unique_visitors_bloom(ub, hash_method="polynomial").collect()}
    assert all(est[k] <= exact[k] for k in exact)


def test_larger_tables_are_dealt_to_more_tasks(spark):
    """A task's share of the counts stays small however few partitions are set."""
    configure(spark)
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for name in sizes:
        spark.conf.set(name, "20k")
    try:
        rows = spark.range(200_000).selectExpr(
            "id AS user_id", "id AS item_id", "1 AS category_id", "'pv' AS behavior",
            "1772409600 + id % 5000 AS timestamp")
        assert traffic.item_view_counts(rows).rdd.getNumPartitions() > 8
    finally:
        for name in sizes:
            spark.conf.unset(name)
