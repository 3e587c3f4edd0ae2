"""Login-failure and order-timeout patterns on small hand-built logs,
including the edge cases of the time limits."""

import random

import pytest

from shoplens.operators import sequences
from shoplens.sources.tables import LOGIN_EVENTS, ORDER_EVENTS

T0 = 1772600000


def logins(spark, events):
    """events: (user, ip, type, offset) in arrival order; seq is the position.
    Accounts and addresses in these tests are made up."""
    rows = [(u, ip, kind, T0 + off, i) for i, (u, ip, kind, off) in enumerate(events, 1)]
    return spark.createDataFrame(rows, LOGIN_EVENTS)


def fails(offsets, user=1):
    return [(user, f"10.0.0.{i}", "fail", off) for i, off in enumerate(offsets)]


@pytest.mark.parametrize("offsets,bursts,consecutive", [
    ([0, 1, 2], [(0, 3)], [1, 2]),
    ([0, 2], [(0, 2)], []),
    ([0, 2, 4], [(0, 2)], []),
    ([0, 1, 3, 4], [(0, 2), (3, 2)], [1, 4]),
    ([0], [], []),
    ([5, 5, 5], [(5, 3)], [5, 5]),
])
def test_bursts_and_consecutive(spark, offsets, bursts, consecutive):
    df = logins(spark, fails(offsets))
    got = sorted((r.event_time - T0, r.fail_count)
                 for r in sequences.login_fail_bursts(df).collect())
    assert got == bursts
    got = sorted(r.event_time - T0 for r in sequences.consecutive_login_fails(df).collect())
    assert got == consecutive


def test_success_breaks_consecutive_but_not_bursts(spark):
    # Made-up addresses for the test.
    df = logins(spark, [(1, "a", "fail", 0), (1, "b", "success", 0), (1, "c", "fail", 1)])
    assert [(r.event_time - T0, r.fail_count)
            for r in sequences.login_fail_bursts(df).collect()] == [(0, 2)]
    assert sequences.consecutive_login_fails(df).count() == 0


def test_stray_fail_spelling_breaks_pair(spark):
    df = logins(spark, [(1, "a", "fail", 0), (1, "b", "FAIL", 0), (1, "c", "fail", 1)])
    assert sequences.consecutive_login_fails(df).count() == 0


def test_quick_failures_from_rotating_addresses(spark):
    # Made-up accounts and addresses for the test.
    df = logins(spark, [(31, "198.51.100.7", "fail", 40), (31, "203.0.113.9", "fail", 40),
                        (8, "192.0.2.55", "success", 41), (31, "198.51.100.70", "fail", 42)])
    b = sequences.login_fail_bursts(df).collect()
    assert [(r.user_id, r.ip, r.event_time - T0, r.seq, r.fail_count) for r in b] == \
        [(31, "198.51.100.7", 40, 1, 3)]
    c = sequences.consecutive_login_fails(df).collect()
    assert [(r.event_time - T0, r.prev_seq) for r in c] == [(40, 1)]


def _model_bursts(rows, within=2):
    """Sequential model: greedy anchored bursts per user in (time, seq) order."""
    out, by_user = [], {}
    for r in sorted(rows, key=lambda r: (r[3], r[4])):
        if r[2] == "fail":
            by_user.setdefault(r[0], []).append(r)
    for user, fs in by_user.items():
        i = 0
        while i < len(fs):
            j = i
            while j < len(fs) and fs[j][3] <= fs[i][3] + within:
                j += 1
            if j - i >= 2:
                out.append((user, fs[i][3], fs[i][4], j - i))
            i = j
    return sorted(out)


def test_bursts_equal_sequential_model_on_random_logs(spark):
    rng = random.Random(3)
    rows = []
    for seq in range(1, 1500):
        user = rng.choice([1, 1, 1, 2, 3, 4])  # user 1 is a hot account
        rows.append((user, rng.choice(["a", "b", None]),
                     rng.choice(["fail", "fail", "success", "FAIL"]),
                     T0 + rng.randint(0, 900), seq))
    df = spark.createDataFrame(rows, LOGIN_EVENTS)
    got = sorted((r.user_id, r.event_time, r.seq, r.fail_count)
                 for r in sequences.login_fail_bursts(df).collect())
    assert got == _model_bursts(rows)


def orders(spark, events):
    rows = [(o, kind, None, 1000 + off, i) for i, (o, kind, off) in enumerate(events, 1)]
    return spark.createDataFrame(rows, ORDER_EVENTS)


@pytest.mark.parametrize("events,expected", [
    ([(1, "create", 0), (1, "pay", 14)], [("success", 14)]),
    ([(1, "create", 0), (1, "pay", 15)], [("timeout", None)]),
    ([(1, "create", 0), (1, "pay", 0)], [("success", 0)]),
    ([(1, "create", 0), (1, "modify", 5), (1, "pay", 10)], [("interrupted", None)]),
    ([(1, "create", 0), (1, "create", 5), (1, "pay", 10)],
     [("interrupted", None), ("success", 5)]),
    ([(1, "pay", 0)], []),
    ([(1, "create", 0)], [("timeout", None)]),
    ([(1, "create", 0), (1, "Pay", 3)], [("interrupted", None)]),
])
def test_order_outcomes(spark, events, expected):
    df = orders(spark, events)
    out = sorted((r.seq, r.status, r.delay_seconds)
                 for r in sequences.order_create_outcomes(df).collect())
    assert [(s, d) for _, s, d in out] == expected
    labelled = [s for _, s, _ in out if s != "interrupted"]
    assert sorted(r.status for r in sequences.order_timeouts(df).collect()) == sorted(labelled)


def test_pay_before_create_in_arrival_order(spark):
    # The payment arrives first but happens later than the create.
    rows = [(7, "pay", "tx", 1005, 1), (7, "create", None, 1000, 2)]
    df = spark.createDataFrame(rows, ORDER_EVENTS)
    assert [(r.status, r.next_seq, r.delay_seconds)
            for r in sequences.order_create_outcomes(df).collect()] == [("success", 1, 5)]


def test_ip_bursts_count_accounts(spark):
    df = logins(spark, [(1, "9.9.9.9", "fail", 0), (2, "9.9.9.9", "fail", 1),
                        (2, "9.9.9.9", "fail", 2), (3, None, "fail", 2),
                        (4, "9.9.9.9", "fail", 3)])
    out = [(r.ip, r.event_time - T0, r.fail_count, r.accounts)
           for r in sequences.ip_fail_bursts(df).collect()]
    assert out == [("9.9.9.9", 0, 3, 2)]


def test_long_runs_of_failures(spark):
    """An account that fails every second for 5,000 seconds, beside random runs."""
    rng = random.Random(8)
    times = [(3, T0 + i) for i in range(5000)]
    times += [(rng.choice([1, 2]), T0 + rng.randint(0, 300)) for _ in range(600)]
    rows = [(user, "a", "fail", time, seq) for seq, (user, time) in enumerate(times, 1)]
    df = spark.createDataFrame(rows, LOGIN_EVENTS)
    got = sorted((r.user_id, r.event_time, r.seq, r.fail_count)
                 for r in sequences.login_fail_bursts(df).collect())
    assert got == _model_bursts(rows)


def test_late_rows_across_blocks_and_super_blocks(spark):
    from shoplens.operators import arrival
    rng = random.Random(4)
    rows = [(s, rng.randint(0, 500)) for s in range(1, 400)]
    df = spark.createDataFrame(rows, "seq bigint, event_time bigint")
    got = sorted(tuple(r) for r in arrival.late_rows(df, block=4).collect())
    want, best = [], None
    for s, t in rows:
        if best is not None and t < best:
            want.append((s, t, best, best - t))
        best = t if best is None else max(best, t)
    assert got == want
