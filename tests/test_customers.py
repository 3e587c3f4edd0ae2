"""Buyer segments, install attribution and linked accounts on made-up rows with
results worked out by hand."""

from shoplens.operators.customers import buyer_segments, install_attribution, linked_accounts
from shoplens.sources.tables import LOGIN_EVENTS, MARKETING_EVENTS, USER_BEHAVIOR


def test_scores_count_the_buyers_below(spark):
    # Users 1 to 5 last bought at 10,000, 20,000 ...; user 5 bought three times, user 4 twice.
    rows = [(user, 1, 1, "buy", user * 10_000) for user in (1, 2, 3, 4, 4, 5, 5, 5)]
    rows += [(5, 1, 1, "buy", 7), (6, 1, 1, "pv", 5), (1, 1, 1, "BUY", 99_000)]
    got = buyer_segments(spark.createDataFrame(rows, USER_BEHAVIOR)).collect()
    assert sorted(map(tuple, got)) == [
        (1, 10_000, 1, 1, 1), (2, 20_000, 1, 2, 1), (3, 30_000, 1, 3, 1),
        (4, 40_000, 2, 4, 4), (5, 50_000, 4, 5, 5)]
    same = [(user, 1, 1, "buy", 50) for user in range(7)]
    got = buyer_segments(spark.createDataFrame(same, USER_BEHAVIOR)).collect()
    assert {tuple(row)[1:] for row in got} == {(50, 1, 1, 1)}
    assert buyer_segments(spark.createDataFrame([], USER_BEHAVIOR)).count() == 0


def test_installs_are_credited_to_earlier_views(spark):
    day = 86_400_000
    rows = [
        ("a", "view", "mail", 5), ("a", "view", "ads", 5), ("a", "view", "shop", 3 * day),
        ("a", "view", None, 4 * day), ("a", "install", "x", 9 * day), ("a", "install", "x", 9 * day),
        ("b", "view", "shop", 10), ("b", "install", "shop", 10),    # not before the install
        ("c", "view", "mail", 10), ("c", "view", "mail", 11), ("c", "install", None, 12),
        ("c", "view", "ads", 13), ("d", "Install", "ads", 14),
    ]
    got = install_attribution(spark.createDataFrame(rows, MARKETING_EVENTS)).collect()
    assert {row["channel"]: (row["first_touch"], row["last_touch"], round(row["even_split"], 9))
            for row in got} == {
        "ads": (2, 0, round(2 / 3, 9)), "mail": (1, 1, round(5 / 3, 9)),
        "shop": (0, 2, round(2 / 3, 9)), None: (1, 1, 1.0)}


def test_accounts_are_linked_over_any_number_of_others(spark):
    # Documentation addresses.  Accounts 100 to 139 form a chain; 1 to 30 share one address.
    chain = [(100 + i, f"192.0.2.{i + k}") for i in range(40) for k in (0, 1)]
    star = [(user, "198.51.100.1") for user in range(1, 31)]
    alone = [(500, "198.51.100.9"), (500, "198.51.100.9"), (500, "198.51.100.8")]
    rows = [(user, ip, "success", 0, i) for i, (user, ip) in enumerate(chain + star + alone)]
    rows += [(500, "198.51.100.1", "fail", 0, 900), (501, None, "success", 0, 901),
             (501, "", "success", 0, 902), (500, "", "success", 0, 903)]
    got = {row["user_id"]: tuple(row)[1:]
           for row in linked_accounts(spark.createDataFrame(rows, LOGIN_EVENTS)).collect()}
    want = {user: (100, 40, 41) for user in range(100, 140)}
    want |= {user: (1, 30, 1) for user in range(1, 31)} | {500: (500, 1, 2)}
    assert got == want
