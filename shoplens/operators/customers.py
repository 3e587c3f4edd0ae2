"""Reports on customers: buyer segments, the channels that installs are owed
to, and groups of accounts behind one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timecols import floor_to, ticks
from shoplens.operators.components import connected_components
from shoplens.plans.session import saved

SCORES = 5
# Values whose counts are added up together before the blocks are.
BLOCK = 4096


def _limits(buyers: DataFrame, value: str) -> Column:
    """The smallest values that earn each score above 1, as an array in one row.

    A buyer's score depends on how many have a smaller value.  Buyers are first
    counted per value, and values added up in blocks, so that no task orders
    them all."""
    counts = (buyers.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("block", F.floor(F.col(value) / BLOCK)))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("bigint")
    blocks = (counts.groupBy("block").agg(F.sum("n").alias("total"))
              .withColumn("ahead", F.coalesce(
                  F.sum("total").over(before(Window.partitionBy(F.lit(0)).orderBy("block"))), none))
              .withColumn("all", F.sum("total").over(Window.partitionBy(F.lit(0)))))
    within = F.sum("n").over(before(Window.partitionBy("block").orderBy(value)))
    smaller = (counts.withColumn("within", F.coalesce(within, none))
               .join(blocks, "block").withColumn("smaller", F.col("ahead") + F.col("within")))
    return smaller.agg(F.array(*[
        F.min(F.when(F.col("smaller") * SCORES >= F.col("all") * step, F.col(value)))
        for step in range(1, SCORES)])).scalar()


def buyer_segments(behavior: DataFrame) -> DataFrame:
    """How recently and how often every buyer bought: ``user_id, last_time,
    purchases, recency_score, frequency_score``.

    Scores run from 1 to 5 by the share of buyers with an earlier last purchase
    or with fewer purchases: 5 if at least four fifths have.  Equal buyers get
    equal scores."""
    buyers = (behavior.where("behavior = 'buy'").groupBy("user_id")
              .agg(F.max("timestamp").alias("last_time"), F.count(F.lit(1)).alias("purchases")))

    def score(value: str) -> Column:
        limits = _limits(buyers, value)
        return sum((F.when(limits[i] <= F.col(value), 1).otherwise(0) for i in range(SCORES - 1)),
                   F.lit(1))

    return buyers.select("user_id", "last_time", "purchases",
                         score("last_time").alias("recency_score"),
                         score("purchases").alias("frequency_score"))


def install_attribution(events: DataFrame, chunk="1 day") -> DataFrame:
    """Credit every install to the channels its user viewed before: ``channel,
    first_touch, last_touch, even_split``.

    The first and the last view's channel get one install each (of several at the
    same time, the smallest name), and all viewed channels share one evenly.
    Installs without an earlier view go to a null channel.

    A user's latest view is looked up among the rows of a ``chunk`` of time and
    in one summary row for each earlier chunk, so that a busy user's rows are not
    ordered in one task.  First views need no order: per channel, the earliest
    one tells whether it came before an install."""
    install, view = F.col("behavior") == "install", F.col("behavior") == "view"
    touched = view & F.col("channel").isNotNull()
    times = (events.where(install | touched)
             .groupBy("user_id", "timestamp", floor_to("timestamp", ticks(chunk, "ms")).alias("chunk"))
             .agg(F.min(F.when(touched, F.col("channel"))).alias("channel"),
                  F.count_if(install).alias("installs")))
    order = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = (times.groupBy("user_id", "chunk")
              .agg(F.max_by("channel", F.when(F.col("channel").isNotNull(), F.col("timestamp")))
                   .alias("latest"), F.sum("installs").alias("any"))
              .withColumn("carried", F.last("latest", True).over(order("user_id", "chunk")))
              .where("any > 0").select("user_id", "chunk", "carried"))
    installs = (times.withColumn("inside", F.last("channel", True).over(
                    order("user_id", "chunk", "timestamp")))
                .where("installs > 0").join(chunks, ["user_id", "chunk"])
                .select("user_id", "timestamp", "installs",
                        F.coalesce("inside", "carried").alias("last")))
    # One short list per user: the channels with the time of their first view.
    firsts = (events.where(touched).groupBy("user_id", "channel").agg(F.min("timestamp").alias("at"))
              .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("at", "channel")))
                                      .alias("firsts")))
    seen = F.filter("firsts", lambda first: first["at"] < F.col("timestamp"))["channel"]
    owed = (installs.join(firsts, "user_id", "left")
            .withColumn("seen", F.when(F.size(seen) > 0, seen)
                        .otherwise(F.array(F.lit(None).cast("string"))))
            .groupBy("seen", "last").agg(F.sum("installs").alias("n")))
    none = F.lit(0).cast("bigint")
    return (owed.select("last", "n", F.size("seen").alias("of"), F.col("seen")[0].alias("first"),
                        F.explode(F.array_distinct(F.concat("seen", F.array("last"))))
                        .alias("channel"))
            .groupBy("channel").agg(
                F.sum(F.when(F.col("channel").eqNullSafe(F.col("first")), F.col("n"))
                      .otherwise(none)).alias("first_touch"),
                F.sum(F.when(F.col("channel").eqNullSafe(F.col("last")), F.col("n"))
                      .otherwise(none)).alias("last_touch"),
                F.sum(F.col("n") / F.col("of")).alias("even_split")))


def linked_accounts(logins: DataFrame) -> DataFrame:
    """Groups of accounts that share addresses of successful logins, directly or
    through other accounts: ``user_id, group_id, accounts, addresses``.

    ``group_id`` is the group's smallest account, ``accounts`` and ``addresses``
    count its members.  An address links each of its accounts to the smallest one
    only, so a busy address gives as many links as it has accounts."""
    pairs = saved(logins.where("event_type = 'success' AND ip != ''")
                  .select("user_id", "ip").distinct(), "account-addresses")
    addresses = pairs.groupBy("ip").agg(F.min("user_id").alias("first"))
    links = pairs.join(addresses, "ip").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    roots = connected_components(links).withColumnRenamed("node", "user_id")
    members = saved(pairs.select("user_id").distinct().join(roots, "user_id", "left")
                    .select("user_id", F.coalesce("root", "user_id").alias("root")), "account-groups")
    groups = members.groupBy("root").agg(F.min("user_id").alias("group_id"),
                                         F.count(F.lit(1)).alias("accounts"))
    known = (addresses.join(members, addresses["first"] == members["user_id"])
             .groupBy("root").agg(F.count(F.lit(1)).alias("addresses")))
    return (members.join(groups.join(known, "root"), "root")
            .select("user_id", "group_id", "accounts", "addresses"))
