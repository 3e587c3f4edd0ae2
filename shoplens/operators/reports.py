"""Follow-on reports: payment delays, order states, item conversion, shoppers'
visits and retention, and the promotion channels' install funnel and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timecols import epoch_day, floor_to, ticks, to_timestamp_col
from shoplens.operators.payments import match_payments

PERCENTS = (50, 90, 95, 99)


def payment_delay_percentiles(orders: DataFrame, size="1 hour") -> DataFrame:
    """Percentiles of the seconds from an order's creation (its first ``create``)
    to its first payment from then on, per window of creation: ``window_end,
    orders, paid, p50, p90, p95, p99``.

    Percentiles are exact.  Equal delays are counted first, so ranking handles
    one row per distinct delay, not one per order."""
    size_t = ticks(size)
    created = (orders.where("event_type = 'create'").groupBy("order_id")
               .agg(F.min("event_time").alias("created")))
    pays = orders.where("event_type = 'pay'").select("order_id", "event_time")
    delays = (created.join(pays, "order_id", "left").groupBy("order_id", "created")
              .agg(F.min(F.when(F.col("event_time") >= F.col("created"),
                                F.col("event_time") - F.col("created"))).alias("delay")))
    counted = (delays.groupBy(floor_to("created", size_t).alias("w"), "delay")
               .agg(F.count(F.lit(1)).alias("n"), F.count("delay").alias("paid")))
    window = Window.partitionBy("w")
    ranked = (counted.withColumn("total", F.sum("paid").over(window))
              .withColumn("upto", F.sum("paid").over(window.orderBy("delay"))))
    reached = [F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, F.col("delay")))
               .alias(f"p{p}") for p in PERCENTS]
    return (ranked.groupBy("w").agg(F.sum("n").alias("orders"), F.sum("paid").alias("paid"),
                                    *reached)
            .select(to_timestamp_col(F.col("w") + size_t).alias("window_end"), "orders", "paid",
                    *[f"p{p}" for p in PERCENTS]))


def item_conversion_daily(behavior: DataFrame) -> DataFrame:
    """Views, carts and purchases per item and day, and how many of the day's
    viewers bought the item after first viewing it that day, then or later:
    ``item_id, day, pv, cart, buy, viewers, converted, conversion_rate``."""
    rows = (behavior.where(F.col("behavior").isin("pv", "cart", "buy"))
            .select("item_id", "user_id", "behavior", "timestamp",
                    epoch_day("timestamp").alias("day")))
    counts = rows.groupBy("item_id", "day").agg(
        *[F.count_if(F.col("behavior") == kind).alias(kind) for kind in ("pv", "cart", "buy")])
    viewed = (rows.where("behavior = 'pv'").groupBy("item_id", "user_id", "day")
              .agg(F.min("timestamp").alias("first_view")))
    bought = (rows.where("behavior = 'buy'").groupBy("item_id", "user_id")
              .agg(F.max("timestamp").alias("last_buy")))
    viewers = (viewed.join(bought, ["item_id", "user_id"], "left").groupBy("item_id", "day")
               .agg(F.count(F.lit(1)).alias("viewers"),
                    F.count_if(F.col("last_buy") > F.col("first_view")).alias("converted")))
    none = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return (counts.join(viewers, ["item_id", "day"], "left")
            .select("item_id", "day", "pv", "cart", "buy", none("viewers"), none("converted"),
                    (F.col("converted") / F.col("viewers")).alias("conversion_rate")))


def visitor_retention_daily(behavior: DataFrame) -> DataFrame:
    """Per day of users' first page view, how many of them view pages again on
    each later day: ``cohort_day, day_number, cohort_users, active_users,
    retention_rate``."""
    days = (behavior.where("behavior = 'pv'")
            .select("user_id", epoch_day("timestamp").alias("day")).distinct()
            .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id"))))
    active = (days.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    whole = F.first("active_users").over(Window.partitionBy("cohort_day").orderBy("day_number"))
    return (active.withColumn("cohort_users", whole)
            .select("cohort_day", "day_number", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention_rate")))


def user_sessions(behavior: DataFrame, gap="30 minutes") -> DataFrame:
    """Visits of every shopper, ended by more than ``gap`` without activity:
    ``user_id, session_start, session_end, events, items, pv, cart, fav, buy``.

    Rows are counted per second and item first.  Only a user's distinct seconds
    are put in order, so a very active user's group is bounded by the time span."""
    kinds = ("pv", "cart", "fav", "buy")
    counts = behavior.groupBy("user_id", "timestamp", "item_id").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("behavior") == kind).alias(kind) for kind in kinds])
    in_order = Window.partitionBy("user_id").orderBy("timestamp")
    before = F.lag("timestamp").over(in_order)
    opens = F.when(before.isNull() | (F.col("timestamp") - before > ticks(gap)), F.col("timestamp"))
    seconds = (behavior.select("user_id", "timestamp").distinct().withColumn("opens", opens)
               .select("user_id", "timestamp", F.max("opens").over(in_order).alias("start")))
    items = (counts.join(seconds, ["user_id", "timestamp"]).groupBy("user_id", "start", "item_id")
             .agg(F.max("timestamp").alias("last"),
                  *[F.sum(name).alias(name) for name in ("events", *kinds)]))
    return (items.groupBy("user_id", "start")
            .agg(F.max("last").alias("last"), F.count("item_id").alias("items"),
                 *[F.sum(name).alias(name) for name in ("events", *kinds)])
            .select("user_id", to_timestamp_col("start").alias("session_start"),
                    to_timestamp_col("last").alias("session_end"), "events", "items", *kinds))


def order_status(orders: DataFrame, receipt_log: DataFrame) -> DataFrame:
    """State of every order: ``confirmed`` by a receipt in the matching band of
    any of its payments, ``paid`` or ``open``, with its creation, first payment
    and first confirming receipt: ``order_id, status, created_time, paid_time,
    receipt_time, pay_channel``."""
    paid = F.col("tx_id").isNotNull() & (F.col("tx_id") != "")
    states = orders.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("event_time"))).alias("created_time"),
        F.min(F.when(paid, F.col("event_time"))).alias("paid_time"))
    confirmed = (match_payments(orders, receipt_log).groupBy("order_id")
                 .agg(F.min(F.struct("receipt_time", "receipt_seq", "pay_channel")).alias("first")))
    status = (F.when(F.col("first").isNotNull(), "confirmed")
              .when(F.col("paid_time").isNotNull(), "paid").otherwise("open"))
    return states.join(confirmed, "order_id", "left").select(
        "order_id", status.alias("status"), "created_time", "paid_time", "first.receipt_time",
        "first.pay_channel")


def channel_install_funnel(marketing: DataFrame) -> DataFrame:
    """Users per promotion channel who viewed the app, later downloaded it and
    still later installed it: ``channel, viewers, downloaders, installers,
    install_rate``.  A null channel is a group of its own.

    A user downloaded in time if the last download follows the first view, and
    installed in time if a download lies between the first view and the last
    install.  So one row per channel and user decides all but the last step,
    which looks at the downloads once more."""
    at = lambda kind: F.when(F.col("behavior") == kind, F.col("timestamp"))
    who = F.struct("channel", "user_id").alias("who")  # equals itself with a null channel
    users = (marketing.where(F.col("behavior").isin("view", "download", "install")).groupBy(who)
             .agg(F.min(at("view")).alias("viewed"), F.max(at("download")).alias("downloaded"),
                  F.max(at("install")).alias("installed"))
             .where("viewed is not null"))
    between = (marketing.where("behavior = 'download'").select(who, "timestamp")
               .join(users.where("downloaded > viewed and installed > viewed"), "who")
               .where("timestamp > viewed and timestamp < installed")
               .select("who").distinct().groupBy("who.channel")
               .agg(F.count(F.lit(1)).alias("installers")))
    viewers = users.groupBy("who.channel").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("downloaded") > F.col("viewed"))
        .alias("downloaders"))
    return (viewers.join(between.withColumnRenamed("channel", "name"),
                         F.col("channel").eqNullSafe(F.col("name")), "left")
            .select("channel", "viewers", "downloaders",
                    F.coalesce("installers", F.lit(0)).alias("installers"))
            .withColumn("install_rate", F.col("installers") / F.col("viewers")))


def channel_install_retention(marketing: DataFrame, within="7 days") -> DataFrame:
    """Installs per promotion channel and day, and how many of them the same
    user undid ``within`` the given time, on any channel: ``channel, day,
    installs, lost, retention_rate``.

    The next uninstall is looked up among the user's rows of the same day, then
    among one summary row per later day, so no task orders all rows of a user."""
    removed = F.when(F.col("behavior") == "uninstall", F.col("timestamp"))
    rows = (marketing.where(F.col("behavior").isin("install", "uninstall"))
            .select("user_id", "channel", "behavior", "timestamp",
                    epoch_day("timestamp", "ms").alias("day")))
    same_day = (Window.partitionBy("user_id", "day").orderBy("timestamp")
                .rangeBetween(1, Window.unboundedFollowing))
    later_days = (Window.partitionBy("user_id").orderBy("day")
                  .rowsBetween(1, Window.unboundedFollowing))
    days = (rows.groupBy("user_id", "day").agg(F.min(removed).alias("first"))
            .select("user_id", "day", F.min("first").over(later_days).alias("later")))
    installs = (rows.withColumn("soon", F.min(removed).over(same_day))
                .where("behavior = 'install'").join(days, ["user_id", "day"]))
    undone = F.coalesce("soon", "later") <= F.col("timestamp") + ticks(within, "ms")
    return (installs.groupBy("channel", "day")
            .agg(F.count(F.lit(1)).alias("installs"), F.count_if(undone).alias("lost"))
            .withColumn("retention_rate",
                        (F.col("installs") - F.col("lost")) / F.col("installs")))
