"""Batch jobs: read the shop logs from a data folder, run one operator with
the shop's standard parameters, and return the result DataFrame.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
table per log (``user_behavior.parquet``, ``order_events.parquet``, ...).
Results are lazy DataFrames; :func:`shoplens.plans.sinks.write_table`
writes one, and ``python -m shoplens.plans.cli`` runs a job by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (arrival, customers, marketing, payments, recommend, reports,
                                sequences, summary, together, traffic)
from shoplens.plans.session import configure, shared_dir
from shoplens.plans.sinks import load_raw_logs
from shoplens.sources import rawlog
from shoplens.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


# --- behaviour log -------------------------------------------------------

def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per item in each 1-hour window sliding by 5 minutes."""
    return traffic.item_view_counts(_read(spark, data_dir, "user_behavior"))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 minutes, the 3 most viewed items of the last hour."""
    return traffic.hot_items(_read(spark, data_dir, "user_behavior"))


def hot_items_five_second_slide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 most viewed items of the last hour, updated every 5 seconds."""
    return traffic.hot_items(_read(spark, data_dir, "user_behavior"), slide="5 seconds")


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One leaderboard text per sliding hour (5-minute slide, top 3)."""
    return traffic.hot_items_report(_read(spark, data_dir, "user_behavior"))


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 minutes, the 3 categories with most page views in the last hour."""
    return traffic.hot_categories(_read(spark, data_dir, "user_behavior"))


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 minutes, the 3 most viewed items of the last hour per category."""
    return traffic.hot_items_per_category(_read(spark, data_dir, "user_behavior"))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per hour."""
    return traffic.page_views(_read(spark, data_dir, "user_behavior"))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct page-view users per hour."""
    return traffic.unique_visitors(_read(spark, data_dir, "user_behavior"))


def unique_visitors_bloom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly distinct page-view users from one 2^29-bit bitmap per hour."""
    return traffic.unique_visitors_bloom(_read(spark, data_dir, "user_behavior"))


def unique_visitors_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running bitmap estimate of the hour's distinct page-view users."""
    return traffic.unique_visitors_running(_read(spark, data_dir, "user_behavior"))


def unique_visitors_hll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly distinct page-view users from HyperLogLog sketches."""
    return traffic.unique_visitors_hll(_read(spark, data_dir, "user_behavior"))


def unique_visitors_daily_hll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct page-view users, merged from the hourly sketches."""
    ub = _read(spark, data_dir, "user_behavior")
    return traffic.rollup_sketches(traffic.unique_visitor_sketches(ub), "1 day")


def behavior_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and users per behaviour value (as stored) per hour."""
    return traffic.behavior_counts(_read(spark, data_dir, "user_behavior"))


def traffic_summary_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pv, uv, views per visitor, carts, favourites and purchases."""
    return traffic.traffic_summary(_read(spark, data_dir, "user_behavior"))


def item_daily_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and UTC day: views, carts, favourites, purchases, buyers."""
    return traffic.item_daily_behavior_counts(_read(spark, data_dir, "user_behavior"))


# --- marketing log -------------------------------------------------------

def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per channel and behaviour in 1-day windows sliding by 5 s."""
    return marketing.channel_counts(_read(spark, data_dir, "marketing_events"))


def channel_unique_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per channel, behaviour and UTC day."""
    return marketing.channel_unique_users_daily(_read(spark, data_dir, "marketing_events"))


# --- login log -----------------------------------------------------------

def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of 2+ failures of one account within 2 s of the first."""
    return sequences.login_fail_bursts(_read(spark, data_dir, "login_events"))


def consecutive_login_fails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures directly after another failure less than 2 s earlier."""
    return sequences.consecutive_login_fails(_read(spark, data_dir, "login_events"))


def ip_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of 2+ failures from one address within 2 s, across accounts."""
    return sequences.ip_fail_bursts(_read(spark, data_dir, "login_events"))


# --- order log -----------------------------------------------------------

def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates paid within 15 s (success) or timed out."""
    return sequences.order_timeouts(_read(spark, data_dir, "order_events"))


def order_create_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every create's outcome, with the next row and payment delay."""
    return sequences.order_create_outcomes(_read(spark, data_dir, "order_events"))


def order_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates per hour by outcome."""
    return sequences.order_outcomes_hourly(_read(spark, data_dir, "order_events"))


def duplicate_payment_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids on more than one payment row."""
    return payments.duplicate_payment_tx(_read(spark, data_dir, "order_events"))


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose order has no create row."""
    return payments.orphan_payments(_read(spark, data_dir, "order_events"))


# --- orders and receipts -------------------------------------------------

def _both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read(spark, data_dir, "order_events"), _read(spark, data_dir, "receipt_events")


def match_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment/receipt pairs with the receipt 3 s before to 5 s after."""
    return payments.match_payments(*_both(spark, data_dir))


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one reconciliation: matched, pay_only, receipt_only."""
    return payments.reconcile_payments(*_both(spark, data_dir))


def reconcile_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of the reconciliation statuses and the match rate."""
    return payments.reconcile_summary_daily(payments.reconcile_payments(*_both(spark, data_dir)))


def payments_without_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with no receipt in the band."""
    return payments.payments_without_receipt(*_both(spark, data_dir))


def receipts_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts with no payment whose band holds them."""
    return payments.receipts_without_payment(*_both(spark, data_dir))


def receipt_channel_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts and distinct transactions per channel per hour."""
    return payments.receipt_channel_counts(_read(spark, data_dir, "receipt_events"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows behind an earlier-arrived row in the three sequenced logs."""
    names = ("login_events", "order_events", "receipt_events")
    return arrival.late_arrivals({n: _read(spark, data_dir, n) for n in names})


# --- raw CSV lines -------------------------------------------------------

def behavior_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid behaviour-log lines as typed rows."""
    return rawlog.behavior_rows(_read(spark, data_dir, "raw_log_lines"))


def order_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order-log lines as typed rows."""
    return rawlog.order_rows(_read(spark, data_dir, "raw_log_lines"))


def receipt_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid receipt-log lines as typed rows."""
    return rawlog.receipt_rows(_read(spark, data_dir, "raw_log_lines"))


def raw_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line that fails decoding, with kind and reason."""
    return rawlog.rejected_lines(_read(spark, data_dir, "raw_log_lines"))


def behavior_log_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour lines all-or-nothing: fails on any malformed line."""
    return rawlog.strict_behavior_load(_read(spark, data_dir, "raw_log_lines"))


def raw_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw log files into typed tables and audit every file."""
    return load_raw_logs(_read(spark, data_dir, "raw_log_lines"), shared_dir(spark, "raw-logs"))


# --- follow-on reports ---------------------------------------------------

def order_payment_delay_percentiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the time from order creation to payment, per hour of creation."""
    return reports.payment_delay_percentiles(_read(spark, data_dir, "order_events"))


def item_conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, purchases and the share of viewers who later bought, per item and day."""
    return reports.item_conversion_daily(_read(spark, data_dir, "user_behavior"))


def visitor_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new visitors seen again on later days."""
    return reports.visitor_retention_daily(_read(spark, data_dir, "user_behavior"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers' visits, ended by 30 minutes of inactivity."""
    return reports.user_sessions(_read(spark, data_dir, "user_behavior"))


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's state: open, paid or confirmed by a receipt."""
    return reports.order_status(*_both(spark, data_dir))


def channel_install_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per channel who viewed, then downloaded, then installed the app."""
    return reports.channel_install_funnel(_read(spark, data_dir, "marketing_history"))


def channel_install_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installs per channel and day, and how many were undone within 7 days."""
    return reports.channel_install_retention(_read(spark, data_dir, "marketing_history"))


def login_fail_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure bursts followed within a minute by a success from a new address."""
    return sequences.login_fail_then_success(_read(spark, data_dir, "login_events"))


def items_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item, the 10 items most often viewed by the same shoppers on the same day."""
    return together.items_viewed_together(_read(spark, data_dir, "user_behavior"))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every shopper, 10 items to recommend that they have not looked at yet."""
    return recommend.item_recommendations(_read(spark, data_dir, "user_behavior"))


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer scored by how recently and how often they bought."""
    return customers.buyer_segments(_read(spark, data_dir, "user_behavior"))


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """App installs credited to the promotion channels their users viewed before."""
    return customers.install_attribution(_read(spark, data_dir, "marketing_history"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that share login addresses, directly or through others."""
    return customers.linked_accounts(_read(spark, data_dir, "login_events"))


def shop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per hour of traffic, orders and receipts, from the raw log lines."""
    return summary.shop_summary(_read(spark, data_dir, "raw_log_lines"))


BATCH_JOBS = {
    name: fn for name, fn in list(globals().items())
    if callable(fn) and getattr(fn, "__module__", None) == __name__ and not name.startswith("_")
}
