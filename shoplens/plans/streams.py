"""Start a streaming job by name and keep it running until it is stopped.

    python -m shoplens.plans.streams hot_items --data /data/shop \\
        --output /out/hot_items --checkpoint /checkpoints/hot_items --delay "10 minutes"
    python -m shoplens.plans.streams --list

A job reads the same tables as its batch form and picks up the files that land
in their folders.  Started again with the same checkpoint, it goes on where it
stopped.  With ``--once`` it handles what has landed so far and ends.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.plans.session import build_session, configure
from shoplens.sources.tables import read_table_stream, table_path
from shoplens.streaming import joins, patterns, summary, windows

# Every job with the tables it reads.
STREAM_JOBS = {
    "hot_items": (windows.hot_items_stream, ["user_behavior"]),
    "page_views": (windows.page_views_stream, ["user_behavior"]),
    "unique_visitors": (windows.unique_visitors_stream, ["user_behavior"]),
    "unique_visitors_bloom": (windows.unique_visitors_bloom_stream, ["user_behavior"]),
    "channel_counts": (windows.channel_counts_stream, ["marketing_events"]),
    "login_fail_bursts": (patterns.login_fail_bursts_stream, ["login_events"]),
    "consecutive_login_fails": (patterns.consecutive_login_fails_stream, ["login_events"]),
    "order_timeouts": (patterns.order_timeouts_stream, ["order_events"]),
    "reconcile_payments": (patterns.reconcile_payments_stream, ["order_events", "receipt_events"]),
    "match_payments": (joins.match_payments_stream, ["order_events", "receipt_events"]),
    "shop_summary": (summary.shop_summary_stream, ["raw_log_lines"]),
}


def start(spark: SparkSession, name: str, data_dir: str, output: str, checkpoint: str, delay,
          trigger: dict | None = None) -> list[StreamingQuery]:
    """Start job ``name`` over the tables of ``data_dir``; rows may arrive up to
    ``delay`` behind the latest one.  Returns its running queries."""
    job, tables = STREAM_JOBS[name]
    configure(spark)
    inputs = [read_table_stream(spark, table_path(data_dir, table), table) for table in tables]
    queries = job(*inputs, output, checkpoint, delay, trigger=trigger)
    return queries if isinstance(queries, list) else [queries]


def run(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended.  If one fails, the others are stopped
    and its error is raised, so that a supervisor can start the job again."""
    try:
        while any(query.isActive for query in queries):
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(STREAM_JOBS), help="job name")
    parser.add_argument("--data", help="folder holding the shop tables, one folder of files each")
    parser.add_argument("--output", help="result folder")
    parser.add_argument("--checkpoint", help="folder that keeps the job's progress")
    parser.add_argument("--delay", default="1 hour", help="how late rows may arrive")
    parser.add_argument("--every", default="1 minute", help="time between updates")
    parser.add_argument("--once", action="store_true", help="handle what has landed, then end")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, (_, tables) in sorted(STREAM_JOBS.items()):
            print(f"{name:24s} reads {', '.join(tables)}")
        return
    if not (args.data and args.output and args.checkpoint):
        parser.error("--data, --output and --checkpoint are needed")
    spark = build_session(args.master)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    run(spark, start(spark, args.job, args.data, args.output, args.checkpoint, args.delay, trigger))


if __name__ == "__main__":
    main()
