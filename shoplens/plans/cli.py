"""Run a batch job by name and write its result.

    python -m shoplens.plans.cli hot_items --data /data/shop --output /out/hot_items
    python -m shoplens.plans.cli --list

Jobs with a ``status`` column are written one folder per status.  The ingest
jobs write rejected lines with their reasons beside the valid rows
(:func:`shoplens.plans.sinks.read_ingested` reads either).
"""

from __future__ import annotations

import argparse

from shoplens.plans import jobs
from shoplens.plans.session import build_session
from shoplens.plans.sinks import (load_raw_logs, write_by_status, write_ingest, write_table,
                                  write_whole)
from shoplens.sources.tables import read_table

# First folder of the files that each ingest job decodes.
INGEST_KINDS = {"behavior_log_ingest": "behavior", "order_log_ingest": "orders",
                "receipt_log_ingest": "receipts"}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("--data", help="folder holding the shop tables")
    parser.add_argument("--output", help="result folder (Parquet)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(jobs.BATCH_JOBS.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip()}")
        return
    spark = build_session(args.master)
    if args.job in INGEST_KINDS:
        lines = read_table(spark, args.data, "raw_log_lines")
        write_ingest(lines.where(lines["file_name"].startswith(INGEST_KINDS[args.job] + "/")),
                     args.output)
        return
    if args.job == "raw_log_load":
        load_raw_logs(read_table(spark, args.data, "raw_log_lines"), args.output)
        return
    df = jobs.BATCH_JOBS[args.job](spark, args.data)
    if args.job == "behavior_log_strict_load":
        write_whole(df, args.output)
    elif "status" in df.columns:
        write_by_status(df, args.output)
    else:
        write_table(df, args.output)


if __name__ == "__main__":
    main()
