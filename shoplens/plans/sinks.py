"""Writing job results.

Results are written as Parquet.  Jobs whose rows carry a ``status`` (order
timeouts, reconciliation) are written partitioned by it, so each status is
its own output folder (``status=success``, ``status=timeout``, ...).  Raw
log ingestion writes valid rows and quarantined lines in one pass, keyed by
source file, so rerunning it over the same files replaces their rows
instead of adding duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.session import shared_dir
from shoplens.sources import rawlog


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    """Write a result table (Parquet), optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str)
                                      else partition_by))
    writer.parquet(path)


def write_whole(df: DataFrame, path: str) -> None:
    """Replace a table only once its new rows are complete: they are written to
    the shared folder first, so a failing load leaves the old table as it was."""
    staged = shared_dir(df.sparkSession, "staged")
    df.write.parquet(staged)
    write_table(df.sparkSession.read.schema(df.schema).parquet(staged), path)


def write_by_status(df: DataFrame, path: str) -> None:
    """One output folder per ``status`` value."""
    write_table(df, path, partition_by="status")


def write_ingest(raw: DataFrame, path: str) -> None:
    """Decode raw lines once and write every kind's valid rows and the
    rejected lines, partitioned by source file.  Dynamic partition overwrite
    replaces exactly the files being loaded, so a rerun adds no duplicates, a
    corrected file loses its old rejects, and other files' rows stay."""
    decoded = rawlog.decode_lines(raw)
    table = F.when(F.col("reason").isNull(), F.col("kind")).otherwise(F.lit("quarantine"))
    out = decoded.withColumn("table", table).withColumn("source_file", F.col("file_name"))
    spark = raw.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        out.write.mode("overwrite").partitionBy("source_file").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_ingested(spark, path: str, table: str) -> DataFrame:
    """Rows of one output written by :func:`write_ingest`: ``behavior``,
    ``orders``, ``receipts`` (typed columns) or ``quarantine``."""
    columns = {"behavior": rawlog.BEHAVIOR_COLUMNS, "orders": rawlog.ORDER_COLUMNS,
               "receipts": rawlog.RECEIPT_COLUMNS, "quarantine": rawlog.REJECT_COLUMNS}[table]
    return spark.read.parquet(path).where(F.col("table") == table).select(*columns)


LOADED = {"behavior": rawlog.BEHAVIOR_COLUMNS, "orders": rawlog.ORDER_COLUMNS,
          "receipts": rawlog.RECEIPT_COLUMNS, "quarantine": rawlog.REJECT_COLUMNS}
NUMBERS = {"line_no": "bigint", "user_id": "bigint", "item_id": "bigint", "category_id": "int",
           "timestamp": "bigint", "order_id": "bigint", "event_time": "bigint"}


def load_raw_logs(raw: DataFrame, path: str) -> DataFrame:
    """Load log files into one typed table per kind, ``path/behavior``,
    ``path/orders`` and ``path/receipts``, and their bad lines with a reason
    into ``path/quarantine``; returns :func:`audit_raw_logs` of these files.

    All tables are partitioned by source file.  Loading a file again replaces
    its rows and its bad lines, and leaves other files alone.  So that a file
    that has lost its last row or last bad line replaces them too, its
    partitions always hold a line 0 without values; :func:`read_loaded` leaves
    it out."""
    spark = raw.sparkSession
    staged = shared_dir(spark, "decoded-lines")
    rawlog.decode_lines(raw).write.parquet(staged)
    decoded = spark.read.parquet(staged)
    files = decoded.select("file_name", "kind", F.lit(0).cast("bigint").alias("line_no")).distinct()
    valid = F.col("reason").isNull()
    for table, columns in LOADED.items():
        rows = (decoded.where(~valid) if table == "quarantine"
                else decoded.where(valid & (F.col("kind") == table)))
        known = files if table == "quarantine" else files.where(F.col("kind") == table)
        (rows.unionByName(known, allowMissingColumns=True)
             .select(*columns, F.col("file_name").alias("source_file"))
             .repartition("source_file").sortWithinPartitions("source_file", "line_no")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("source_file").parquet(f"{path}/{table}"))
    return audit_raw_logs(spark, path).join(files.select("file_name"), "file_name", "left_semi")


def _loaded_table(spark, path: str, table: str) -> DataFrame:
    schema = ", ".join(f"{name} {NUMBERS.get(name, 'string')}" for name in LOADED[table])
    return spark.read.schema(schema).parquet(f"{path}/{table}")


def read_loaded(spark, path: str, table: str) -> DataFrame:
    """Rows of ``behavior``, ``orders``, ``receipts`` or ``quarantine`` as
    written by :func:`load_raw_logs`."""
    return _loaded_table(spark, path, table).where("line_no > 0").select(*LOADED[table])


def audit_raw_logs(spark, path: str) -> DataFrame:
    """Lines of every loaded file by outcome, counted in the tables themselves:
    ``file_name, kind, lines, loaded, rejected``."""
    line = F.when(F.col("line_no") > 0, 1).otherwise(0).cast("bigint")
    rejected = _loaded_table(spark, path, "quarantine").select(
        "file_name", "kind", F.lit(0).cast("bigint").alias("loaded"), line.alias("rejected"))
    counts = rejected
    for kind in rawlog.LAYOUTS:
        counts = counts.unionByName(_loaded_table(spark, path, kind).select(
            "file_name", F.lit(kind).alias("kind"), line.alias("loaded"),
            F.lit(0).cast("bigint").alias("rejected")))
    return (counts.groupBy("file_name", "kind")
                  .agg(F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected"))
                  .select("file_name", "kind", (F.col("loaded") + F.col("rejected")).alias("lines"),
                          "loaded", "rejected"))
