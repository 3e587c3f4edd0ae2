"""Readers for folders of headerless CSV log files.

Lines are split at commas with quoting disabled, and fields are typed by the
log's declared schema.  A malformed line fails the read, whatever columns are
selected.  For a quarantine of bad lines with reasons, read the files as raw
lines and use :mod:`shoplens.sources.rawlog`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shoplens.sources.tables import SCHEMAS

# Column layout of each CSV log, in file order (the typed tables minus seq).
CSV_LAYOUTS = {
    "user_behavior": ["user_id", "item_id", "category_id", "behavior", "timestamp"],
    "order_events": ["order_id", "event_type", "tx_id", "event_time"],
    "receipt_events": ["tx_id", "pay_channel", "event_time"],
    "marketing_events": ["user_id", "behavior", "channel", "timestamp"],
    "login_events": ["user_id", "ip", "event_type", "event_time"],
}


def csv_schema(name: str) -> StructType:
    """Schema of the CSV form of log ``name``."""
    fields = {f.name: f for f in SCHEMAS[name].fields}
    return StructType([fields[c] for c in CSV_LAYOUTS[name]])


def _decode(lines: DataFrame, name: str) -> DataFrame:
    """Typed columns of text lines; evaluating any of them, or only counting
    rows, fails if a line is malformed."""
    schema = csv_schema(name).add("malformed", StringType())
    row = F.from_csv("value", schema.simpleString()[len("struct<"):-1].replace(":", " "), {
        "quote": "", "escape": "", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed"})
    message = F.concat(F.lit(f"malformed {name} line: "), F.substring("value", 1, 200))
    # The check is a filter, which column selection cannot leave out.
    return (lines.select("value", row.alias("row"))
            .where(F.when(F.col("row.malformed").isNotNull(), F.raise_error(message)).isNull())
            .select("row.*").drop("malformed"))


def read_log_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV files of log ``name`` (``user_behavior``, ``order_events``, ...)."""
    return _decode(spark.read.text(path), name)


def read_log_csv_stream(spark: SparkSession, path: str, name: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream CSV files of log ``name`` as they land in ``path``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _decode(reader.text(path), name)


def write_log_csv(df: DataFrame, path: str, name: str) -> None:
    """Write a typed log as headerless, unquoted CSV in its file layout."""
    (df.select(*CSV_LAYOUTS[name]).write.mode("overwrite")
       .option("header", "false").option("quote", "").option("escape", "")
       .option("emptyValue", "").option("nullValue", "")
       .csv(path))
