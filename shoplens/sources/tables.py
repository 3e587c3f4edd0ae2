"""Declared schemas of the shop logs and their readers.

Tables are read with their declared schema (never inferred), so a column of
the wrong type fails the scan instead of silently changing meaning, and only
the declared columns are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Site behaviour log: one row per page view, cart, favourite or purchase.
USER_BEHAVIOR = _schema(
    ("user_id", LongType()),
    ("item_id", LongType()),
    ("category_id", IntegerType()),
    ("behavior", StringType()),
    ("timestamp", LongType()),  # epoch seconds
)

# App promotion log; timestamp is epoch milliseconds.
MARKETING_EVENTS = _schema(
    ("user_id", StringType()),
    ("behavior", StringType()),
    ("channel", StringType()),
    ("timestamp", LongType()),
)

# Login attempts; seq is the arrival position in the log.
LOGIN_EVENTS = _schema(
    ("user_id", LongType()),
    ("ip", StringType()),
    ("event_type", StringType()),
    ("event_time", LongType()),
    ("seq", LongType()),
)

# Order log: create / modify / pay rows; tx_id is set on payments.
ORDER_EVENTS = _schema(
    ("order_id", LongType()),
    ("event_type", StringType()),
    ("tx_id", StringType()),
    ("event_time", LongType()),
    ("seq", LongType()),
)

# Payment provider receipts.
RECEIPT_EVENTS = _schema(
    ("tx_id", StringType()),
    ("pay_channel", StringType()),
    ("event_time", LongType()),
    ("seq", LongType()),
)

# Undecoded CSV lines as files arrive.
RAW_LOG_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "user_behavior": USER_BEHAVIOR,
    "marketing_events": MARKETING_EVENTS,
    "marketing_history": MARKETING_EVENTS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipt_events": RECEIPT_EVENTS,
    "raw_log_lines": RAW_LOG_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one shop log with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream; new files
    landing in the folder become new input."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
