"""Schemas, readers and raw-line decoding for the shop logs."""

from shoplens.sources.tables import SCHEMAS, read_table, read_table_stream, table_path

__all__ = ["SCHEMAS", "read_table", "read_table_stream", "table_path"]
