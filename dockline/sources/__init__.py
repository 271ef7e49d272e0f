"""Readers for the raw landed tables and writers for built tables and reports."""

from dockline.sources.sinks import export_csv, load_table, save_table
from dockline.sources.tables import RAW_TABLES, read_raw

__all__ = ["RAW_TABLES", "read_raw", "save_table", "load_table", "export_csv"]
