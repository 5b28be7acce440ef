"""Raw-table sources and sinks: Parquet exports and CSV files."""

from seatlens.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawTables, load_raw_tables

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawTables", "load_raw_tables"]
