"""Sources and sinks: raw table readers, table and CSV writers."""

from revlens.sources.raw import Delivery, RawTables, delivery, load_report, read_raw_table, read_raw_tables, table_path

__all__ = [
    "Delivery",
    "RawTables",
    "delivery",
    "load_report",
    "read_raw_table",
    "read_raw_tables",
    "table_path",
]
