"""Sources and sinks: typed scans under caller-given roots, Parquet and text writers."""

from ledgerflow.sources.readers import (
    FORMATS,
    as_uri,
    bind_by_position,
    load_tables,
    read_arrivals,
    read_csv,
    read_table,
    table_path,
)
from ledgerflow.sources.sinks import write_csv, write_csv_verbatim, write_parquet

__all__ = [
    "FORMATS",
    "as_uri",
    "bind_by_position",
    "load_tables",
    "read_arrivals",
    "read_csv",
    "read_table",
    "table_path",
    "write_csv",
    "write_csv_verbatim",
    "write_parquet",
]
