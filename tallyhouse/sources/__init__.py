"""Reading source tables (parquet folders or JDBC) and writing warehouse tables."""

from tallyhouse.sources.tables import (
    Source,
    date_range,
    literal_rows,
    open_source,
    scan_query,
    scan_table,
)
from tallyhouse.sources.sinks import append_table, refresh_table, transfer

__all__ = [
    "Source", "append_table", "date_range", "literal_rows", "open_source",
    "refresh_table", "scan_query", "scan_table", "transfer",
]
