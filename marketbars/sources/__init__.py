"""Readers and writers: landed vendor tables, JDBC databases and stored tables."""

from marketbars.sources.landed import (
    LandedTables,
    conform_bars,
    read_bar_extracts,
    read_fetch_runs,
    read_quotes_wide,
    read_symbols,
    scan_quotes,
)

__all__ = [
    "LandedTables",
    "conform_bars",
    "read_bar_extracts",
    "read_fetch_runs",
    "read_quotes_wide",
    "read_symbols",
    "scan_quotes",
]
