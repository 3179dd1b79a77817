"""Sources and sinks: parquet tables, raw CSV lines and single-file text output."""

from graphpeel.sources.tables import load_table

__all__ = ["load_table"]
