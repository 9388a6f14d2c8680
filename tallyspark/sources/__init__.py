"""Sources and sinks: Parquet folders, catalog tables, CSV uploads and the load history."""
