"""Sources and sinks: CSV exports, Parquet snapshots, catalog tables and landed export files."""
