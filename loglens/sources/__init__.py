"""Sources and sinks: Parquet tables, JSON-lines logs, raw requests, archives, alerts."""
