"""Sources and sinks: Parquet tables with declared schemas, landed API responses, writers."""
