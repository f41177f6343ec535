"""Data sources and sinks: explicit schemas, Parquet tables, CSV snapshots and relational databases."""
