"""Data sources and sinks: change feeds, Parquet tables and catalogs."""
