"""Data sources and sinks: Parquet directories, files, catalog tables and external databases."""
