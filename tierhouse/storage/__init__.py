"""Parquet storage for tables and intermediate results on any file system Spark can access."""
