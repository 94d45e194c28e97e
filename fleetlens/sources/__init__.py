"""Readers and writers for Parquet directories, JSON exports, SQL databases and tables with atomic commits."""
