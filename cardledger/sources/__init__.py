"""Readers: the Parquet tables, delimited files and incremental file drops."""
