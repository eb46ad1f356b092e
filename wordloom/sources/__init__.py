"""Readers and writers: parquet tables, text folders and tab-separated files."""
