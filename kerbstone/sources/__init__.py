"""Readers and writers for Parquet tables, CSV, HTML pages, databases and versioned folders."""
