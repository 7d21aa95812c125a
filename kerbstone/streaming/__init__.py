"""Structured Streaming jobs that ingest CSV files and accident messages."""
