"""Kerbstone: Spark pipelines that turn raw road accident data into feature tables and reports."""

__version__ = "0.1.0"
