"""Batch jobs that implement the accident business rules using the operators and sources."""
