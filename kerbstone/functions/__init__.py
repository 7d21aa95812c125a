"""Scalar helpers: each takes columns and returns a column expression."""
