"""Generic DataFrame transformations with no accident-specific logic."""
