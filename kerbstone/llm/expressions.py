"""Text column expressions shared by several operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches any character except the six ASCII whitespace characters.
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty(name: str = "text") -> Column:
    """Coalesce null text to an empty string and replace invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHAR_PATTERN}+"), 0)


def non_blank_lines(text: Column) -> Column:
    """Split text into lines and drop the blank ones."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR_PATTERN))


def with_computed_column(df: DataFrame, expr: Column) -> tuple[DataFrame, Column]:
    """Add ``expr`` to ``df`` as a uniquely named column and return the DataFrame and that column.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection.
    Filters on a generator's output are not pushed down, so an expensive expression is evaluated
    only once.
    """
    name = f"computed_{uuid.uuid4().hex}"
    return df.select("*", F.explode_outer(F.array(expr)).alias(name)), F.col(name)
