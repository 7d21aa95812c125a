"""Text: missing-value markers, strict number formats and name clean-up."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from kerbstone.functions.columns import ColumnOrName, as_column

# Text containing this word, in lower case, stands for an unknown value ("Data missing").
MISSING_MARKER = "missing"

# The characters with the Unicode property White_Space.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def is_missing_marker(text: ColumnOrName) -> Column:
    """Whether the text says that the value is unknown."""
    return as_column(text).contains(MISSING_MARKER)


def without_marker(text: ColumnOrName) -> Column:
    """The text, or null where it is a marker."""
    text = as_column(text)
    return F.when(~is_missing_marker(text), text)


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Whether the text is an optional minus, digits, and optionally a point and more digits.

    A cast alone would also accept padding, exponents, ``NaN`` and type suffixes such as ``1d``.
    """
    return as_column(text).rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")


def parse_decimal(text: ColumnOrName) -> Column:
    """A plain decimal as a double; null for anything else."""
    text = as_column(text)
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def parse_int(text: ColumnOrName, data_type: str = "int") -> Column:
    """A plain decimal without a point that fits the integer type; null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """The text as a value of any type, or null if it is none. Numbers must be plain decimals."""
    text = as_column(text)
    kind = DataType.fromDDL(data_type)
    if isinstance(kind, IntegralType):
        return parse_int(text, data_type)
    value = text.try_cast(data_type)
    return (
        F.when(is_plain_decimal(text), value)
        if isinstance(kind, NumericType)
        else value
    )


def parse_grouped_int(text: ColumnOrName) -> Column:
    """A count such as ``84,857`` as a long; null unless it has 1 to 18 digits besides commas."""
    digits = strip_tokens(text, [","])
    return F.when(digits.rlike(r"\A[0-9]{1,18}\z"), digits.try_cast("long"))


def strip_text(text: ColumnOrName) -> Column:
    """The text without white space at either end; unlike ``trim``, not only plain spaces."""
    return F.btrim(as_column(text), F.lit(WHITESPACE_CHARS))


def strip_tokens(text: ColumnOrName, tokens: Iterable[str]) -> Column:
    """Delete every occurrence of each token, one token after the other, without trimming."""
    text = as_column(text)
    for token in tokens:
        text = F.replace(text, F.lit(token))
    return text


def ascii_lower(text: ColumnOrName) -> Column:
    """Lower-case A to Z only, which keeps the length and does not depend on a locale."""
    return F.translate(as_column(text), string.ascii_uppercase, string.ascii_lowercase)


def mismatch_label(first: ColumnOrName, second: ColumnOrName) -> Column:
    """``first , second`` where the two differ, else null. A null differs from any text."""
    first = as_column(first)
    second = as_column(second)
    return F.when(~first.eqNullSafe(second), F.concat_ws(" , ", first, second))
