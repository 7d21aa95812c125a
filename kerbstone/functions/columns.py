"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally.

    Intended for ``F.col`` and similar APIs. In SQL text, Spark would still substitute ``${...}``.
    """
    return "`" + name.replace("`", "``") + "`"


def make_unique_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Append ``~`` and a number to any name that is reserved or appears earlier in the list.

    Names are compared case-insensitively, to match Spark's column resolution.
    """
    unique_names = []
    seen = {name.casefold() for name in reserved}
    for base_name in names:
        name, suffix = base_name, 0
        while name.casefold() in seen:
            suffix += 1
            name = f"{base_name}~{suffix}"
        seen.add(name.casefold())
        unique_names.append(name)
    return unique_names


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Otherwise, an expression referenced inside a lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def sql_string_literal(text: str) -> str:
    """Return ``text`` as a SQL string literal, escaped to prevent Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def as_column(column: ColumnOrName) -> Column:
    """Convert a plain column name to a Column; return expressions unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def collection_literal(value: Any, data_type: DataType | str) -> Column:
    """Convert a list or dict of any size to a single array, map or struct literal."""
    return F.from_json(F.lit(None if value is None else json.dumps(value)), data_type)


def require_parsed(name: str, parsed: Column, data_type: str) -> Column:
    """Return ``parsed``, raising an error where it is null but the source column is not."""
    text = as_column(name)
    parse_error = F.raise_error(
        F.concat(F.lit(f"{name} cannot be read as {data_type}: "), text)
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum the column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def is_finite(column: ColumnOrName) -> Column:
    """Return true for finite numbers and false for NaN or infinity."""
    return F.abs(as_column(column).cast("double")) < float("inf")


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def normalize_negative_zero(name: str, data_type: str) -> Column:
    """Replace -0.0 with 0.0, as they compare equal but have different string representations."""
    return as_column(name) + 0 if data_type in ("float", "double") else as_column(name)


def fingerprint(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return a null-safe 32-byte SHA-256 hash of the given columns.

    Grouping by the hash compares whole records while shuffling only a fraction of the data.
    """
    dtypes = dict(df.dtypes)
    values = F.array(
        *(
            normalize_negative_zero(name, dtypes[name]).cast("string")
            for name in columns
        )
    )
    return F.unhex(F.sha2(F.to_json(values), 256))
