"""Row-level data cleaning. All operations are projections, so they also support streaming."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, NumericType

from kerbstone.functions.columns import as_column, require_parsed
from kerbstone.functions.text import MISSING_MARKER, parse_decimal
from kerbstone.operators.side_tables import LookupSpec, SideTable, with_lookups


class OverwriteRule(NamedTuple):
    """Set ``column`` to ``value`` in rows that match the SQL predicate ``where``."""

    where: str
    column: str
    value: Any


def get_columns_by_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns that have any of the given data types."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def set_where(df: DataFrame, rules: Iterable[OverwriteRule]) -> DataFrame:
    """Apply conditional overwrites in order, each to the result of the previous rule."""
    for condition, column, value in rules:
        df = df.withColumn(
            column, F.when(F.expr(condition), value).otherwise(as_column(column))
        )
    return df


def replace_sentinels_with_null(
    df: DataFrame, columns: Iterable[str], sentinels: Sequence[Any]
) -> DataFrame:
    """Replace sentinel values with null. Sentinels must match the columns' data type."""
    source_cols = {name: as_column(name) for name in columns}
    return df.withColumns(
        {name: F.when(~col.isin(*sentinels), col) for name, col in source_cols.items()}
    )


def recode_containing(
    df: DataFrame, column: str, value: str, needle: str = MISSING_MARKER
) -> DataFrame:
    """Replace strings that contain ``needle`` with ``value``."""
    text_col = as_column(column)
    return df.withColumn(
        column, F.when(text_col.contains(needle), value).otherwise(text_col)
    )


def null_containing(
    df: DataFrame, columns: Iterable[str], needle: str = MISSING_MARKER
) -> DataFrame:
    """Replace strings that contain ``needle`` (case-sensitive) with null."""
    text_cols = {name: as_column(name) for name in columns}
    return df.withColumns(
        {
            name: _null_where(col.contains(needle), col)
            for name, col in text_cols.items()
        }
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = {
        name: as_column(name) for name in get_columns_by_type(df, DoubleType, FloatType)
    }
    return df.withColumns(
        {name: _null_where(F.isnan(col), col) for name, col in float_cols.items()}
    )


def _null_where(condition: Column, value: Column) -> Column:
    return F.call_function("if", condition, F.lit(None), value)


def cast_numeric(
    df: DataFrame, columns: Iterable[str], strict: bool = False
) -> DataFrame:
    """Parse plain decimal strings as doubles. Other text becomes null, or fails the job if ``strict``."""
    parsed_cols = {name: parse_decimal(name) for name in columns}
    if strict:
        parsed_cols = {
            name: require_parsed(name, col, "double")
            for name, col in parsed_cols.items()
        }
    return df.withColumns(parsed_cols)


def first_missing_label(columns: Iterable[str]) -> Column:
    """Return ``no <column>`` for the first null column, or null if all are populated."""
    return F.coalesce(
        *(F.when(as_column(name).isNull(), f"no {name}") for name in columns)
    )


def replace_values(
    df: DataFrame, columns: Iterable[str], aliases: SideTable
) -> DataFrame:
    """Map exact ``raw_name`` matches to ``standard_name`` using ``aliases``, without chaining."""

    def build_alias_lookup(name: str) -> LookupSpec:
        return aliases.look_up(
            {"raw_name": name},
            lambda alias: F.coalesce(alias["standard_name"], as_column(name)),
        )

    return with_lookups(df, {name: build_alias_lookup(name) for name in columns})


def select_categorical(df: DataFrame) -> DataFrame:
    """Keep the columns that are neither numeric nor boolean."""
    return df.drop(*get_columns_by_type(df, NumericType, BooleanType))
