"""One-hot encoding: a 0/1 indicator for each label of a column."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.columns import as_column, collection_literal, make_unique_names

# Each indicator adds a column to the query plan. Tables far wider than this are unusable, so
# label-encode high-cardinality columns instead.
MAX_INDICATORS_SETTING = "spark.kerbstone.maxIndicators"
DEFAULT_MAX_INDICATORS = 10_000


class IndicatorColumn(NamedTuple):
    """A label of the ``source`` column and the name of its 0/1 indicator column."""

    source: str
    label: str
    column: str


def list_indicators(labels_df: DataFrame) -> list[IndicatorColumn]:
    """Return an indicator for each distinct ``(column_name, label)``, sorted by ``<column>_<label>``.

    That string is also the column name, which is never truncated and gets a suffix only on a
    case-insensitive collision. Exceeding the session limit raises ``ValueError``; no label is dropped.
    """
    limit = int(
        labels_df.sparkSession.conf.get(
            MAX_INDICATORS_SETTING, str(DEFAULT_MAX_INDICATORS)
        )
    )
    pairs = sorted(
        labels_df.select("column_name", "label").distinct().take(limit + 1),
        key="_".join,
    )
    if len(pairs) > limit:
        raise ValueError(
            f"One-hot encoding would need more than {limit} columns; see {MAX_INDICATORS_SETTING}"
        )
    names = make_unique_names(map("_".join, pairs))
    return [IndicatorColumn(*pair, name) for pair, name in zip(pairs, names)]


def one_hot(
    df: DataFrame, source_columns: Sequence[str], indicators: Sequence[IndicatorColumn]
) -> DataFrame:
    """Replace the source columns with their indicators. Nulls and unknown labels encode as all zeros."""
    cols_by_name = {source: as_column(source) for source in source_columns}
    indicator_cols = {
        column: cols_by_name[source].eqNullSafe(label).cast("int")
        for source, label, column in indicators
    }
    return df.withColumns(indicator_cols).drop(*source_columns)


def active_indicator_names(source_columns: Sequence[str]) -> Column:
    """Return the names of a row's active indicators, sorted by source and separated by ``|``."""
    prefixes = sorted((f"{name}_", name) for name in source_columns)
    names = (F.concat(F.lit(prefix), as_column(name)) for prefix, name in prefixes)
    return F.concat_ws("|", *names)


def indicator_bitstring(indicators: Sequence[IndicatorColumn]) -> Column:
    """Encode all of a row's indicators as a single string of ``0`` and ``1`` characters."""
    zero, segments = F.lit("0"), []
    for source, source_indicators in groupby(
        indicators, key=lambda indicator: indicator.source
    ):
        labels = [indicator.label for indicator in source_indicators]
        position = F.array_position(
            collection_literal(labels, "array<string>"), as_column(source)
        )
        leading_bits = F.when(
            position > 0, F.lpad(F.lit("1"), position.cast("int"), zero)
        )
        segments.append(F.rpad(leading_bits.otherwise(""), len(labels), zero))
    return F.concat_ws("", *segments)
