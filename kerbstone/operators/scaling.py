"""Min-max scaling and equal-frequency binning."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.columns import ColumnOrName, as_column
from kerbstone.operators.side_tables import (
    SideTable,
    materialize_side_table,
    same_name_keys,
    with_lookups,
)
from kerbstone.operators.statistics import (
    FittedStatistics,
    summarize_histogram,
    histogram,
)


def fit_min_max(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``(*by, column_name, lowest, highest)`` for each column in a single scan."""
    ranges = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.min(as_column(name)).cast("double").alias("lowest"),
            F.max(as_column(name)).cast("double").alias("highest"),
        )
        for name in columns
    )
    return (
        df.groupBy(*by)
        .agg(F.array(*ranges).alias("ranges"))
        .select(*by, F.inline("ranges"))
    )


def scaled(value: Column, figures: Column) -> Column:
    """Scale a value so the fitted range maps to [0, 1]. A zero-width range is treated as width 1."""
    width = figures["highest"] - figures["lowest"]
    return (value - figures["lowest"]) / F.when(width > 0, width).otherwise(1)


def minmax_scale(
    df: DataFrame, columns: Sequence[str], ranges: FittedStatistics | None = None
) -> DataFrame:
    """Min-max scale columns using ``ranges``, fitted on ``df`` by default. Values are not clipped."""
    ranges = ranges or FittedStatistics(
        materialize_side_table(fit_min_max(df, columns))
    )
    return ranges.apply(df, columns, scaled)


class DuplicateBinEdgesError(ValueError):
    """Raised when a value is so frequent that equal-frequency bin edges are not unique."""


def fit_bin_edges(
    df: DataFrame, value: ColumnOrName, num_bins: int, by: Sequence[str] = ()
) -> SideTable:
    """Compute exact equal-frequency bin edges as ``(*by, edge_0, ..., edge_<num_bins>)``."""
    quantiles = {f"edge_{i}": Fraction(i, num_bins) for i in range(num_bins + 1)}
    value_histogram = histogram(
        df.select(*by, as_column(value).alias("binned")), ["binned"], by
    )
    return value_histogram.derive(
        summarize_histogram(value_histogram, quantiles, by).select(*by, *quantiles)
    )


def validate_distinct_edges(edges: SideTable, description: str) -> None:
    """Fail if any bin would be empty because its two edges are equal."""
    edge_names = _edge_column_names(edges)
    invalid_df = edges.frame.where(
        " OR ".join(f"{a} = {b}" for a, b in zip(edge_names, edge_names[1:]))
    )
    example = invalid_df.select(*edge_names).first()
    if example is not None:
        raise DuplicateBinEdgesError(
            f"Two {description} edges are equal, but must be unique: {list(example)}"
        )


def with_quantile_bin(
    df: DataFrame,
    value: ColumnOrName,
    edges: SideTable,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the bin index as ``name`` and its edges as ``<name>_lo`` and ``<name>_hi``.

    Bins are right-inclusive, and the first also includes its lower edge. Null values get a null bin.
    """
    edge_names = _edge_column_names(edges)
    edges_lookup = edges.look_up(
        same_name_keys(by), lambda row: F.array(*(row[edge] for edge in edge_names))
    )
    bin_index_sql = " + ".join(
        f"int(_edges[{i}] < _value)" for i in range(1, len(edge_names) - 1)
    )
    return (
        with_lookups(
            df.withColumn("_value", as_column(value)), {"_edges": edges_lookup}
        )
        .withColumn(name, F.expr(bin_index_sql or "if(_value IS NULL, NULL, 0)"))
        .withColumns(
            {
                f"{name}_lo": F.get("_edges", name),
                f"{name}_hi": F.get("_edges", F.col(name) + 1),
            }
        )
        .drop("_value", "_edges")
    )


def _edge_column_names(edges: SideTable) -> list[str]:
    return [name for name in edges.frame.columns if name.startswith("edge_")]
