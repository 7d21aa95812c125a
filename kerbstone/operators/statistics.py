"""Exact moments and quantiles of numeric columns, computed from their value counts.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory. This module
keeps the distinct values in a distributed table and derives quantiles from cumulative counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.columns import as_column, is_finite
from kerbstone.operators.counting import value_counts
from kerbstone.operators.ranking import with_running_totals
from kerbstone.operators.side_tables import (
    LookupSpec,
    SideTable,
    materialize_side_table,
    same_name_keys,
    with_lookups,
)

Quantiles = Mapping[str, Fraction]
ColumnTransform = Callable[[Column, Column], Column]


def percentiles(*percents: int) -> dict[str, Fraction]:
    """Return quantiles keyed by percentile name, such as ``p10`` and ``p50``."""
    return {f"p{percent}": Fraction(percent, 100) for percent in percents}


def histogram(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> SideTable:
    """Count rows per finite value, returning ``(*by, column_name, value, row_count)``.

    Rows with a null grouping key are excluded.
    """
    filtered_df = df.dropna(subset=list(by)) if by else df
    return materialize_side_table(
        value_counts(filtered_df, columns, by, as_type="double").where(
            is_finite("value")
        )
    )


def summarize_histogram(
    histogram_table: SideTable, quantiles: Quantiles, by: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics per group and column from a ``histogram``.

    Returns ``value_count``, ``mean``, ``deviation`` (sample standard deviation), ``lowest``, the
    named quantiles and ``highest``. The p-quantile of n sorted values is linearly interpolated at
    the zero-based position p * (n - 1).
    """
    group_columns = [*by, "column_name"]
    measures = {"rows": F.col("row_count"), "sum": F.expr("value * row_count")}
    cumulative_df = with_running_totals(
        histogram_table, group_columns, ["value"], measures
    )
    # A constant column must have zero variance, regardless of rounding error in its sum.
    has_variance = "min(value) < max(value)"
    sum_of_squares = f"if({has_variance}, sum(row_count * pow(value - sum_total / rows_total, 2)), 0)"
    return cumulative_df.groupBy(
        *group_columns, F.col("rows_total").alias("value_count")
    ).agg(
        F.expr(f"if({has_variance}, max(sum_total) / rows_total, min(value)) AS mean"),
        F.expr(f"sqrt(try_divide({sum_of_squares}, rows_total - 1)) AS deviation"),
        F.expr("min(value) AS lowest"),
        *(
            _quantile_expr(probability).alias(name)
            for name, probability in quantiles.items()
        ),
        F.expr("max(value) AS highest"),
    )


def _quantile_expr(probability: Fraction) -> Column:
    """Build the aggregate expression for a linearly interpolated quantile.

    The position uses integer arithmetic, so a quantile that falls on a value equals it exactly.
    """
    scaled_position = f"({probability.numerator} * (rows_total - 1))"
    position = f"{scaled_position} div {probability.denominator}"
    remainder = f"({scaled_position} % {probability.denominator})"
    lower = f"min(if(rows_so_far > {position}, value, NULL))"
    upper = f"min(if(rows_so_far > {position} + 1, value, NULL))"
    interpolated = (
        f"{lower} + ({upper} - {lower}) * {remainder} / {probability.denominator}"
    )
    return F.expr(f"if({remainder} = 0, {lower}, {interpolated})")


@dataclass(frozen=True)
class FittedStatistics:
    """Fitted statistics, one row per group and ``column_name``, that can be applied to new data."""

    table: SideTable
    by: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        quantiles: Quantiles | None = None,
        by: Sequence[str] = (),
    ) -> FittedStatistics:
        """Fit the ``summarize_histogram`` statistics for all columns in a single scan."""
        histogram_table = histogram(df, columns, by)
        return cls(
            histogram_table.derive(
                summarize_histogram(histogram_table, quantiles or {}, by)
            ),
            by,
        )

    def look_up(self, column: str, transform: ColumnTransform) -> LookupSpec:
        """Build a lookup that computes ``transform(column value, struct of its statistics)``."""
        column_stats = self.table.part("column_name", column)
        return column_stats.look_up(
            same_name_keys(self.by), lambda stats: transform(as_column(column), stats)
        )

    def apply(
        self, df: DataFrame, columns: Iterable[str], transform: ColumnTransform
    ) -> DataFrame:
        """Replace each of ``columns`` with the result of ``transform``."""
        return with_lookups(
            df, {column: self.look_up(column, transform) for column in columns}
        )
