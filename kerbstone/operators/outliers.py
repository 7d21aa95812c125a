"""Outlier detection and treatment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.columns import sum_or_zero
from kerbstone.operators.ranking import with_running_totals
from kerbstone.operators.side_tables import (
    SideTable,
    materialize_side_table,
    with_lookups,
)
from kerbstone.operators.statistics import (
    ColumnTransform,
    FittedStatistics,
    summarize_histogram,
    histogram,
    percentiles,
)

QUARTILES = percentiles(25, 75)

# Quantiles required by ``replace_sigma_outliers`` and ``winsorize`` with their default arguments.
OUTLIER_TREATMENT_QUANTILES = percentiles(10, 50, 90)


def sigma_cutoff(stats: Column, deviations: float = 3) -> Column:
    """Return the mean plus ``deviations`` sample standard deviations; null with fewer than two values."""
    return stats["mean"] + deviations * stats["deviation"]


def replace_outliers_with_median(
    value: Column, stats: Column, deviations: float = 3
) -> Column:
    """Replace values above the sigma cutoff with the median. Low values and nulls are unchanged."""
    return F.when(value > sigma_cutoff(stats, deviations), stats["p50"]).otherwise(
        value
    )


def replace_sigma_outliers(
    df: DataFrame, column: str, fitted: FittedStatistics, deviations: float = 3
) -> DataFrame:
    """Apply ``replace_outliers_with_median`` to a column, casting it to double."""
    return fitted.apply(
        df,
        [column],
        lambda value, stats: replace_outliers_with_median(value, stats, deviations),
    )


def winsorize(
    df: DataFrame,
    column: str,
    fitted: FittedStatistics,
    low: str = "p10",
    high: str = "p90",
) -> DataFrame:
    """Clamp a column between two fitted quantiles, casting it to double. Nulls are preserved."""

    def clamp(value: Column, stats: Column) -> Column:
        lower, upper = stats[low], stats[high]
        return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)

    return fitted.apply(df, [column], clamp)


def find_violations(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    fitted: FittedStatistics,
    check: ColumnTransform,
) -> DataFrame:
    """Return one row per input row and column for which ``check`` returns a non-null struct.

    The result contains the ``id_columns``, ``column_name``, ``observed`` and that struct's fields.
    """

    def build_column_check(column: str) -> ColumnTransform:
        return lambda value, stats: F.struct(
            F.lit(column).alias("column_name"),
            value.alias("observed"),
            check(value, stats).alias("breach"),
        )

    checked_df = with_lookups(
        df, {name: fitted.look_up(name, build_column_check(name)) for name in columns}
    )
    return (
        checked_df.select(*id_columns, F.inline(F.array(*columns)))
        .where(F.col("breach").isNotNull())
        .select(*id_columns, "column_name", "observed", "breach.*")
    )


def _iqr_bounds(q1: Column, q3: Column, ranges: float) -> tuple[Column, Column]:
    margin = ranges * (q3 - q1)
    return q1 - margin, q3 + margin


def find_iqr_outliers(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    ranges: float = 1.5,
) -> DataFrame:
    """Return values more than ``ranges`` IQRs outside the quartiles, with their ``side`` and ``fence``."""

    def check_fences(value: Column, stats: Column) -> Column:
        lower, upper = _iqr_bounds(stats["p25"], stats["p75"], ranges)
        low = F.struct(F.lit("low").alias("side"), lower.alias("fence"))
        high = F.struct(F.lit("high").alias("side"), upper.alias("fence"))
        return F.when(value < lower, low).when(value > upper, high)

    return find_violations(
        df,
        id_columns,
        columns,
        FittedStatistics.fit(df, columns, QUARTILES),
        check_fences,
    )


def compute_iqr_fences(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], ranges: float = 1.5
) -> DataFrame:
    """Compute quartiles, IQR fences and low and high outlier counts per group and column."""
    value_histogram = histogram(df, columns, by)
    q1, q3 = F.col("p25"), F.col("p75")
    lower, upper = _iqr_bounds(q1, q3, ranges)
    fences_df = summarize_histogram(value_histogram, QUARTILES, by).select(
        *by,
        "column_name",
        "value_count",
        q1.alias("q1"),
        q3.alias("q3"),
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
    )
    return (
        materialize_side_table(fences_df)
        .join_to(value_histogram.frame, [*by, "column_name"], "inner")
        .groupBy(*fences_df.columns)
        .agg(
            sum_or_zero(F.expr("if(value < lower_fence, row_count, 0)")).alias(
                "low_outliers"
            ),
            sum_or_zero(F.expr("if(value > upper_fence, row_count, 0)")).alias(
                "high_outliers"
            ),
        )
    )


def iterative_sigma_clip(
    df: DataFrame, column: str, by: Sequence[str], deviations: float = 3
) -> DataFrame:
    """Remove integer values above their group's sigma cutoff and refit until convergence.

    Returns ``(*by, passes, kept, removed, mean, cutoff)``. The retained values are always a prefix
    of the group's sorted values, so every prefix's cutoff is precomputed from the histogram. Each
    iteration only moves from one prefix to another, and the input is scanned once.
    """
    prefixes_df = _cumulative_cutoffs(histogram(df, [column], by), by, deviations).frame
    longest_prefix = F.max(
        F.struct("kept", "removed", "value", "mean", "cutoff")
    ).alias("fit")
    state = materialize_side_table(
        prefixes_df.groupBy(*by).agg(F.lit(0).alias("passes"), longest_prefix)
    )
    has_outliers = F.expr("coalesce(fit.value > fit.cutoff, false)")
    while not state.frame.where(has_outliers).isEmpty():
        state = materialize_side_table(
            state.join_to(prefixes_df, by, "inner")
            .where("value <= least(fit.value, fit.cutoff)")
            .groupBy(*by)
            .agg(
                F.max(F.col("passes") + has_outliers.cast("int")).alias("passes"),
                longest_prefix,
            )
        )
    return state.frame.select(
        *by, "passes", "fit.kept", "fit.removed", "fit.mean", "fit.cutoff"
    )


def _cumulative_cutoffs(
    value_histogram: SideTable, by: Sequence[str], deviations: float
) -> SideTable:
    """Compute the cumulative mean and sigma cutoff at each value, using exact decimal sums."""
    decimal_value_sql = "cast(value AS decimal(10))"
    measures = {
        "rows": F.col("row_count"),
        "sum": F.expr(f"{decimal_value_sql} * row_count"),
        "squares": F.expr(f"{decimal_value_sql} * {decimal_value_sql} * row_count"),
    }
    # Centre the sum of squares on the integer part of the mean to avoid catastrophic cancellation.
    centred_df = with_running_totals(
        value_histogram, by, ["value"], measures
    ).selectExpr(
        "*",
        "sum_so_far div rows_so_far AS centre",
        "sum_so_far % rows_so_far AS excess",
    )
    sum_of_squares_sql = (
        "squares_so_far - centre * (sum_so_far + excess) - pow(excess, 2) / rows_so_far"
    )
    mean = F.expr("double(sum_so_far) / rows_so_far")
    stddev = F.expr(f"sqrt(try_divide({sum_of_squares_sql}, rows_so_far - 1))")
    return materialize_side_table(
        centred_df.select(
            *by,
            "value",
            F.expr("rows_so_far AS kept"),
            F.expr("rows_total - rows_so_far AS removed"),
            mean.alias("mean"),
            (mean + deviations * stddev).alias("cutoff"),
        )
    )
