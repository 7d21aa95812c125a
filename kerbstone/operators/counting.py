"""Value counts for multiple columns in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.columns import as_column, collection_literal
from kerbstone.operators.ranking import top_n_rows


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    as_type: str = "string",
) -> DataFrame:
    """Count rows per non-null value and return ``(*by, column_name, value, row_count)``.

    Values are cast to ``as_type`` so that they can share a column. Partial aggregation makes the
    shuffle size scale with the number of distinct values rather than the number of rows.
    """
    values = F.array(*(as_column(name).cast(as_type) for name in columns))
    group_cols = [*map(as_column, by)]
    column_name = F.get(collection_literal(list(columns), "array<string>"), "column_no")
    return (
        df.select(*group_cols, F.posexplode(values).alias("column_no", "value"))
        .where("value IS NOT NULL")
        .groupBy(*group_cols, "column_no", "value")
        .agg(F.expr("count(*) AS row_count"))
        .select(*group_cols, column_name.alias("column_name"), "value", "row_count")
    )


def top_categories(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent values as ``(value, row_count, place)``, breaking ties by value."""
    counts_df = value_counts(df, [column]).drop("column_name")
    return top_n_rows(counts_df, n, [F.desc("row_count"), "value"])
