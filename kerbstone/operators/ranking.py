"""Row numbers and running totals within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.columns import ColumnOrName
from kerbstone.operators.side_tables import SideTable, materialize_side_table
from kerbstone.workspace import checkpoint


def with_running_totals(
    table: SideTable,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>_so_far`` (inclusive running total) and ``<name>_total`` for each measure.

    ``by`` must be non-null, and ``order_by`` must be unique within a group. Small tables use a
    plain window. Large tables are range-partitioned evenly and each partition is summed separately,
    so a single task handles one subtotal per partition rather than a whole group. Only groups that
    span multiple partitions need these subtotals, so there are at most two per partition.
    """
    if table.is_small:
        return table.frame.withColumns(_running_total_columns(by, order_by, measures))

    partitioned_df = checkpoint(
        table.frame.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*by, "_slice"]
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *partition_keys,
            F.struct(
                *(F.sum(n).over(preceding_window).alias(n) for n in measures)
            ).alias("_before"),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
            F.count("*").over(group_window).alias("_slices"),
        )
        .where("_slices > 1")
        .drop("_slices")
    )
    totals = _running_total_columns(partition_keys, order_by, measures)
    for name in measures:
        totals[f"{name}_so_far"] += F.coalesce(F.col("_before")[name], F.lit(0))
        totals[f"{name}_total"] = F.coalesce(f"{name}_total", totals[f"{name}_total"])
    joined_df = materialize_side_table(offsets_df).join_to(
        partitioned_df, partition_keys
    )
    return joined_df.withColumns(totals).drop("_slice", "_before")


def _cumulative_window(by: Sequence[str], order_by: Sequence[ColumnOrName]) -> Window:
    window = Window.partitionBy(*by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _running_total_columns(
    by: Sequence[str], order_by: Sequence[ColumnOrName], measures: Mapping[str, Column]
) -> dict[str, Column]:
    running_window = _cumulative_window(by, order_by)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, measure in measures.items():
        totals[f"{name}_so_far"] = F.sum(measure).over(running_window)
        totals[f"{name}_total"] = F.sum(measure).over(group_window)
    return totals


def with_row_number(
    table: SideTable,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_column: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group, as a long."""
    numbered_df = with_running_totals(table, by, order_by, {"_rows": F.lit(1)})
    return numbered_df.withColumnRenamed("_rows_so_far", output_column).drop(
        "_rows_total"
    )


def top_n_rows(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered in ``place``, without a full sort."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_n_rows_by_key(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """Return ``top_n_rows`` for a wide table ordered by a unique, non-null column.

    The cutoff key is computed from that column alone and applied as a pushed-down predicate,
    so the other columns are read from only a few row groups.
    """
    cutoff_key = (
        df.select(order_by).orderBy(order_by).limit(n).agg(F.max(order_by)).first()[0]
    )
    return top_n_rows(df.where(F.col(order_by) <= F.lit(cutoff_key)), n, [order_by])
