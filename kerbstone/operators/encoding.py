"""Label encoding: map categorical labels to integer codes.

A lookup is a single long-format table of ``(column_name, code, label)`` for all encoded columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.columns import quoted
from kerbstone.operators.counting import value_counts
from kerbstone.operators.ranking import with_row_number
from kerbstone.operators.side_tables import (
    SideTable,
    materialize_side_table,
    same_name_keys,
    with_lookups,
)


def count_label_frequencies(
    df: DataFrame, columns: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*scope, column_name, label, row_count)`` for the non-null labels in ``columns``."""
    return value_counts(df, columns, scope).withColumnRenamed("value", "label")


def assign_label_codes(labels: SideTable, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``code`` to distinct labels: their zero-based rank within the column in code point order."""
    ranked_df = with_row_number(labels, [*scope, "column_name"], ["label"], "code")
    return ranked_df.withColumn("code", F.expr("int(code - 1)"))


def build_lookup(
    df: DataFrame, columns: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Build a lookup from the labels in ``df``, including each label's ``row_count``."""
    return assign_label_codes(
        materialize_side_table(count_label_frequencies(df, columns, scope)), scope
    )


def translate(
    df: DataFrame,
    columns: Sequence[str],
    lookup: SideTable,
    source_column: str,
    target_column: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Map values from the lookup's ``source_column`` to its ``target_column``, or to null if unmatched.

    Each column uses its own subset of the lookup, so one high-cardinality column does not
    force a shuffle for the others.
    """
    scope_keys = same_name_keys(scope)
    lookups = {
        name: lookup.part("column_name", name).look_up(
            scope_keys | {source_column: name}, target_column
        )
        for name in columns
    }
    return with_lookups(df, lookups)


def label_encode(
    df: DataFrame, columns: Sequence[str], lookup: SideTable, scope: Sequence[str] = ()
) -> DataFrame:
    """Replace labels with their codes. The lookup must map each label to a single code."""
    return translate(df, columns, lookup, "label", "code", scope)


def decode_labels(
    df: DataFrame, columns: Sequence[str], lookup: SideTable
) -> DataFrame:
    """Replace codes with their labels, dropping rows with a null or unknown code."""
    return translate(df, columns, lookup, "code", "label").dropna(
        subset=[*map(quoted, columns)]
    )


def extend_lookup(lookup: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Append unseen labels from the distinct ``labels_df``, flagged ``is_new``, preserving existing codes.

    New labels are numbered in code point order, starting after their column's maximum code.
    """
    new_labels_df = labels_df.select("column_name", "label").join(
        lookup, ["column_name", "label"], "anti"
    )
    max_codes = materialize_side_table(
        lookup.groupBy("column_name").agg(F.max("code").alias("greatest"))
    )
    numbered_df = with_row_number(
        materialize_side_table(new_labels_df), ["column_name"], ["label"]
    )
    new_entries_df = max_codes.join_to(numbered_df, ["column_name"]).selectExpr(
        "column_name",
        "coalesce(greatest, -1) + place AS code",
        "label",
        "true AS is_new",
    )
    return lookup.selectExpr("column_name", "code", "label", "false AS is_new").union(
        new_entries_df
    )


def build_master_lookup(lookup: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a sparse, wide lookup with the code as ``index`` and each label under its column's name."""
    column_name = F.col("column_name")
    label_cols = (
        F.when(column_name == name, F.col("label")).alias(name) for name in columns
    )
    return lookup.where(column_name.isin(*columns)).select(
        F.col("code").alias("index"), *label_cols
    )
