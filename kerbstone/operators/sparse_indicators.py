"""Sparse one-hot encoding for high-cardinality columns, stored as arrays of feature indices.

The labels stay in a distributed table, where they are counted, indexed by partition and joined
back, so neither driver memory nor the query plan grows with their cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.columns import as_column
from kerbstone.operators.counting import value_counts
from kerbstone.operators.encoding import translate
from kerbstone.operators.ranking import with_row_number
from kerbstone.operators.side_tables import (
    SideTable,
    materialize_side_table,
    with_lookups,
)

# Inline decoding needs one join per array position, so longer arrays are exploded instead.
_MAX_INLINE_DECODE_FEATURES = 64


@dataclass(frozen=True)
class FeatureDictionary:
    """Zero-based indices for features named ``<column>_<label>``, in code point order of the names.

    The table holds ``feature_no``, ``column_name``, ``label``, the ``value`` that represents the
    label in the input, and the ``row_count`` of rows with that value. Any string is a valid label.
    """

    table: SideTable

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], lookup: SideTable | None = None
    ) -> FeatureDictionary:
        """Index the distinct non-null values of all columns in a single scan.

        Features of label-encoded columns are named after their labels in ``lookup``. Only the
        aggregated counts are decoded, not the input rows.
        """
        counts_df = value_counts(df, columns)
        label = F.col("value")
        if lookup is not None:
            codes_df = lookup.frame.selectExpr(
                "column_name", "string(code) AS value", "label"
            )
            counts_df = lookup.narrowed(codes_df).join_to(
                materialize_side_table(counts_df).frame, ["column_name", "value"]
            )
            label = F.coalesce("label", label)
        labelled_counts = materialize_side_table(counts_df.withColumn("label", label))
        indexed_df = with_row_number(
            labelled_counts, [], [_feature_name(), "column_name", "value"]
        )
        select_exprs = (
            "place - 1 AS feature_no",
            "column_name",
            "label",
            "value",
            "row_count",
        )
        return cls(materialize_side_table(indexed_df.selectExpr(*select_exprs)))

    @property
    def width(self) -> int:
        """The number of features."""
        return self.table.row_count

    def encode(
        self, df: DataFrame, columns: Sequence[str], output_col: str = "features"
    ) -> DataFrame:
        """Replace ``columns`` with one array of feature indices in ascending order.

        Nulls and unseen labels produce no index. The input is shuffled only for columns that have
        too many labels to broadcast.
        """
        indices = F.array_compact(F.array(*map(as_column, columns)))
        encoded_df = translate(df, columns, self.table, "value", "feature_no")
        passthrough_columns = (
            as_column(column) for column in df.columns if column not in columns
        )
        return encoded_df.select(
            *passthrough_columns, F.sort_array(indices).alias(output_col)
        )

    def with_names(
        self, matrix_df: DataFrame, key_col: str, features_col: str = "features"
    ) -> DataFrame:
        """Decode feature indices to names, returning ``(key_col, features_col, names)``.

        ``key_col`` must be unique. The input is shuffled only if the dictionary is too large to
        broadcast or a row has too many features to decode inline.
        """
        names_df = self.table.frame.select(
            "feature_no", _feature_name().alias("feature")
        )
        name_lookup = (
            self.table.narrowed(names_df)
            if self.table.is_small
            else materialize_side_table(names_df)
        )
        if name_lookup.is_small:
            max_length = (
                matrix_df.agg(F.max(F.array_size(as_column(features_col)))).first()[0]
                or 1
            )
            if max_length <= _MAX_INLINE_DECODE_FEATURES:
                return _decode_features_inline(
                    matrix_df, key_col, features_col, name_lookup, max_length
                )
        exploded_df = matrix_df.select(
            as_column(key_col),
            F.explode_outer(as_column(features_col)).alias("feature_no"),
        )
        feature_struct = F.when(
            F.col("feature_no").isNotNull(), F.struct("feature_no", "feature")
        )
        return (
            name_lookup.join_to(exploded_df, ["feature_no"])
            .groupBy(as_column(key_col))
            .agg(F.sort_array(F.collect_list(feature_struct)).alias("cells"))
            .select(as_column(key_col), "cells.feature_no", "cells.feature")
            .toDF(key_col, features_col, "names")
        )


def _decode_features_inline(
    matrix_df: DataFrame,
    key_col: str,
    features_col: str,
    name_lookup: SideTable,
    max_length: int,
) -> DataFrame:
    indices = F.sort_array(
        F.array_compact(F.coalesce(as_column(features_col), F.array()))
    )
    indices_df = matrix_df.select(
        as_column(key_col).alias("key"), indices.alias("numbers")
    )
    lookups = {
        f"name_{position}": name_lookup.look_up(
            {"feature_no": F.get("numbers", position)}, "feature"
        )
        for position in range(max_length)
    }
    feature_names = F.slice(F.array(*lookups), 1, F.size("numbers"))
    return (
        with_lookups(indices_df, lookups)
        .select("key", "numbers", feature_names)
        .toDF(key_col, features_col, "names")
    )


def _feature_name() -> Column:
    return F.concat_ws("_", "column_name", "label")
