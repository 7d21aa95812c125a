"""Find, count and remove duplicate rows. All comparisons are null-safe.

Each operation starts with an aggregate rather than a window, so partial aggregation collapses
duplicates before the shuffle and a record with millions of copies does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.columns import as_column, normalize_negative_zero, fingerprint
from kerbstone.operators.key_filter import BloomFilter
from kerbstone.operators.ranking import with_row_number
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.workspace import checkpoint, split_codegen_stage, stage


def keep_first(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], costly: bool = False
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the first row in ``order_by`` order.

    The input is scanned three times. Set ``costly`` to materialize it first if it is expensive
    to compute or non-deterministic.
    """
    return _deduplicate(stage(df).rows if costly else df, columns, order_by, F.min_by)


def keep_last(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the last row in ``order_by`` order."""
    return _deduplicate(df, columns, order_by, F.max_by)


def _deduplicate(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Shuffle key hashes to find candidate duplicates, then shuffle and deduplicate only those rows.

    Candidates are compared by value, so hash collisions do not affect the result.
    """
    hashed_df = df.withColumn("_row_hash", F.xxhash64(*map(as_column, columns)))
    duplicate_hashes_df = checkpoint(
        hashed_df.groupBy("_row_hash").count().where("count > 1").drop("count")
    )
    bloom_filter = BloomFilter.of(
        duplicate_hashes_df, ["_row_hash"], duplicate_hashes_df.count()
    )
    if bloom_filter is None:
        return _select_one_per_group(hashed_df, columns, order_by, agg_func)
    flagged_df = bloom_filter.marked(
        split_codegen_stage(hashed_df), [F.col("_row_hash")], "_may_repeat"
    )
    unique_df, candidates_df = (
        flagged_df.where(F.col("_may_repeat") == flag) for flag in (False, True)
    )
    normalized_cols = (
        (
            normalize_negative_zero(name, dtype).cast(dtype).alias(name)
            if name in columns and dtype in ("float", "double")
            else as_column(name)
        )
        for name, dtype in df.dtypes
    )
    candidates_df = split_codegen_stage(candidates_df.drop("_may_repeat"))
    return unique_df.select(*normalized_cols).union(
        _select_one_per_group(candidates_df, columns, order_by, agg_func)
    )


def _select_one_per_group(
    hashed_df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    cols_by_name = {
        name: as_column(name) for name in hashed_df.columns if name != "_row_hash"
    }
    key_cols = [cols_by_name[name] for name in columns]
    non_key_cols = [col for name, col in cols_by_name.items() if name not in columns]
    row_agg = agg_func(F.struct(*non_key_cols), F.struct(*map(as_column, order_by)))
    # This is a sort-based aggregate. Leading with the hash short-circuits most key comparisons.
    grouped = hashed_df.groupBy("_row_hash", *key_cols)
    kept_row = F.col("_kept")
    return grouped.agg(row_agg.alias("_kept")).select(
        *(
            col if name in columns else kept_row[name].alias(name)
            for name, col in cols_by_name.items()
        )
    )


def find_duplicates(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return every row that has a duplicate on ``columns``.

    The output is ``(order_by, *extra_columns, first_ref, group_size, copy_no)``, where ``first_ref``
    is the group's minimum value of the unique column ``order_by``.
    """
    digests_df = checkpoint(
        df.select(order_by, *extra_columns, fingerprint(df, columns).alias("_digest"))
    )
    groups_df = digests_df.groupBy("_digest").agg(
        F.min(order_by).alias("first_ref"), F.expr("count(*) AS group_size")
    )
    duplicates_df = materialize_side_table(groups_df.where("group_size > 1")).join_to(
        digests_df, ["_digest"], "inner"
    )
    numbered_df = with_row_number(
        materialize_side_table(duplicates_df.drop("_digest")),
        ["first_ref"],
        [order_by],
        "copy_no",
    )
    return numbered_df.select(
        order_by, *extra_columns, "first_ref", "group_size", "copy_no"
    )


def count_duplicates(
    df: DataFrame, columns: Sequence[str], by: Sequence[Column] = ()
) -> DataFrame:
    """Return ``row_count``, ``duplicate_groups``, ``surplus_rows`` and ``largest_group`` per ``by``."""
    digests_df = df.select(*by, fingerprint(df, columns).alias("_digest"))
    return (
        digests_df.groupBy(*digests_df.columns)
        .agg(F.expr("count(*) AS copies"))
        .groupBy(*digests_df.columns[:-1])
        .agg(
            F.expr("coalesce(sum(copies), 0) AS row_count"),
            F.expr("count_if(copies > 1) AS duplicate_groups"),
            F.expr("coalesce(sum(copies - 1), 0) AS surplus_rows"),
            F.expr("max(copies) AS largest_group"),
        )
    )
