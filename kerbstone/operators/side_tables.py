"""Size-aware joins from fact tables to fitted values and dimension tables.

A side table is materialized once, and its measured size determines the join strategy:

* very small tables are inlined into the plan as literals, which avoids the join entirely;
* tables up to ``spark.kerbstone.broadcastBytes`` are broadcast, so the facts are not shuffled;
* for larger tables, a Bloom filter of the join keys is broadcast instead. Only fact rows that may
  match are shuffled, and hot keys are salted to spread them across tasks.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from kerbstone.functions.columns import (
    ColumnOrName,
    as_column,
    collection_literal,
    quoted,
)
from kerbstone.operators.key_filter import BloomFilter
from kerbstone.workspace import checkpoint, stage

BROADCAST_BYTES_SETTING = "spark.kerbstone.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Limits on the row count and per-row size of tables that are collected to the driver.
_SMALL_TABLE_MAX_ROWS = 2048
_SMALL_TABLE_MAX_ROW_BYTES = 8 << 10

# Map literal lookups are linear scans, so a hash join is faster above this size.
_MAX_INLINE_ROWS = 64

_MIN_SALT_BUCKETS = 1024
_MIN_ROWS_PER_SALT = 100

# Minimum fraction of unmatched fact rows for which bypassing the join is worth a second scan.
_BYPASS_FRACTION = 0.25

JoinKeys = Mapping[str, ColumnOrName]


def materialize_side_table(df: DataFrame) -> SideTable:
    """Checkpoint ``df`` to shared storage and compute its row count and estimated size."""
    checkpointed_df = checkpoint(df)
    # One task per core is enough to measure any table, and for all later reads of a small one.
    coalesced_df = checkpointed_df.coalesce(
        df.sparkSession.sparkContext.defaultParallelism
    )
    table = _try_measure_small_table(coalesced_df)
    if table is None:
        size_stats = coalesced_df.agg(
            F.count("*"), F.sum(_estimate_row_bytes(df))
        ).first()
        table = SideTable(coalesced_df, *size_stats)
    return table if table.is_small else replace(table, frame=checkpointed_df)


def _try_measure_small_table(df: DataFrame) -> SideTable | None:
    """Measure a table by collecting its rows, or return None if it exceeds the row limit."""
    row_bytes = _estimate_row_bytes(df)
    row_json = F.when(
        row_bytes <= _SMALL_TABLE_MAX_ROW_BYTES, F.expr("to_json(struct(*))")
    ).alias("json")
    head_rows = df.select(row_json, row_bytes.alias("bytes")).take(
        _SMALL_TABLE_MAX_ROWS + 1
    )
    if len(head_rows) > _SMALL_TABLE_MAX_ROWS:
        return None
    table = SideTable(df, len(head_rows), sum(row.bytes for row in head_rows))
    if not (
        table.is_small
        and _is_json_lossless(df.schema)
        and all(r.json for r in head_rows)
    ):
        return table
    # With a single partition, later aggregations and window functions need no shuffle.
    rows = [json.loads(row.json) for row in head_rows]
    return replace(table, frame=df.coalesce(1), _tiny_rows=rows)


def _estimate_row_bytes(df: DataFrame) -> Column:
    sizes = [
        size
        for field in df.schema
        for size in _byte_size_terms(quoted(field.name), field.dataType)
    ]
    fixed_bytes = sum(size for size in sizes if isinstance(size, int))
    return sum(
        (size for size in sizes if isinstance(size, Column)), F.expr(f"{fixed_bytes}L")
    )


def _is_json_lossless(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_json_lossless(field.dataType) for field in data_type)
    return isinstance(data_type, (StringType, IntegralType, DoubleType, BooleanType))


def _byte_size_terms(path: str, data_type: DataType) -> list[int | Column]:
    """Return the fixed and variable-length terms that sum to a value's estimated byte size."""
    if isinstance(data_type, StructType):
        return [
            size
            for f in data_type
            for size in _byte_size_terms(f"{path}.{quoted(f.name)}", f.dataType)
        ]
    if isinstance(data_type, (ArrayType, MapType)):
        return [16, F.zeroifnull(F.octet_length(F.to_json(path)))]
    if isinstance(data_type, (StringType, BinaryType)):
        return [16, F.zeroifnull(F.octet_length(path))]
    return [8]


@dataclass(frozen=True)
class SideTable:
    """A materialized table with upper bounds on its row count and size in bytes.

    Create instances with ``materialize_side_table``.
    """

    frame: DataFrame
    row_count: int
    byte_count: int
    _tiny_rows: list[dict[str, Any]] | None = None

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast or to process in a single task."""
        threshold = self.frame.sparkSession.conf.get(BROADCAST_BYTES_SETTING, None)
        return self.byte_count <= int(threshold or DEFAULT_BROADCAST_BYTES)

    def narrowed(self, df: DataFrame) -> SideTable:
        """Wrap a filter, projection or aggregate of this table, reusing its size bounds."""
        return SideTable(df, self.row_count, self.byte_count)

    def derive(self, df: DataFrame) -> SideTable:
        """Materialize a DataFrame that is derived from this table and is no larger than it.

        A very small result is embedded in the plan, which avoids writing and rereading it.
        """
        if self.is_small and _is_json_lossless(df.schema):
            arrow_table = df.coalesce(1).limit(_SMALL_TABLE_MAX_ROWS + 1).toArrow()
            if len(arrow_table) <= _SMALL_TABLE_MAX_ROWS:
                return _try_measure_small_table(
                    df.sparkSession.createDataFrame(arrow_table, df.schema)
                )
        return materialize_side_table(df)

    def part(self, column: str, value: str) -> SideTable:
        """Filter to the rows where ``column`` equals ``value``, and drop that column.

        A subset of a large table is measured again, as it may be small enough to broadcast.
        """
        filtered_df = self.frame.where(as_column(column) == value).drop(column)
        if not self.is_small:
            return materialize_side_table(filtered_df)
        if self._tiny_rows is None:
            return self.narrowed(filtered_df)
        rows = [row for row in self._tiny_rows if row.get(column) == value]
        return SideTable(filtered_df, len(rows), self.byte_count, rows)

    def look_up(
        self, keys: JoinKeys, result: str | Callable[[Column], Column]
    ) -> LookupSpec:
        """Build a lookup specification for ``with_lookups``.

        ``keys`` maps this table's unique key columns to expressions on the fact table, and may be
        empty for a single-row table. ``result`` is either the name of the column to return or a
        function of the matching row, passed as a struct that is null when there is no match.
        """
        result_fn = (lambda match: match[result]) if isinstance(result, str) else result
        return LookupSpec(self, keys, result_fn)

    def join_to(
        self,
        fact_df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        costly: bool = False,
    ) -> DataFrame:
        """Join on shared column names, equivalent to ``fact_df.join(self.frame, on, how)``.

        ``how`` is left, inner, semi or anti. Joining a large table takes an extra pass to count the
        fact keys. Set ``costly`` if ``fact_df`` is expensive to compute: inner and semi joins then
        stage the candidate rows, so that it is evaluated only once.
        """
        keys = same_name_keys(on)

        def join_side_table(
            df: DataFrame, salting: _SaltingPlan | None = None
        ) -> DataFrame:
            return self._join(
                df, self.frame, keys, how, salting or self._salting(df, keys)
            )

        skip_bloom_filter = self.is_small or fact_df.isStreaming
        bloom_filter = (
            None
            if skip_bloom_filter
            else BloomFilter.of(self.frame, on, self.row_count)
        )
        if bloom_filter is None:
            return join_side_table(fact_df)
        fact_keys = self._typed_keys(keys)
        if how in ("inner", "semi"):
            candidate_df = bloom_filter.possible(fact_df, fact_keys)
            return join_side_table(stage(candidate_df).rows if costly else candidate_df)

        flagged_df = bloom_filter.marked(fact_df, fact_keys, "_possible")
        full_salting, candidate_salting = _SaltingPlan.count(
            flagged_df, fact_keys, F.lit(True), F.col("_possible")
        )
        if (
            candidate_salting.counts.total()
            > (1 - _BYPASS_FRACTION) * full_salting.counts.total()
        ):
            return join_side_table(fact_df, full_salting)
        joined_df = join_side_table(
            bloom_filter.possible(fact_df, fact_keys), candidate_salting
        )
        null_columns = (
            F.lit(None).cast(f.dataType)
            for f in joined_df.schema[len(fact_df.columns) :]
        )
        return joined_df.union(
            bloom_filter.ruled_out(fact_df, fact_keys).select("*", *null_columns)
        )

    def _typed_keys(self, keys: JoinKeys) -> list[Column]:
        schema = self.frame.schema
        return [
            as_column(key).try_cast(schema[name].dataType) for name, key in keys.items()
        ]

    def _inlined_match(self, keys: JoinKeys) -> Column | None:
        """Return the matching row as an expression over literals, or None if it can't be inlined."""
        schema = self.frame.schema
        value_type = StructType([field for field in schema if field.name not in keys])
        rows = self._tiny_rows
        if not keys:
            rows = rows or [row.asDict(recursive=True) for row in self.frame.take(1)]
            return F.get(_struct_array_literal(rows, value_type), 0)
        if rows is None or len(rows) > _MAX_INLINE_ROWS:
            return None
        rows = [row for row in rows if all(row.get(name) is not None for name in keys)]
        map_keys = _struct_array_literal(
            rows, StructType([schema[name] for name in keys])
        )
        fact_keys = self._typed_keys(keys)
        if len(keys) == 1:
            map_keys = map_keys[next(iter(keys))]
            lookup_key = fact_keys[0]
        else:
            lookup_key = F.struct(
                *(column.alias(name) for column, name in zip(fact_keys, keys))
            )
        return F.try_element_at(
            F.map_from_arrays(map_keys, _struct_array_literal(rows, value_type)),
            lookup_key,
        )

    def _salting(self, fact_df: DataFrame, keys: JoinKeys) -> _SaltingPlan:
        """Build a salting plan. Broadcast joins and streams (with bounded batches) need no salt."""
        if self.is_small or fact_df.isStreaming:
            return _SaltingPlan(1, Counter())
        return _SaltingPlan.count(fact_df, self._typed_keys(keys), F.lit(True))[0]

    def _join(
        self,
        fact_df: DataFrame,
        side_df: DataFrame,
        keys: JoinKeys,
        how: str,
        salting: _SaltingPlan,
    ) -> DataFrame:
        """Join ``side_df``, a projection of this table, by broadcast or salted sort-merge join."""
        side_keys = [f"_side_{i}" for i in range(len(keys))]
        side_df = side_df.withColumnsRenamed(dict(zip(keys, side_keys)))
        fact_keys = self._typed_keys(keys)
        conditions = [key == F.col(name) for key, name in zip(fact_keys, side_keys)]
        if self.is_small:
            return fact_df.join(F.broadcast(side_df), conditions, how).drop(*side_keys)

        # Salt by partition ID, which unlike a random salt is stable across task retries.
        fact_df = fact_df.withColumn(
            "_salt", F.spark_partition_id() % salting.pieces(fact_keys)
        )
        salts = F.sequence(F.lit(0), salting.pieces(side_keys) - 1)
        side_df = side_df.withColumn("_side_salt", F.explode(salts))
        conditions.append(F.col("_salt") == F.col("_side_salt"))
        return fact_df.join(side_df.hint("merge"), conditions, how).drop(
            *side_keys, "_salt", "_side_salt"
        )


def _struct_array_literal(
    rows: list[dict[str, Any]], struct_type: StructType
) -> Column:
    structs = [{name: row.get(name) for name in struct_type.names} for row in rows]
    return collection_literal(structs, ArrayType(struct_type))


@dataclass(frozen=True)
class _SaltingPlan:
    """The salt factor for each join key, derived from the fact row ``counts`` per hash bucket.

    A bucket with n times the average row count gets n salt values. This limits skew while at most
    doubling the size of the side table.
    """

    buckets: int
    counts: Counter[int]

    @classmethod
    def count(
        cls, fact_df: DataFrame, keys: Sequence[Column], *predicates: Column
    ) -> list[_SaltingPlan]:
        """Build a salting plan for the fact rows matching each predicate, in a single scan."""
        num_partitions = int(
            fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = max(_MIN_SALT_BUCKETS, 2 * num_partitions)
        predicate_counts = F.array(*map(F.count_if, predicates))
        rows = (
            fact_df.groupBy(_hash_bucket(keys, num_buckets))
            .agg(predicate_counts)
            .collect()
        )
        return [
            cls(num_buckets, Counter({bucket: counts[i] for bucket, counts in rows}))
            for i in range(len(predicates))
        ]

    def pieces(self, keys: Sequence[ColumnOrName]) -> Column:
        rows_per_salt = max(_MIN_ROWS_PER_SALT, self.counts.total() // self.buckets)
        salt_factors = [
            max(1, self.counts[bucket] // rows_per_salt)
            for bucket in range(self.buckets)
        ]
        return F.get(
            collection_literal(salt_factors, "array<int>"),
            _hash_bucket(keys, self.buckets),
        )


def _hash_bucket(keys: Sequence[ColumnOrName], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


@dataclass(frozen=True)
class LookupSpec:
    """Specification of a column computed from a side table. See ``SideTable.look_up``."""

    table: SideTable
    keys: JoinKeys
    result: Callable[[Column], Column]


def with_lookups(fact_df: DataFrame, lookups: Mapping[str, LookupSpec]) -> DataFrame:
    """Add or replace columns with lookup results, without adding or dropping rows."""
    joined_df = fact_df
    result_columns = {}
    temp_columns = []
    for name, lookup in lookups.items():
        table, keys = lookup.table, lookup.keys
        match = table._inlined_match(keys)
        if match is None:
            temp_columns.append(f"_match_{len(temp_columns)}")
            value_columns = [
                column for column in table.frame.columns if column not in keys
            ]
            value_struct = F.struct(*map(as_column, value_columns)).alias(
                temp_columns[-1]
            )
            side_df = table.frame.select(*map(as_column, keys), value_struct)
            joined_df = table._join(
                joined_df, side_df, keys, "left", table._salting(fact_df, keys)
            )
            match = F.col(temp_columns[-1])
        result_columns[name] = lookup.result(match)
    return joined_df.withColumns(result_columns).drop(*temp_columns)


def same_name_keys(names: Sequence[str]) -> dict[str, ColumnOrName]:
    """Build join keys for columns that have the same name in the side table and the fact table."""
    return {name: name for name in names}
