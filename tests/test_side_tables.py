"""Tests that side tables and running totals give the same results under each size-based plan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kerbstone.operators.key_filter import FILTER_BYTES_SETTING, BloomFilter
from kerbstone.operators.ranking import (
    top_n_rows_by_key,
    top_n_rows,
    with_row_number,
    with_running_totals,
)
from kerbstone.operators.side_tables import (
    BROADCAST_BYTES_SETTING,
    materialize_side_table,
    with_lookups,
)
from tests.comparing import event_log, get_physical_plan, rows, count_shuffled_rows
from tests.made_up import frame


def squares(spark, count):
    return materialize_side_table(
        spark.range(count).selectExpr("id AS base", "id * id AS square")
    )


def join_squares_lookup(spark, count):
    facts_df = frame(spark, "number INT", 3, 3, -1, None)
    square_lookup = squares(spark, count).look_up({"base": "number"}, "square")
    return with_lookups(facts_df, {"square": square_lookup})


@pytest.mark.parametrize("count", [5, 500])
def test_lookup_does_not_drop_or_duplicate_rows(spark, any_size, count):
    assert rows(join_squares_lookup(spark, count)) == [
        (None, None),
        (-1, None),
        (3, 9),
        (3, 9),
    ]


def test_lookup_selects_literal_broadcast_or_shuffle_strategy_by_size(spark, configure):
    assert "Join" not in get_physical_plan(join_squares_lookup(spark, 5))
    assert "BroadcastHashJoin" in get_physical_plan(join_squares_lookup(spark, 500))
    configure(BROADCAST_BYTES_SETTING, "1000")
    assert "Broadcast" not in get_physical_plan(join_squares_lookup(spark, 500))


def test_long_strings_count_towards_broadcast_threshold(spark, configure):
    configure(BROADCAST_BYTES_SETTING, "1000")
    table = materialize_side_table(
        frame(spark, "part STRING, text STRING", ("long", "x" * 2000), ("short", "x"))
    )
    assert not table.is_small
    assert not table.part("part", "long").is_small
    assert table.part("part", "short").is_small


def test_composite_key_lookup_never_matches_null(spark, any_size):
    table = materialize_side_table(
        frame(spark, "a INT, b STRING, v INT", (1, "x", 7), (1, None, 8))
    )
    facts_df = frame(spark, "a INT, b STRING", (1, "x"), (1, None), (2, "x"))
    result_df = with_lookups(facts_df, {"v": table.look_up({"a": "a", "b": "b"}, "v")})
    assert rows(result_df) == [(1, None, None), (1, "x", 7), (2, "x", None)]


def test_lookup_in_empty_table_returns_null(spark, any_size):
    empty = squares(spark, 0)
    lookups = {
        "a": empty.look_up({"base": "id"}, "square"),
        "b": empty.look_up({}, "square"),
    }
    assert rows(with_lookups(spark.range(1), lookups)) == [(0, None, None)]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    facts_df = spark.range(3000, numPartitions=6).selectExpr(
        "id", "nullif(id % 3 * id, 4) AS key"
    )
    side_df = frame(
        spark, "key BIGINT, v INT", (0, 1), (0, 2), (7, 3), (None, 4), (-5, 5)
    )
    joined_df = materialize_side_table(side_df).join_to(facts_df, ["key"], how)
    assert rows(joined_df) == rows(
        facts_df.join(side_df, "key", how).select(joined_df.columns)
    )


def test_hot_key_is_spread_across_partitions(spark, as_if_large):
    facts_df = spark.range(32_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, 0, id) AS base"
    )
    joined_df = squares(spark, 100).join_to(facts_df, ["base"])
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 32_000 / 4


@pytest.mark.parametrize(
    ("filter_bytes", "most_passing"), [(1 << 20, 0.002), (5000, 0.2)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, configure, filter_bytes, most_passing
):
    configure(FILTER_BYTES_SETTING, str(filter_bytes))
    keys_df = spark.range(110_000).selectExpr(
        "id", "string(id) AS text", "id % 3 AS small"
    )
    bloom_filter = BloomFilter.of(
        keys_df.where("id < 10000"), ["text", "small"], 10_000
    )
    candidates_df = bloom_filter.possible(keys_df, [F.col("text"), F.col("small")])
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and false_positives < 100_000 * most_passing


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_most_unmatched_fact_rows_are_not_shuffled(spark, as_if_large, tmp_path, how):
    facts_df = spark.range(200_000, numPartitions=4).selectExpr(
        "id AS base", "-id AS other"
    )
    side_table = squares(spark, 300)
    with event_log(spark, tmp_path) as log:
        actual = side_table.join_to(facts_df, ["base"], how).toArrow()
    assert actual.sort_by("base") == facts_df.join(
        side_table.frame, "base", how
    ).toArrow().sort_by("base")
    assert count_shuffled_rows(log) < 200_000 / 25


@pytest.mark.parametrize("filter_bytes", [0, 1 << 20])
def test_bloom_filter_preserves_join_equality_for_edge_case_keys(
    spark, as_if_large, configure, filter_bytes
):
    configure(FILTER_BYTES_SETTING, str(filter_bytes))
    numbers = [0.0, -0.0, float("nan"), None, *map(float, range(1, 20))]
    facts_df = frame(spark, "x DOUBLE", *numbers).selectExpr(
        "x", "struct(int(NULL) AS id) AS boxed"
    )
    side_df = facts_df.where("isnan(x) OR string(x) = '-0.0' OR x IS NULL").withColumn(
        "v", F.lit(1)
    )
    joined_df = materialize_side_table(side_df).join_to(facts_df, ["x", "boxed"])
    assert joined_df.selectExpr("count(*)", "count(v)").first() == (len(numbers), 3)


def test_expensive_fact_table_is_computed_once(spark, as_if_large):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    facts_df = (
        spark.range(1000, numPartitions=2)
        .toDF("base")
        .mapInArrow(count_rows, "base BIGINT")
    )
    assert (
        len(rows(squares(spark, 7).join_to(facts_df, ["base"], "inner", costly=True)))
        == 7
    )
    assert rows_computed.value == 1000


def test_running_totals_for_group_spanning_partitions(spark, any_size):
    table = materialize_side_table(
        spark.range(1, 301).selectExpr("int(id > 290) AS late", "id")
    )
    totals_df = with_running_totals(
        table, ["late"], [F.desc("id")], {"ids": F.col("id")}
    )
    expected = [(n, sum(range(n, 291)), sum(range(291))) for n in range(1, 291)]
    expected += [(n, sum(range(n, 301)), sum(range(291, 301))) for n in range(291, 301)]
    assert rows(totals_df.select("id", "ids_so_far", "ids_total")) == expected


def test_row_number_without_group_keys(spark, any_size):
    table = materialize_side_table(
        frame(spark, "label STRING", "b", "B", "🚓", "\N{FULLWIDTH TILDE}")
    )
    assert [
        row_number for _, row_number in rows(with_row_number(table, [], ["label"]))
    ] == [1, 2, 3, 4]


def test_top_n_rows_are_independent_of_input_order(spark):
    df = spark.range(100).repartition(7)
    assert rows(top_n_rows(df, 2, [F.desc("id")])) == [(98, 2), (99, 1)]
    assert rows(top_n_rows_by_key(df, 2, "id")) == [(0, 1), (1, 2)]
    assert rows(top_n_rows_by_key(df.where("id < 0"), 2, "id")) == []
