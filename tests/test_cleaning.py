"""Tests for cleaning, imputation and deduplication against hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from kerbstone.operators import cleaning, duplicates
from kerbstone.operators.imputation import (
    ModeImputationRule,
    impute_mean,
    fill_modes,
    fit_modes,
)
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.plans.cleaning import ROAD_REPAIRS
from tests.comparing import rows
from tests.made_up import frame

ROWS_WITH_NULLS = [
    (1, 1, "b"),
    (2, 1, "a"),
    (3, 1, None),
    (4, 2, None),
    (5, None, "z"),
    (6, None, None),
]


def get_imputed_labels(spark, rule):
    imputed_df = fill_modes(
        frame(spark, "id INT, key INT, label STRING", *ROWS_WITH_NULLS), [rule]
    )
    return [label for *_, label in rows(imputed_df)]


def test_conditional_updates_apply_in_order(spark):
    schema = "second_road_class STRING, second_road_number STRING"
    roads = frame(spark, schema, ("C", None), ("-1", None), ("A", "7"), (None, "8"))
    repaired_df = cleaning.set_where(roads, ROAD_REPAIRS[1:])
    assert rows(repaired_df) == [
        (None, "8"),
        ("A", "7"),
        ("C", "0"),
        ("Not Present", "-1"),
    ]


@pytest.mark.parametrize("bad", ["unknown", "1e3", "NaN"])
def test_strict_cast_error_includes_invalid_value(spark, bad):
    df = frame(spark, "road STRING", "1", bad, None)
    assert rows(cleaning.cast_numeric(df, ["road"])) == [(None,), (None,), (1.0,)]
    with pytest.raises(PySparkException, match=f"road cannot be read as double: {bad}"):
        cleaning.cast_numeric(df, ["road"], strict=True).collect()


def test_aliases_replace_exact_matches_without_chaining(spark, any_size):
    aliases = materialize_side_table(
        frame(spark, "raw_name STRING, standard_name STRING", ("a", "b"), ("b", "c"))
    )
    names = frame(spark, "name STRING", "a", "a ", "b", None)
    replaced_df = cleaning.replace_values(names, ["name"], aliases)
    assert rows(replaced_df) == [(None,), ("a ",), ("b",), ("c",)]


def test_group_mode_breaks_ties_by_smallest_value_and_skips_null_keys(spark, any_size):
    assert get_imputed_labels(spark, ModeImputationRule("label", by="key")) == [
        "b",
        "a",
        "a",
        None,
        "z",
        None,
    ]


def test_default_fills_groups_without_a_mode(spark):
    rule = ModeImputationRule("label", by="key", default="?")
    assert get_imputed_labels(spark, rule) == ["b", "a", "a", "?", "z", None]


def test_mode_of_filtered_subset_imputes_all_nulls(spark):
    assert get_imputed_labels(
        spark, ModeImputationRule("label", where="key IS NULL")
    ) == ["b", "a", *"zzzz"]


def test_later_rules_group_by_imputed_values(spark, any_size):
    rules = [ModeImputationRule("key"), ModeImputationRule("label", by="key")]
    values = [("k", "a"), (None, "b"), (None, "b"), ("k", None)]
    df = frame(spark, "key STRING, label STRING", *values)
    modes = rows(fit_modes(df, rules))
    assert modes == [("key", "*", "k", 2, 2, False), ("label", "k", "b", 2, 3, False)]
    assert rows(fill_modes(df, rules)) == [("k", "a"), *[("k", "b")] * 3]


def test_mean_imputation_is_weighted_truncated_and_does_not_overflow(spark):
    df = frame(spark, "value BIGINT, weight INT", (1, 2), (6, 1), (None, 9))
    assert rows(impute_mean(df, "value", weight="weight")) == [(1, 2), (2, 9), (6, 1)]
    large_values_df = frame(spark, "value BIGINT", 2**63 - 1, 2**63 - 3, None)
    assert rows(impute_mean(large_values_df, "value")) == [
        (2**63 - 3,),
        (2**63 - 2,),
        (2**63 - 1,),
    ]


@pytest.fixture
def repeats(spark):
    return frame(
        spark,
        "id INT, value STRING",
        (2, None),
        (1, None),
        (3, "x"),
        (4, None),
        (5, ""),
    )


def test_null_keys_are_treated_as_duplicates(repeats, any_size):
    duplicates_df = duplicates.find_duplicates(repeats, ["value"], "id")
    assert rows(duplicates_df) == [(1, 1, 3, 1), (2, 1, 3, 2), (4, 1, 3, 3)]
    assert rows(duplicates.count_duplicates(repeats, ["value"])) == [(5, 1, 2, 3)]


def test_deduplication_respects_ordering_and_is_idempotent(repeats):
    deduplicated_df = duplicates.keep_first(repeats, ["value"], ["id"])
    assert rows(deduplicated_df) == [(1, None), (3, "x"), (5, "")]
    assert rows(duplicates.keep_first(deduplicated_df, ["value"], ["id"])) == rows(
        deduplicated_df
    )
    assert rows(duplicates.keep_last(repeats, ["value"], ["id"])) == [
        (3, "x"),
        (4, None),
        (5, ""),
    ]
