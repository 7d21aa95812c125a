"""Tests for label encoding and one-hot encoding."""

from __future__ import annotations

from pathlib import Path

import pytest

from kerbstone.operators import encoding, indicators
from kerbstone.operators.counting import top_categories
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.sources.csv_files import write_csv
from kerbstone.sources.tables import store
from tests.comparing import rows
from tests.made_up import frame

LOOKUP_SCHEMA = "column_name STRING, code BIGINT, label STRING"


def test_label_encoding_assigns_sorted_codes_and_round_trips(spark, any_size):
    labels = sorted(
        ["", " ", "B", "a", "🚓", "\N{FULLWIDTH TILDE}", *(f"n{n}" for n in range(200))]
    )
    df = frame(spark, "original STRING, x STRING", (None, None), *zip(labels, labels))
    lookup = materialize_side_table(encoding.build_lookup(df, ["x"]))
    encoded_df = encoding.label_encode(df, ["x"], lookup)
    assert rows(encoded_df) == [
        (None, None),
        *((label, code) for code, label in enumerate(labels)),
    ]
    assert rows(encoding.decode_labels(encoded_df, ["x"], lookup)) == list(
        zip(labels, labels)
    )


def test_extend_lookup_continues_from_max_code(spark, any_size):
    lookup_df = frame(spark, LOOKUP_SCHEMA, ("x", -7, "m"), ("x", -5, "m"))
    observed_labels = [("x", "z"), ("x", "m"), ("x", "a"), ("y", "m")]
    labels_df = frame(spark, "column_name STRING, label STRING", *observed_labels)
    assert rows(encoding.extend_lookup(lookup_df, labels_df)) == [
        ("x", -7, "m", False),
        ("x", -5, "m", False),
        ("x", -4, "a", True),
        ("x", -3, "z", True),
        ("y", 0, "m", True),
    ]


def test_master_lookup_has_one_label_per_row(spark):
    lookup_df = frame(
        spark,
        LOOKUP_SCHEMA,
        ("x", 0, "a"),
        ("x", 1, "b"),
        ("y", 0, "c"),
        ("other", 0, "d"),
    )
    master_df = encoding.build_master_lookup(lookup_df, ["x", "y"])
    assert rows(master_df) == [(0, None, "c"), (0, "a", None), (1, "b", None)]


def test_top_categories_break_ties_by_label(spark):
    df = frame(spark, "x STRING", *"ccab", None, None, None)
    assert rows(top_categories(df, "x", 2)) == [("a", 1, 2), ("c", 2, 1)]


def test_one_hot_columns_are_writable_for_edge_case_labels(spark, folder):
    labels = ["A", "a", "a~1", "st. `1` (x)", "é" * 50, "é" * 51]
    df = frame(spark, "id INT, x STRING", *enumerate([*labels, None]))
    indicator_specs = indicators.list_indicators(
        encoding.count_label_frequencies(df, ["x"])
    )
    wide_df = store(indicators.one_hot(df, ["x"], indicator_specs), folder)
    assert wide_df.columns[:5] == ["id", "x_A", "x_a~1", "x_a~1~1", "x_st. `1` (x)"]
    assert wide_df.columns[5:] == [f"x_{label}" for label in labels[4:]]
    write_csv(wide_df, folder / "_csv")
    assert (
        f"x_{labels[-1]}\n" in next(Path(folder.path, "_csv").glob("*.csv")).read_text()
    )
    expected_flags = [[int(row == column) for column in range(6)] for row in range(7)]
    assert [list(row[1:]) for row in rows(wide_df)] == expected_flags
    bitstring_rows = rows(
        df.select("id", indicators.indicator_bitstring(indicator_specs))
    )
    assert [list(map(int, bits)) for _, bits in bitstring_rows] == expected_flags


def test_exceeding_indicator_limit_raises_instead_of_truncating(spark, configure):
    label_count = indicators.DEFAULT_MAX_INDICATORS + 1
    frequencies = encoding.count_label_frequencies(spark.range(label_count), ["id"])
    with pytest.raises(ValueError, match="more than"):
        indicators.list_indicators(frequencies)
    configure(indicators.MAX_INDICATORS_SETTING, str(label_count))
    assert len(indicators.list_indicators(frequencies)) == label_count
