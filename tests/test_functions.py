"""Tests for scalar functions, using boundary values and Python's parsers as a reference."""

from __future__ import annotations

import csv
import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F

from kerbstone.functions import columns, dates, text
from tests.comparing import rows
from tests.made_up import frame

CASES = {
    dates.parse_date: {
        "03/02/2000": date(2000, 2, 3),
        "3/2/2000": date(2000, 2, 3),
        "2000-02-03": date(2000, 2, 3),
        "29/02/2000": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "31/12/9999": date(9999, 12, 31),
        **dict.fromkeys(
            ["29/02/1900", "1/13/2000", "0/1/2000", "1/1/0999", "2000-2-3", "2000"]
        ),
        **dict.fromkeys(
            [" 03/02/2000", "03/02/2000\n", "2000-02-03T00", "٣/2/2000", "", None]
        ),
    },
    dates.minute_of_day: {
        "0:0": 0,
        "7:05": 425,
        "23:59": 1439,
        **dict.fromkeys(
            ["24:00", "7:60", "7.30", "007:30", "7:30:00", "7:30\n", "", None]
        ),
    },
    dates.in_small_hours: {
        "00:00": 0,
        "00:01": 1,
        "04:59": 1,
        "05:00": 0,
        "noon": 0,
        None: 0,
    },
    dates.is_weekend: {"Saturday": 1, "Sunday": 1, "sunday": 0, "Monday": 0, None: 0},
    text.without_marker: {
        "Data missing": None,
        "Missing": "Missing",
        "": "",
        None: None,
    },
    text.parse_decimal: {
        "38": 38.0,
        "-0038.50": -38.5,
        **dict.fromkeys(["38.", ".5", "+1", "1e3", "1d", "NaN", " 1", "1\n", "", None]),
    },
    text.parse_int: {
        "-2147483648": -(2**31),
        "007": 7,
        "2147483648": None,
        "1.0": None,
    },
    text.parse_grouped_int: {
        "84,857": 84857,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["9" * 19, "-1", "41,250*", ",", "", None]),
    },
    text.strip_text: {
        "\t a b\N{NO-BREAK SPACE}\n": "a b",
        "\N{EM SPACE}": "",
        None: None,
    },
    text.ascii_lower: {"ÉVRY Iİ": "Évry iİ"},
}


def evaluate(spark, function, values):
    return dict(
        frame(spark, "value STRING", *values)
        .select("value", function("value"))
        .collect()
    )


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_boundary_values(spark, function):
    assert evaluate(spark, function, CASES[function]) == CASES[function]


def test_tokens_are_removed_in_order_without_trimming(spark):
    def strip_name_tokens(column):
        return text.strip_tokens(column, ["City of ", "South", " of "])

    expected = {"Southampton": "ampton", "South Ham": " Ham", "Isle of Man": "IsleMan"}
    assert evaluate(spark, strip_name_tokens, expected) == expected


def test_mismatch_label_uses_null_safe_comparison(spark):
    pairs_df = frame(
        spark, "a STRING, b STRING", ("x", "x"), ("x", "y"), ("z", None), (None, None)
    )
    labels_df = pairs_df.select(text.mismatch_label("a", "b"))
    assert rows(labels_df) == [(None,), (None,), ("x , y",), ("z",)]


def test_fingerprint_avoids_concatenation_collisions(spark):
    values = [
        ("a", None),
        (None, "a"),
        ("", "a"),
        ("a", ""),
        ("a", "null"),
        ('a","', ""),
    ]
    df = frame(spark, "a STRING, b STRING", *values)
    assert df.select(columns.fingerprint(df, df.columns)).distinct().count() == len(
        values
    )


def test_fingerprint_normalizes_negative_zero(spark):
    df = frame(spark, "x DOUBLE", 0.0, -0.0)
    assert df.select(columns.fingerprint(df, ["x"])).distinct().count() == 1


def test_sql_and_collection_literals_preserve_special_characters(spark):
    special_text = "it's a \\ back\nslash é 🚧"
    string_literal = F.expr(columns.sql_string_literal(special_text))
    array_literal = columns.collection_literal([special_text], "array<string>")
    assert rows(spark.range(1).select(string_literal, array_literal)) == [
        (special_text, [special_text])
    ]


def parse_with_csv_module(line):
    """Parse a CSV line, returning None if an unclosed quote makes the reader consume the next line."""
    records = list(csv.reader([line, "next"]))
    return records[0] if len(records) == 2 else None
