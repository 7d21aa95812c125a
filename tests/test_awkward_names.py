"""Tests that data-derived column names and labels are never parsed as SQL. All are synthetic."""

from __future__ import annotations

import json

import pytest

from kerbstone.operators import cleaning, duplicates, encoding, imputation, scaling
from kerbstone.operators.side_tables import materialize_side_table
from tests.comparing import rows
from tests.made_up import NAN, accidents, frame, record, write_tables

# Spark SQL variable substitution would turn the second name into the first and expand the third.
EDGE_CASE_NAMES = ["cost", "cost${y}", "a.`b` ${env:PATH}"]


@pytest.fixture
def texts(spark):
    input_rows = [
        ("a", "x", "p"),
        ("a", "missing", "p"),
        ("a", "x", None),
        ("a", None, "q"),
    ]
    return frame(spark, "a STRING, b STRING, c STRING", *input_rows).toDF(
        *EDGE_CASE_NAMES
    )


def test_cleaning_and_scaling_handle_special_column_names(spark, texts):
    cleaned_df = cleaning.null_containing(texts, EDGE_CASE_NAMES)
    assert cleaned_df.columns == EDGE_CASE_NAMES
    assert [row[1] for row in rows(cleaned_df)] == [None, None, "x", "x"]
    reasons = rows(
        texts.select(cleaning.first_missing_label(EDGE_CASE_NAMES)).distinct()
    )
    assert reasons == [
        (None,),
        (f"no {EDGE_CASE_NAMES[2]}",),
        (f"no {EDGE_CASE_NAMES[1]}",),
    ]

    numeric_df = frame(
        spark, "a DOUBLE, b DOUBLE, c DOUBLE", (1, 5, NAN), (2, 3, 4)
    ).toDF(*EDGE_CASE_NAMES)
    assert rows(
        scaling.minmax_scale(cleaning.nan_to_null(numeric_df), EDGE_CASE_NAMES)
    ) == [
        (0, 1, None),
        (1, 0, 0),
    ]


def test_deduplication_handles_special_column_names(texts):
    deduplicated_df = duplicates.keep_last(
        texts, EDGE_CASE_NAMES[:2], EDGE_CASE_NAMES[2:]
    )
    assert deduplicated_df.columns == EDGE_CASE_NAMES
    assert rows(deduplicated_df) == [
        ("a", None, "q"),
        ("a", "missing", "p"),
        ("a", "x", "p"),
    ]
    assert (
        duplicates.count_duplicates(texts, EDGE_CASE_NAMES[:2]).first().surplus_rows
        == 1
    )


def test_imputation_and_encoding_handle_special_column_names(texts, any_size):
    imputed_df = imputation.fill_modes(
        texts,
        [imputation.ModeImputationRule(EDGE_CASE_NAMES[2], by=EDGE_CASE_NAMES[1])],
    )
    assert [row[2] for row in rows(imputed_df)] == ["q", "p", "p", "p"]
    lookup = materialize_side_table(encoding.build_lookup(texts, EDGE_CASE_NAMES[1:]))
    encoded_df = encoding.label_encode(texts, EDGE_CASE_NAMES[1:], lookup)
    assert rows(encoding.decode_labels(encoded_df, EDGE_CASE_NAMES[1:], lookup)) == [
        ("a", "missing", "p"),
        ("a", "x", "p"),
    ]
    assert encoding.build_master_lookup(lookup.frame, EDGE_CASE_NAMES).columns == [
        "index",
        *EDGE_CASE_NAMES,
    ]
