"""Tests for sparse one-hot encoding against a pure Python reference, using synthetic labels."""

from __future__ import annotations

from kerbstone.operators.indicators import MAX_INDICATORS_SETTING
from kerbstone.operators.side_tables import (
    BROADCAST_BYTES_SETTING,
    materialize_side_table,
)
from kerbstone.operators.sparse_indicators import FeatureDictionary
from kerbstone.plans.sparse_features import export_sparse_features
from tests.comparing import event_log, rows, count_shuffled_rows
from tests.made_up import LONG_NOTE, accidents, frame, record, write_tables

LABELS = [
    "",
    "a",
    "A",
    "a|b",
    "${user}",
    "`x`.y",
    '"',
    LONG_NOTE,
    "🚓",
    "\N{FULLWIDTH TILDE}",
    None,
]


def test_feature_names_support_arbitrary_text_and_decoded_labels(spark):
    input_rows = [
        (n, label, (7, 3, None)[n % 3]) for n, label in enumerate([*LABELS, None])
    ]
    df = frame(spark, "id INT, text STRING, `co.ded` INT", *input_rows)
    labels_by_code = {3: "z", 7: "y", 8: "unused"}
    entries = (("co.ded", *entry) for entry in labels_by_code.items())
    lookup = materialize_side_table(
        frame(spark, "column_name STRING, code INT, label STRING", *entries)
    )
    names_by_id = {
        n: [
            f"{c}_{v}"
            for c, v in (("co.ded", labels_by_code.get(code)), ("text", label))
            if v is not None
        ]
        for n, label, code in input_rows
    }
    vocabulary = sorted({name for names in names_by_id.values() for name in names})

    dictionary = FeatureDictionary.fit(df, ["text", "co.ded"], lookup)
    encoded_df = dictionary.encode(df, ["text", "co.ded"])
    assert dictionary.width == len(vocabulary)
    assert rows(dictionary.with_names(encoded_df, "id")) == [
        (n, [vocabulary.index(name) for name in names], names)
        for n, names in names_by_id.items()
    ]
    assert rows(dictionary.encode(frame(spark, "text STRING", "unseen"), ["text"])) == [
        ([],)
    ]


def test_encodes_high_cardinality_column_with_hot_key(spark, any_size):
    df = spark.range(75_000).selectExpr(
        "id", "if(id < 50000, string(id), 'hot') AS area"
    )
    dictionary = FeatureDictionary.fit(df, ["area"])
    index_by_label = {
        label: n for n, label in enumerate(sorted(map(str, range(50_000))))
    }
    assert dictionary.width == 50_001
    assert dict(dictionary.encode(df, ["area"]).collect()) == {
        n: [index_by_label.get(str(n), 50_000)] for n in range(75_000)
    }


def test_sparse_export_ignores_indicator_limit(spark, tmp_path, configure):
    configure(MAX_INDICATORS_SETTING, "3")
    records = accidents(*(record(road_type=label) for label in LABELS[:-1]))
    exported_df = export_sparse_features(
        spark, write_tables(tmp_path, accidents=records)
    )
    for (_, indices, names, width), label in zip(
        rows(exported_df), LABELS[:-1], strict=True
    ):
        assert f"|road_type_{label}|" in names and (len(indices.split()), width) == (
            22,
            31,
        )


def test_adding_feature_names_avoids_shuffling_encoded_rows(spark, tmp_path, configure):
    df = spark.range(3000).selectExpr(
        "int(id)", "id % 2 AS a", "nullif(id % 3, 0) AS b"
    )
    dictionary = FeatureDictionary.fit(df, ["a", "b"])
    encoded_df = dictionary.encode(df, ["a", "b"])
    with event_log(spark, tmp_path) as log:
        named_rows = rows(dictionary.with_names(encoded_df, "id"))
    assert named_rows[:2] == [(0, [0], ["a_0"]), (1, [1, 2], ["a_1", "b_1"])]
    assert count_shuffled_rows(log) < 300
    configure(BROADCAST_BYTES_SETTING, "-1")
    assert rows(dictionary.with_names(encoded_df, "id")) == named_rows
