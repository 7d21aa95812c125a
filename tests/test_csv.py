"""Tests for reading and writing CSV. All malformed lines are synthetic."""

from __future__ import annotations

import itertools
from pathlib import Path

from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.sources import csv_files
from tests.comparing import rows
from tests.made_up import INFINITY, LONG_NOTE, NAN, to_csv_line, frame, record


def test_special_character_strings_round_trip(spark, folder):
    texts = [
        "".join(characters)
        for length in range(1, 5)
        for characters in itertools.product('a",\\ \n\r#\0', repeat=length)
    ]
    texts += ["None", "NA", "null", "\N{BYTE ORDER MARK}x", "\t", LONG_NOTE]
    df = frame(spark, "first STRING, last STRING", *zip(texts, texts))
    csv_files.write_csv(df, folder)
    assert rows(csv_files.read_csv(folder, df.schema)) == rows(df)


def test_round_trip_converts_only_empty_strings_and_nan_to_null(spark, folder):
    values = [(1, "", NAN), (2, None, -INFINITY), (3, "a", 1e-7)]
    df = frame(spark, "id INT, text STRING, x DOUBLE", *values)
    csv_files.write_csv(df, folder)
    expected = [(1, None, None), (2, None, -INFINITY), (3, "a", 1e-7)]
    assert rows(csv_files.read_csv(folder, df.schema)) == expected


def test_export_overwrites_all_previous_files(spark, folder):
    csv_files.write_csv(spark.range(9, numPartitions=3), folder)
    csv_files.write_csv(spark.range(1), folder)
    assert rows(csv_files.read_csv(folder, "id BIGINT")) == [(0,)]


def test_write_if_absent_keeps_complete_export_and_overwrites_partial_export(
    spark, folder
):
    Path(folder.path).mkdir()
    Path(folder.path, "part-0.csv").write_text("id\n99\n")
    assert csv_files.write_csv_if_absent(spark.range(1), folder)
    assert not csv_files.write_csv_if_absent(spark.range(5), folder)
    assert rows(csv_files.read_csv(folder, "id BIGINT")) == [(0,)]


def test_lookup_files_have_an_unnamed_code_column(spark, folder):
    lookup = frame(
        spark, "column_name STRING, code BIGINT, label STRING", ("x", 3, "Rugby ")
    )
    csv_files.write_lookups(materialize_side_table(lookup), folder)
    files = Path(folder.path).glob("column_name=x/*.csv")
    assert [path.read_text() for path in files] == [",x\n3,Rugby \n"]
    assert rows(csv_files.read_lookups(folder)) == rows(lookup)


def test_large_lookup_writes_header_to_every_file(spark, folder, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    labels = enumerate([LONG_NOTE, " a", "a\r\n", "#", *map(str, range(30))])
    entries = [(name, *entry) for entry in labels for name in "xy"]
    lookup = frame(spark, "column_name STRING, code BIGINT, label STRING", *entries)
    csv_files.write_lookups(materialize_side_table(lookup), folder)
    files = Path(folder.path).glob("column_name=y/*.csv")
    assert [path.read_text()[:3] for path in files] == [",y\n"] * 7
    assert rows(csv_files.read_lookups(folder)) == rows(lookup)
