"""Tests for the side outputs and state that batch jobs persist."""

from __future__ import annotations

from pathlib import Path

import pytest
from kerbstone.operators.encoding import decode_labels
from kerbstone.operators.scaling import DuplicateBinEdgesError
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.plans import (
    cleaning,
    features,
    history,
    lookups,
    quality,
)
from kerbstone.schema import CODED_COLUMNS, ONE_HOT_COLUMNS
from kerbstone.sources.csv_files import read_csv, read_lookups
from kerbstone.sources.tables import read_stored_table
from kerbstone.sources.versions import VersionedOutput
from tests.comparing import rows
from tests.made_up import accidents, to_csv_line, message, record, write_tables

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


def test_cleaning_quarantines_dropped_rows_with_reason(spark, tmp_path, folder):
    records = accidents(
        record(),
        record(road_surface_conditions="Data missing", light_conditions=None),
        record(first_road_number="ring road"),
        record(first_road_class="C", first_road_number="minor road"),
    )
    data_dir = write_tables(tmp_path, accidents=records)
    cleaned_df = cleaning.clean_accidents(spark, data_dir, folder.path)
    assert rows(cleaned_df.select("source_ref")) == [(1,), (4,)]
    quarantined_df = read_stored_table(folder / "quarantine").select(
        "source_ref", "reason"
    )
    assert rows(quarantined_df) == [
        (2, "no road_surface_conditions"),
        (3, "no first_road_number"),
    ]
    non_numeric_df = read_stored_table(folder / "non_numeric_road_numbers")
    assert rows(non_numeric_df) == [("first_road_number", "ring road", 1)]


def test_unparseable_dates_and_times_are_reported(spark, tmp_path, folder):
    records = accidents(
        record(accident_date="31/02/2001"), record(accident_time="24:00")
    )
    features.calendar_features(
        spark, write_tables(tmp_path, accidents=records), folder.path
    )
    parse_failures = rows(read_stored_table(folder / "unreadable"))
    assert parse_failures == [
        ("accident_date", "31/02/2001", 1),
        ("accident_time", "24:00", 1),
    ]


def test_validation_separates_accepted_and_quarantined_rows(spark, tmp_path, folder):
    records = accidents(record(), record(accident_time="24:00"))
    quality.validate_accidents(
        spark, write_tables(tmp_path, accidents=records), folder.path
    )
    stored_df = read_stored_table(folder / "accidents").select(
        "source_ref", "status", "reason"
    )
    assert rows(stored_df) == [
        (1, "accepted", None),
        (2, "quarantined", "key_repeated,time"),
    ]


def test_one_hot_output_replaces_source_columns_with_listed_indicators(
    spark, odd_dir, folder
):
    bitstring_df = features.one_hot_encode(spark, odd_dir, folder.path)
    version_dir = VersionedOutput(folder / "one_hot").current().folder
    wide_df = read_stored_table(version_dir / "facts")
    indicator_columns = [
        indicator["column"] for indicator in version_dir.read_json("indicators.json")
    ]
    bits = [
        (row.source_ref, "".join(str(row[name]) for name in indicator_columns))
        for row in wide_df.collect()
    ]
    assert sorted(bits) == rows(bitstring_df.drop("indicators"))
    assert not set(wide_df.columns) & set(ONE_HOT_COLUMNS)


def test_saved_lookup_decodes_saved_facts(spark, tmp_path, folder):
    records = accidents(record(), record(police_force="East", trunk_road_flag=""))
    lookups.label_encode(spark, write_tables(tmp_path, accidents=records), folder.path)
    version_dir = VersionedOutput(folder / "encoded").current().folder
    lookup = materialize_side_table(read_stored_table(version_dir / "lookup"))
    decoded_df = decode_labels(
        read_stored_table(version_dir / "facts"), CODED_COLUMNS, lookup
    )
    assert rows(decoded_df) == [
        tuple(row[name] for name in decoded_df.columns) for row in records
    ]


def test_extend_lookups_is_idempotent(spark, odd_dir, folder):
    first_df, second_df = (
        lookups.extend_lookups(spark, odd_dir, folder.path) for _ in range(2)
    )
    assert first_df.where("is_new").count() > second_df.where("is_new").count() == 0
    assert rows(second_df.drop("is_new")) == rows(first_df.drop("is_new"))


def test_unmapped_labels_are_reported(spark, odd_dir, folder):
    encoded_df = lookups.encode_updates_from_saved_state(spark, odd_dir, folder.path)
    unmapped = rows(read_stored_table(folder / "unlisted_labels"))
    assert (
        sum(count for *_, count in unmapped)
        == sum(row[-1] for row in rows(encoded_df))
        > 0
    )


def test_upsert_handles_out_of_order_messages(spark, tmp_path, folder):
    existing = accidents(*(record(accident_index=key) for key in ("A", "B", None)))
    newer_messages = [
        message(1, 9, "withdrawal", accident_index="A"),
        message(2, 9, "correction", accident_index="B"),
        message(3, 9, accident_index="C"),
        message(4, 9, "withdrawal", accident_index="D"),
    ]
    older_messages = [
        message(10 + i, 1, accident_index=key) for i, key in enumerate("ABCDE")
    ]
    change_counts = []
    for batch_id, batch in enumerate([newer_messages, older_messages + newer_messages]):
        data_dir = write_tables(
            tmp_path / str(batch_id), accidents=existing, accident_updates=batch
        )
        merged_df = history.upsert_accident_updates(spark, data_dir, folder.path)
        metadata = VersionedOutput(folder / "accidents").current().notes
        change_counts.append(
            (metadata["inserted"], metadata["replaced"], metadata["deleted"])
        )
    assert rows(merged_df.select("accident_index", "update_id")) == [
        ("B", 2),
        ("C", 3),
        ("E", 14),
    ]
    assert change_counts == [(1, 1, 1), (1, 0, 0)]
    assert rows(
        read_stored_table(folder / "quarantine/accidents").select("source_ref")
    ) == [(3,)]


def test_refresh_district_totals_is_idempotent(spark, odd_dir, folder):
    first_df, second_df = (
        history.refresh_district_totals(spark, odd_dir, folder.path) for _ in range(2)
    )
    expected = [
        (name, count, count, casualties, casualties)
        for name, _, count, _, casualties in rows(first_df)
        if count
    ]
    assert rows(second_df) == expected


def test_reloading_one_year_preserves_other_years(spark, tmp_path, folder):
    for batch_id, years in enumerate([(None, 2000, 2001, 2001), (2001,)]):
        records = accidents(*(record(accident_year=year) for year in years))
        data_dir = write_tables(tmp_path / str(batch_id), accidents=records)
        summary_df = history.load_yearly_files(spark, data_dir, folder.path)
    assert rows(summary_df) == [(0, 1, 1, 1), (2000, 1, 1, 1), (2001, 1, 1, 1)]
