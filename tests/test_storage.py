"""Tests that storage writes are atomic and idempotent."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from kerbstone import workspace
from kerbstone.schema import SchemaError, enforce_schema
from kerbstone.sources import database
from kerbstone.sources.keyed_table import KeyedTable
from kerbstone.sources.partitioned_table import PartitionedTable
from kerbstone.sources.versions import VersionedOutput
from tests.comparing import get_file_mtimes, rows
from tests.made_up import INFINITY, LONG_NOTE, frame


def make_failing_df(spark):
    return spark.range(1).selectExpr("id", "int(raise_error('lost')) AS value")


def test_enforce_schema_reports_all_mismatches(spark):
    invalid_df = frame(spark, "column_name STRING, code INT")
    with pytest.raises(
        SchemaError, match="code should be bigint but is int; label .* is absent"
    ):
        enforce_schema(invalid_df, "code_labels")


def test_scratch_folder_is_created_under_shared_folder(spark):
    shared_path = workspace.get_shared_folder(spark).path
    assert spark.conf.get(workspace.SHARED_FOLDER_SETTING, shared_path) == shared_path
    assert workspace.create_scratch_folder(spark).path.startswith(shared_path)


def test_run_in_parallel_propagates_exceptions(spark):
    assert workspace.run_in_parallel(spark, spark.range(2).count, lambda: "b") == [
        2,
        "b",
    ]
    with pytest.raises(ZeroDivisionError):
        workspace.run_in_parallel(spark, lambda: "a", lambda: 1 / 0)


def test_version_is_committed_only_after_publish_block_succeeds(folder):
    versions = VersionedOutput(folder)
    with versions.publish(step=1):
        assert versions.latest() is None
    with pytest.raises(OSError), versions.publish(step=2):
        raise OSError
    assert versions.current().notes == {"step": 1}


def test_concurrent_publish_fails_for_second_committer(folder):
    with pytest.raises(FileExistsError), VersionedOutput(folder).publish(writer="slow"):
        with VersionedOutput(folder).publish(writer="fast"):
            pass
    assert VersionedOutput(folder).current().notes == {"writer": "fast"}


def test_keyed_table_is_consistent_after_upserts_compaction_and_failed_write(
    spark, folder
):
    table = KeyedTable(folder, ["id"], make_failing_df(spark).schema)
    expected = {}
    for step in range(5):
        assert dict(rows(table.read())) == expected
        updates = {step: step, 100: step, 101 + step % 2: None}
        table.update(frame(spark, "id BIGINT, value INT", *updates.items()))
        expected |= updates
    assert len(table.latest().notes["layers"]) == 2
    with pytest.raises(Exception, match="lost"):
        table.update(make_failing_df(spark))
    assert rows(KeyedTable.open(folder).read()) == sorted(expected.items())


def test_small_upserts_do_not_rewrite_large_base_layer(spark, folder):
    large_df = spark.range(100_000).selectExpr("id", "hash(id) AS value")
    table = KeyedTable(folder, ["id"], large_df.schema)
    base_layer = table.update(large_df).name
    for step in range(14):
        layers = table.update(frame(spark, "id BIGINT, value INT", (step, 0))).notes[
            "layers"
        ]
        assert layers[0] == base_layer and len(layers) <= 7
    assert table.read().selectExpr("count(*)", "count_if(value = 0)").first() == (
        100_000,
        14,
    )


def test_staged_files_exist_until_discarded(spark):
    staged = workspace.stage(spark.range(3))
    files = [Path(uri.removeprefix("file:")) for uri in staged.rows.inputFiles()]
    assert rows(staged.rows) == [(0,), (1,), (2,)] and all(
        file.exists() for file in files
    )
    staged.discard()
    assert not any(file.exists() for file in files)


def test_replace_partition_leaves_other_partitions_unchanged(spark, folder):
    def make_df(*values):
        return frame(spark, "year INT, id INT", *values)

    table = PartitionedTable(folder, "year", make_df().schema)
    table.replace_partitions(make_df((0, 1), (2001, 2), (2001, 3)))
    original_mtimes = get_file_mtimes(Path(folder.path, "year=0"))
    for _ in range(2):
        table.replace_partition(2001, make_df((2001, 4)))
    assert rows(table.read()) == [(0, 1), (2001, 4)]
    with pytest.raises(ValueError, match="1 rows do not have year = 2001"):
        table.replace_partition(2001, make_df((0, 5)))
    table.replace_partition(2001, make_df())
    assert rows(table.read()) == [(0, 1)]
    assert get_file_mtimes(Path(folder.path, "year=0")) == original_mtimes


@pytest.fixture
def trial(spark):
    with database.trial_database(spark) as db:
        yield db


def test_replace_tables_overwrites_table_and_preserves_strings(spark, trial):
    values = enumerate(["", None, " a ", LONG_NOTE * 20])
    text_df = frame(spark, "id INT, `One-way st.` STRING", *values)
    trial.replace_tables({"a.b": spark.range(50)})
    trial.replace_tables({"a.b": text_df})
    assert rows(trial.read("a.b", split_on="id")) == rows(text_df)


def test_database_load_shortens_long_column_names_deterministically(spark, trial):
    first_col, second_col = ("é" * 70 + suffix for suffix in "ab")
    df = spark.range(1).selectExpr("id", "1", "2").toDF("id", first_col, second_col)
    trial.replace_tables({"both": df, "one": df.select(second_col)})
    (shortened_col,) = trial.read("one").columns
    assert len(shortened_col.encode()) <= 128
    assert rows(trial.read("both").select("id", shortened_col)) == [(0, 2)]


def test_failed_load_leaves_all_tables_unchanged(spark, trial):
    trial.replace_tables({"facts": spark.range(1), "lookup": spark.range(2)})
    with pytest.raises(Exception, match="lost"):
        trial.replace_tables(
            {"facts": spark.range(5), "lookup": make_failing_df(spark)}
        )
    assert (trial.read("facts").count(), trial.read("lookup").count()) == (1, 2)


def test_table_is_reloaded_when_task_retry_duplicates_rows(spark, trial, monkeypatch):
    original_save = DataFrameWriter.save

    def save_with_duplicates_once(writer):
        monkeypatch.undo()
        original_save(writer)
        original_save(writer.mode("append"))

    monkeypatch.setattr(DataFrameWriter, "save", save_with_duplicates_once)
    trial.replace_tables({"facts": spark.range(3)})
    assert rows(trial.read("facts")) == [(0,), (1,), (2,)]


def test_infinity_is_written_as_null_when_unsupported_by_database(spark, trial):
    trial.replace_tables({"facts": frame(spark, "x DOUBLE", INFINITY, 1.5)})
    assert rows(trial.read("facts")) == [(None,), (1.5,)]


def test_unreachable_database_fails_before_loading(spark):
    unreachable_db = database.Database(spark, "jdbc:derby:memory:absent")
    with pytest.raises(ConnectionError):
        unreachable_db.replace_tables({"facts": make_failing_df(spark)})


def test_database_uses_spark_conf_and_requires_url_on_cluster(
    spark, trial, configure, monkeypatch
):
    monkeypatch.setattr(database, "runs_in_one_process", lambda _: False)
    with pytest.raises(
        RuntimeError, match="executors can reach"
    ), database.open_database(spark):
        pass
    configure(database.SETTINGS_PREFIX + "url", trial.url)
    configure(database.SETTINGS_PREFIX + "numPartitions", "3")
    with database.open_database(spark) as db:
        assert (db.url, db.connections) == (trial.url, 3)
