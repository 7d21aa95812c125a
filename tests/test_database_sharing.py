"""Tests for database load correctness and connection limits under concurrency and task failures."""

from __future__ import annotations

import threading
import time
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from kerbstone.sources import database
from kerbstone.workspace import run_in_parallel
from tests.comparing import rows


@pytest.fixture
def trial(spark):
    with database.trial_database(spark) as db:
        yield db


def make_sql_error(spark, sql_state):
    """Build a synthetic SQLException, wrapped the way Spark propagates database errors."""
    cause = spark._jvm.java.sql.SQLException("made up", sql_state)
    return Py4JJavaError("failed", spark._jvm.java.lang.RuntimeException(cause))


def list_table_names(db):
    query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names"
    return [name for (name,) in rows(db.spark.read.jdbc(db.url, query))]


class PeakUsageTracker:
    """Track the peak concurrent usage of a resource."""

    def __init__(self):
        self.now = self.peak = 0
        self._lock = threading.Lock()

    def around(self, action, amount=1):
        with self._lock:
            self.now += amount
            self.peak = max(self.peak, self.now)
        try:
            action()
        finally:
            with self._lock:
                self.now -= amount


def test_concurrent_swaps_share_connection_limit_and_keep_table_pairs_consistent(
    spark, trial, monkeypatch
):
    original_save = DataFrameWriter.save
    tracker = PeakUsageTracker()
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: tracker.around(lambda: original_save(writer)),
    )

    def publish(row_count):
        db = database.Database(spark, trial.url, trial.options)
        name = f"set{row_count % 4}"
        db.replace_tables(
            {name: spark.range(row_count), f"{name}_lookup": spark.range(row_count)}
        )

    run_in_parallel(spark, *(partial(publish, row_count) for row_count in range(1, 11)))
    assert 1 < tracker.peak <= trial.connections
    assert len(list_table_names(trial)) == 8
    for index in range(4):
        row_count = trial.fetch(f"set{index}", "id").count()
        assert (
            row_count % 4 == index
            and trial.fetch(f"set{index}_lookup").count() == row_count
        )


def test_swap_rolls_back_and_retries_on_deadlock(spark, trial, monkeypatch):
    trial.replace_tables({"a": spark.range(1), "b": spark.range(1)})
    original_execute = database._execute
    failures = [make_sql_error(spark, "40001")]

    def deadlock_once_mid_swap(connection, sql):
        if sql.endswith('TO "b"') and failures:
            raise failures.pop()
        original_execute(connection, sql)

    monkeypatch.setattr(database, "_execute", deadlock_once_mid_swap)
    trial.replace_tables({"a": spark.range(2), "b": spark.range(3)})
    assert not failures and list_table_names(trial) == ["a", "b"]
    assert (trial.read("a").count(), trial.read("b").count()) == (2, 3)


@pytest.mark.parametrize("first_copies", [0, 2])
def test_retries_only_the_missing_or_duplicated_partition(
    spark, trial, monkeypatch, first_copies
):
    original_send = database.Database._send
    sent_ids = []

    def drop_or_duplicate_partition(self, partitions, partition_id, table):
        for _ in range(
            first_copies if partition_id == 3 and partition_id not in sent_ids else 1
        ):
            original_send(self, partitions, partition_id, table)
        sent_ids.append(partition_id)

    monkeypatch.setattr(database.Database, "_send", drop_or_duplicate_partition)
    facts = spark.range(50, numPartitions=5).selectExpr(
        "id div 2 AS id", "7 AS load_part"
    )
    trial.replace_tables({"facts": facts})
    assert sorted(sent_ids) == [0, 1, 2, 3, 3, 4]
    assert trial.read("facts").columns == facts.columns
    assert rows(trial.read("facts")) == rows(facts)


def test_late_commit_from_zombie_task_does_not_duplicate_rows(
    spark, trial, monkeypatch
):
    original_send = database.Database._send
    original_change = database.Database._change
    send_calls = []

    def send_and_record(self, partitions, partition_id, table):
        original_send(self, partitions, partition_id, table)
        send_calls.append((partitions, partition_id, table))

    def commit_duplicate_before_swap(self, statements):
        if len(send_calls) == 5:
            original_send(self, *send_calls[0])
        return original_change(self, statements)

    monkeypatch.setattr(database.Database, "_send", send_and_record)
    monkeypatch.setattr(database.Database, "_change", commit_duplicate_before_swap)
    facts = spark.range(50, numPartitions=5)
    trial.replace_tables({"facts": facts})
    assert rows(trial.read("facts")) == rows(facts)
    assert [partition_id for _, partition_id, _ in send_calls[5:]] == [send_calls[0][1]]


def test_swap_waits_for_in_flight_transaction(spark, trial, monkeypatch):
    original_send = database.Database._send
    inserted = threading.Event()
    stragglers = []

    def insert_with_delayed_commit(table):
        with trial._connection() as connection:
            database._execute(connection, f'INSERT INTO "{table}" VALUES (0, 0)')
            inserted.set()
            time.sleep(1)

    def send_with_straggler(self, partitions, partition_id, table):
        original_send(self, partitions, partition_id, table)
        if not stragglers:
            stragglers.append(
                threading.Thread(target=insert_with_delayed_commit, args=[table])
            )
            stragglers[0].start()
            assert inserted.wait(60)

    monkeypatch.setattr(database.Database, "_send", send_with_straggler)
    trial.replace_tables({"facts": spark.range(1, numPartitions=1)})
    stragglers[0].join()
    assert rows(trial.read("facts")) == [(0,)]


def test_check_connection_blocks_at_connection_limit(trial):
    check_thread = threading.Thread(target=trial.check_connection)
    with trial.budget.alone():
        check_thread.start()
        check_thread.join(0.5)
        assert check_thread.is_alive()
    check_thread.join()


def test_permanently_missing_partition_fails_load_and_drops_staging_table(
    spark, trial, monkeypatch
):
    monkeypatch.setattr(database.Database, "_send", lambda *_: None)
    with pytest.raises(database.LoadError):
        trial.replace_tables({"facts": spark.range(3)})
    assert list_table_names(trial) == []
