"""Streams give the batch answer whatever the batches, and across stops at awkward moments."""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kerbstone.sources.tables import read_stored_table
from kerbstone.streaming import records, totals
from kerbstone.streaming.runner import BATCH_BYTES_SETTING, INTERVAL_SETTING
from tests import made_up
from tests.comparing import assert_matches_sql, event_log, rows

MESSAGE_JOBS = [
    records.stream_clean_updates,
    records.stream_enrich_population,
    records.stream_outlier_alerts,
    totals.stream_daily_counts,
    totals.stream_dashboard_totals,
    totals.stream_upsert_latest,
]


@pytest.fixture(autouse=True)
def one_file_per_batch(configure):
    configure(BATCH_BYTES_SETTING, "1")
    configure("spark.sql.shuffle.partitions", "2")


def simulate_crash_before_commit(folder, batch_id):
    """Leave the stream as if it had stopped after writing its last batch but before noting that."""
    commits = Path(folder.path, "progress", "commits")
    assert max(int(path.name) for path in commits.glob("[0-9]*")) == batch_id
    (commits / str(batch_id)).unlink()
    (commits / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", MESSAGE_JOBS, ids=lambda job: job.__name__)
def test_messages_in_several_batches_with_a_restart(spark, tmp_path, folder, job):
    tables = made_up.make_edge_case_tables()
    messages = tables.pop("accident_updates")
    for name, table_rows in tables.items():
        made_up.write_file(tmp_path / f"{name}.parquet", name, table_rows)

    def deliver(number, batch):
        path = tmp_path / "accident_updates.parquet" / f"{number}.parquet"
        made_up.write_file(path, "accident_updates", batch)

    deliver(0, messages[:100])
    deliver(1, messages[100:200])
    assert_matches_sql(job(spark, str(tmp_path), folder.path), job, tmp_path)
    simulate_crash_before_commit(folder, 1)
    deliver(2, messages[200:] + messages[:20])
    assert_matches_sql(job(spark, str(tmp_path), folder.path), job, tmp_path)


def get_records_read_per_task(events):
    """For each task, the rows that it read from files and from a shuffle."""
    tasks = (
        json.loads(event)["Task Metrics"]
        for event in events
        if "ListenerTaskEnd" in event
    )
    return [
        (
            task["Input Metrics"]["Records Read"],
            task["Shuffle Read Metrics"]["Total Records Read"],
        )
        for task in tasks
    ]


def get_state_operators(events):
    *_, last = (json.loads(event) for event in events if "QueryProgressEvent" in event)
    return last["progress"]["stateOperators"]


def deliver_messages(tmp_path, name, messages):
    made_up.write_file(
        tmp_path / "accident_updates.parquet" / name, "accident_updates", messages
    )


def test_a_small_batch_touches_only_its_own_part_of_a_large_state(
    spark, tmp_path, folder
):
    job = totals.stream_dashboard_totals
    reports = [made_up.message(n, 1, accident_index=f"K{n}") for n in range(5000)]
    deliver_messages(tmp_path, "0.parquet", reports)
    job(spark, str(tmp_path), folder.path)
    withdrawals = [
        made_up.message(-n, 2, "withdrawal", accident_index=f"K{n}")
        for n in range(1, 11)
    ]
    deliver_messages(tmp_path, "1.parquet", withdrawals)
    with event_log(spark, tmp_path) as events:
        assert ("district", "Ashby", 4990) in rows(
            job(spark, str(tmp_path), folder.path)
        )
    assert sum(map(sum, get_records_read_per_task(events))) < 200
    (state,) = get_state_operators(events)
    assert (state["numRowsTotal"], state["numRowsUpdated"]) == (5000, 10)


def test_batches_that_start_at_the_same_clock_time_are_told_apart(
    spark, tmp_path, folder
):
    job = totals.stream_dashboard_totals
    offsets = Path(folder.path, "progress", "offsets")
    deliver_messages(tmp_path, "0.parquet", [made_up.message(2, 2, accident_index="K")])
    expected = rows(job(spark, str(tmp_path), folder.path))
    outdated = made_up.message(1, 1, "withdrawal", accident_index="K")
    deliver_messages(tmp_path, "1.parquet", [outdated])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(totals, "report_items", None)
        job(spark, str(tmp_path), folder.path)

    # The second line of a batch's plan holds its time. Sharing it is made up for the test.
    first, second = ((offsets / name).read_text().split("\n") for name in "01")
    (offsets / "1").write_text("\n".join([*first[:2], *second[2:]]))
    (offsets / ".1.crc").unlink(missing_ok=True)
    assert rows(job(spark, str(tmp_path), folder.path)) == expected


def test_a_file_beyond_the_batch_size_is_shared_among_tasks(spark, tmp_path, folder):
    reports = [made_up.message(n, 1, accident_index=f"K{n}") for n in range(2000)]
    deliver_messages(tmp_path, "0.parquet", reports)
    with event_log(spark, tmp_path) as events:
        totals.stream_dashboard_totals(spark, str(tmp_path), folder.path)
    assert max(shuffled for _, shuffled in get_records_read_per_task(events)) < 1600


@pytest.mark.parametrize(
    "job", [records.stream_clean_updates, totals.stream_dashboard_totals]
)
def test_a_flood_is_thinned_before_the_one_store_which_is_on_disk(
    spark, tmp_path, folder, job
):
    deliver_messages(tmp_path, "0.parquet", [made_up.message(1, 1)] * 30_000)
    with event_log(spark, tmp_path) as events:
        job(spark, str(tmp_path), folder.path)
    assert max(shuffled for _, shuffled in get_records_read_per_task(events)) < 10
    (state,) = get_state_operators(events)
    assert state["numRowsTotal"] == 1
    assert "rocksdbGetCount" in state["customMetrics"]


def test_csv_files_are_stored_once_across_a_restart(spark, tmp_path, folder):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    line = made_up.to_csv_line(made_up.record())

    def ingest():
        return rows(
            records.stream_csv_ingest(spark, str(tmp_path), folder.path, str(inbox))
        )

    # The cut-off line is made up for the test.
    (inbox / "a.csv").write_text(f'{line}\n"cut off\n{line}\n')
    assert ingest() == [("a.csv", 2, 1, 1)]
    simulate_crash_before_commit(folder, 0)
    (inbox / "b.csv").write_text(f"accident_index\n\n{line}")
    assert ingest() == [("a.csv", 2, 1, 1), ("b.csv", 1, 0, 1)]
    quarantined = read_stored_table(folder / "records").where("status = 'quarantined'")
    assert rows(quarantined.select("file_name", "line_text", "reason")) == [
        ("a.csv", '"cut off', "open_quote")
    ]


def test_with_an_interval_a_stream_runs_until_it_is_stopped(
    spark, tmp_path, folder, configure
):
    configure(INTERVAL_SETTING, "100 milliseconds")
    inbox = tmp_path / "accident_updates.parquet"
    inbox.mkdir()
    with ThreadPoolExecutor() as pool:
        counts = pool.submit(
            totals.stream_daily_counts, spark, str(tmp_path), folder.path
        )
        while not (spark.streams.active or counts.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            made_up.write_file(
                inbox / "_draft", "accident_updates", [made_up.message(1, 2)]
            )
            (inbox / "_draft").rename(inbox / "1.parquet")
            while not any(
                progress["numInputRows"] for progress in query.recentProgress
            ):
                query.processAllAvailable()
        finally:
            query.stop()
    assert rows(counts.result()) == [(date(2005, 1, 2), "North", 1, 1, 0, 0, 1)]
