"""Tests that concurrent runs write each output exactly once and that stale leases expire."""

from __future__ import annotations

import multiprocessing
import threading
import time
from functools import partial
from pathlib import Path

import pytest
from kerbstone.session import build_session
from kerbstone.sources.csv_files import read_csv, write_csv_if_absent
from kerbstone.sources.folders import Folder
from kerbstone.sources.write_once import LEASE_SECONDS_SETTING, Lease, write_once
from kerbstone.workspace import run_in_parallel
from tests.comparing import rows


def run_concurrently(spark, num_threads, run):
    barrier = threading.Barrier(num_threads)

    def run_after_barrier(thread_index):
        barrier.wait()
        return run(thread_index)

    return run_in_parallel(
        spark, *(partial(run_after_barrier, i) for i in range(num_threads))
    )


def make_tagged_writer(run, before_commit=lambda: None):
    """Return a write callback that creates a marker file named after the run in each output."""

    def write(names, staging_folder):
        for name in names:
            (staging_folder / name).touch(run)
        before_commit()

    return write


def read_writer_tags(folder, name):
    return [path.name for path in Path(folder.path, name).rglob("[a-z]*")]


def run_as_application(run, path, names, start, results):
    """Try to write each output from a separate Spark application, synchronised on a barrier."""
    with build_session("local[1]", {"spark.ui.enabled": "false"}) as spark:
        written = []
        for name in names:
            start.wait(120)
            written += write_once(Folder(spark, path), [name], make_tagged_writer(run))
    results.put([(name, run) for name in written])


def test_exactly_one_concurrent_commit_succeeds_per_name(spark, folder):
    def try_commit(name, writer_id):
        try:
            folder.add_json(name, writer_id)
        except FileExistsError:
            return False
        return True

    for name in map(str, range(15)):
        outcomes = run_concurrently(spark, 8, partial(try_commit, name))
        assert outcomes.count(True) == 1 and folder.read_json(name) == outcomes.index(
            True
        )
    assert len(list(Path(folder.path).iterdir())) == 15


def test_concurrent_exports_write_exactly_once(spark, folder):
    def export(writer_id):
        return write_csv_if_absent(
            spark.range(40).selectExpr(f"{writer_id} AS run"), folder
        )

    outcomes = run_concurrently(spark, 6, export)
    assert outcomes.count(True) == 1
    assert rows(read_csv(folder, "run INT")) == [(outcomes.index(True),)] * 40


def test_concurrent_applications_write_each_output_exactly_once(folder):
    context = multiprocessing.get_context("spawn")
    names = [f"y{n:02d}" for n in range(20)]
    barrier = context.Barrier(3)
    results = context.Queue()
    processes = [
        context.Process(
            target=run_as_application, args=(run, folder.path, names, barrier, results)
        )
        for run in ("first", "second", "third")
    ]
    for process in processes:
        process.start()
    written = sorted(pair for _ in processes for pair in results.get(timeout=180))
    for process in processes:
        process.join()
    assert [name for name, _ in written] == names
    for name, run in written:
        assert read_writer_tags(folder, name) == [run]


def test_slow_run_keeps_lease_while_another_run_writes_remaining_outputs(
    folder, configure
):
    configure(LEASE_SECONDS_SETTING, "1.5")

    def run_second_writer():
        time.sleep(2)
        assert write_once(folder, ["x", "y"], make_tagged_writer("fast")) == ["y"]

    assert write_once(folder, ["x"], make_tagged_writer("slow", run_second_writer)) == [
        "x"
    ]
    assert (read_writer_tags(folder, "x"), read_writer_tags(folder, "y")) == (
        ["slow"],
        ["fast"],
    )


def test_expired_lease_can_be_reacquired(folder):
    assert Lease.take(folder / "held", 600) and Lease.take(folder / "lapsed", 0)
    assert write_once(folder, ["held", "lapsed"], make_tagged_writer("later")) == [
        "lapsed"
    ]


def test_stalled_run_cannot_overwrite_output_after_losing_lease(
    folder, configure, monkeypatch
):
    configure(LEASE_SECONDS_SETTING, "0.05")
    monkeypatch.setattr(Lease, "renew", lambda _: None)

    def write_after_lease_expiry():
        time.sleep(0.1)
        assert write_once(folder, ["x"], make_tagged_writer("second")) == ["x"]

    assert (
        write_once(
            folder, ["x"], make_tagged_writer("frozen", write_after_lease_expiry)
        )
        == []
    )
    assert read_writer_tags(folder, "x") == ["second"]


def test_failed_run_leaves_no_output_and_releases_lease(folder):
    with pytest.raises(ZeroDivisionError):
        write_once(folder, ["x"], make_tagged_writer("failing", lambda: 1 / 0))
    assert [path.name for path in Path(folder.path).iterdir()] == ["_claims"]
    assert write_once(folder, ["x"], make_tagged_writer("next")) == ["x"]
