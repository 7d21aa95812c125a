"""Helpers for running the jobs' reference SQL in DuckDB and comparing tables ignoring row order."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbstone.jobs import Job


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            path_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path_glob}')"
            )
        return pa.table(connection.sql(sql))


def get_job_sql(job: Job) -> str | None:
    """Return a job's reference SQL from its companion ``_sql`` module, if that module exists."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper())
        if find_spec(module_name)
        else None
    )


def assert_matches_sql(result: DataFrame, job: Job, data_dir: str | Path) -> None:
    assert_tables_equal(result.toArrow(), run_sql(get_job_sql(job), data_dir))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


@contextmanager
def event_log(spark: SparkSession, folder: Path) -> Iterator[list[str]]:
    """Capture Spark's JSON events and plans for a block. The yielded list is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events += (folder / "events").read_text().split("\n")[:-1]


def sum_task_metric(events: list[str], metric_group: str, metric_name: str) -> int:
    """Sum a metric over all tasks in an ``event_log``."""
    tasks = (json.loads(event) for event in events if '"SparkListenerTaskEnd"' in event)
    return sum(
        task["Task Metrics"][metric_group][metric_name]
        for task in tasks
        if "Task Metrics" in task
    )


def count_shuffled_rows(events: list[str]) -> int:
    return sum_task_metric(events, "Shuffle Write Metrics", "Shuffle Records Written")


def count_shuffled_bytes(events: list[str]) -> int:
    return sum_task_metric(events, "Shuffle Write Metrics", "Shuffle Bytes Written")


def get_metric_accumulator_ids(
    events: list[str], operator_name: str, metric_name: str
) -> set[int]:
    """Return the accumulator IDs of a metric across all plan operators with the given name."""

    def iter_accumulator_ids(node: dict) -> Iterator[int]:
        if node["nodeName"] == operator_name:
            yield from (
                metric["accumulatorId"]
                for metric in node["metrics"]
                if metric["name"] == metric_name
            )
        for child in node["children"]:
            yield from iter_accumulator_ids(child)

    plans = (
        json.loads(event)["sparkPlanInfo"]
        for event in events
        if '"sparkPlanInfo"' in event
    )
    return {acc_id for plan in plans for acc_id in iter_accumulator_ids(plan)}


def get_max_broadcast_rows(events: list[str]) -> int:
    """Return the row count of the largest broadcast in an ``event_log``."""
    acc_ids = get_metric_accumulator_ids(
        events, "BroadcastExchange", "number of output rows"
    )
    update_lists = (
        json.loads(event)["accumUpdates"]
        for event in events
        if "DriverAccumUpd" in event
    )
    return max(
        (n for updates in update_lists for acc_id, n in updates if acc_id in acc_ids),
        default=0,
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every path under ``folder``, which must not be empty."""
    mtimes = {path: path.stat().st_mtime_ns for path in folder.rglob("*")}
    assert mtimes
    return mtimes


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing doubles with a 1e-9 tolerance."""
    schemas = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert (
        schemas[0] == schemas[1]
    ), f"columns differ: {set(schemas[0]) ^ set(schemas[1])}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_same, got, wanted)
        ), f"{got} should be {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares doubles last, so rounding errors do not change row order."""
    non_float_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_float_key + [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _same(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
