"""Streaming jobs that update a table of latest states or running totals after each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from kerbstone.functions.columns import sum_or_zero
from kerbstone.functions.dates import parse_date
from kerbstone.functions.text import without_marker
from kerbstone.jobs import job
from kerbstone.plans.dashboard import LABELLED_REPORTS, TOP_DISTRICTS, report_items
from kerbstone.plans.messages import IS_RECORD, MESSAGE_COLUMNS, MESSAGE_ORDER
from kerbstone.schema import CASUALTIES, DISTRICT, FORCE, KEY, NULL_GROUP_LABEL
from kerbstone.sources.keyed_table import KeyedTable
from kerbstone.sources.tables import empty_table, read_stored_table, store
from kerbstone.sources.versions import VersionedOutput
from kerbstone.streaming import runner
from kerbstone.workspace import resolve_output_folder

LATE_AFTER_DAYS = 7

_REPORT_SCHEMA = "report STRING, item STRING, amount BIGINT"
_TOTALS_SCHEMA = f"{_REPORT_SCHEMA}, records BIGINT"


@job
def stream_upsert_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each accident's latest message into ``accidents``, regardless of arrival order.

    A withdrawn accident keeps its row as a tombstone, so an older message cannot restore it. The
    table stores full records; the returned DataFrame is a summary of them.
    """
    messages = runner.read_message_stream(spark, data_dir).where(F.col(KEY).isNotNull())
    message_struct = F.struct(*(name for name in messages.columns if name != KEY))
    states = (
        runner.deduplicate_stream(messages)
        .groupBy(KEY)
        .agg(
            F.max_by(message_struct, F.struct(*MESSAGE_ORDER)).alias("latest"),
            F.count("*").alias("messages"),
        )
        .select(KEY, "latest.*", "messages")
    )
    folder = resolve_output_folder(spark, out_dir)
    table = KeyedTable(folder / "accidents", [KEY], states.schema)
    runner.update_table(states, folder, table.folder, table.update)
    return table.read().selectExpr(
        KEY,
        "update_id",
        f"NOT ({IS_RECORD}) AS withdrawn",
        "accident_severity",
        CASUALTIES,
        DISTRICT,
        "messages",
    )


@job
def stream_daily_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count messages, and reports over a week late, per police force and day of receipt.

    A message counts towards its ``received_at`` date no matter when it is processed. Each
    micro-batch upserts the days it changed into ``daily_counts``.
    """
    received_day = F.col("received_at").cast("date")
    delay_days = F.datediff(received_day, parse_date("accident_date"))
    messages = runner.read_message_stream(spark, data_dir).select(
        "update_id",
        "change_type",
        received_day.alias("received_day"),
        F.coalesce(FORCE, F.lit(NULL_GROUP_LABEL)).alias(FORCE),
        (delay_days > LATE_AFTER_DAYS).alias("late"),
    )
    key_columns = ["received_day", FORCE]
    counts = (
        runner.deduplicate_stream(messages)
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(change_type = 'report') AS reports"),
            F.expr("count_if(change_type = 'correction') AS corrections"),
            F.expr("count_if(change_type = 'withdrawal') AS withdrawals"),
            F.expr("count_if(change_type = 'report' AND late) AS late_reports"),
        )
    )
    folder = resolve_output_folder(spark, out_dir)
    table = KeyedTable(folder / "daily_counts", key_columns, counts.schema)
    runner.update_table(counts, folder, table.folder, table.update)
    return table.read()


@job
def stream_dashboard_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain the five dashboard reports from the message stream.

    Each micro-batch retracts corrected or withdrawn records and adds the new ones, touching only
    the state of the accidents in that batch. The running totals and the reports are committed
    atomically as one version of ``dashboard``.
    """
    report_columns = (
        *LABELLED_REPORTS.values(),
        "accident_date",
        "accident_time",
        CASUALTIES,
    )
    states = _track_latest_two_messages(
        runner.read_message_stream(spark, data_dir), report_columns
    )
    folder = resolve_output_folder(spark, out_dir)
    dashboard = VersionedOutput(folder / "dashboard")
    runner.update_table(
        states, folder, dashboard.root, partial(_refresh_dashboard, dashboard)
    )
    return _read_current_table(dashboard, "reports", _REPORT_SCHEMA)


def _track_latest_two_messages(
    messages: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Collect each accident's two ``latest`` messages, each with the ID of the batch that added it."""
    keyed_messages = messages.where(F.col(KEY).isNotNull()).select(
        KEY, *MESSAGE_COLUMNS, *columns
    )
    message_struct = F.struct(*MESSAGE_ORDER, "batch_id", "change_type", *columns)
    # This is Spark's only top-k aggregate; the public collect_list would keep every message in state.
    latest_two = InternalFunction.collect_top_k(message_struct, 2, False).alias(
        "latest"
    )
    return (
        runner.get_latest_per_batch(keyed_messages, [KEY], MESSAGE_ORDER)
        .groupBy(KEY)
        .agg(latest_two)
    )


def _compute_signed_deltas(states: DataFrame, batch_id: int) -> DataFrame:
    """Return newly current records with ``sign`` 1 and the records they supersede with -1.

    A micro-batch adds at most one message to an accident's state. If that message is now the
    latest, the other one must be the previously current message.
    """
    return (
        states.where(F.col("latest")[0]["batch_id"] == batch_id)
        .select(F.posexplode("latest").alias("age", "message"))
        .selectExpr("if(age = 0, 1, -1) AS sign", "message.*")
        .where(IS_RECORD)
    )


def _refresh_dashboard(
    dashboard: VersionedOutput, states: DataFrame, batch_id: int
) -> None:
    record_deltas = _compute_signed_deltas(states, batch_id)
    item_deltas = report_items(record_deltas, without_marker, "string").selectExpr(
        "report", "item", "sign * bigint(amount) AS amount", "bigint(sign) AS records"
    )
    totals = (
        item_deltas.union(_read_current_table(dashboard, "totals", _TOTALS_SCHEMA))
        .groupBy("report", "item")
        .agg(sum_or_zero("amount").alias("amount"), F.sum("records").alias("records"))
        .where("records > 0")
    )
    with dashboard.publish(batch_id=batch_id) as version:
        items = store(totals, version.folder / "totals").drop("records")
        districts = items.where("report = 'district'").orderBy(F.desc("amount"), "item")
        reports = items.where("report <> 'district'").union(
            districts.limit(TOP_DISTRICTS)
        )
        store(reports, version.folder / "reports")


def _read_current_table(
    dashboard: VersionedOutput, name: str, schema: str
) -> DataFrame:
    """Read a table from the latest version, or return an empty one before the first commit."""
    version = dashboard.latest()
    if version is None:
        return empty_table(dashboard.root.spark, schema)
    return read_stored_table(version.folder / name, schema)
