"""Jobs that maintain the stored accident history and its aggregates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.columns import sum_or_zero
from kerbstone.functions.dates import parse_date
from kerbstone.functions.text import is_missing_marker
from kerbstone.jobs import job
from kerbstone.operators.cleaning import nan_to_null, replace_values
from kerbstone.operators.encoding import decode_labels
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.plans.messages import (
    IS_RECORD,
    MESSAGE_COLUMNS,
    effective_changes,
    signed_records,
    starting_states,
)
from kerbstone.plans.places import NameAliases
from kerbstone.schema import CASUALTIES, DISTRICT, KEY, RECORD_COLUMNS, YEAR
from kerbstone.sources.folders import Folder
from kerbstone.sources.keyed_table import KeyedTable
from kerbstone.sources.partitioned_table import PartitionedTable
from kerbstone.sources.tables import read_stored_table, read_table, store
from kerbstone.workspace import run_in_parallel, resolve_output_folder

log = logging.getLogger(__name__)

UNKNOWN_YEAR = 0


def merge_change_events(table: KeyedTable, events: DataFrame) -> dict[str, int]:
    """Merge change events into a state table; return the inserted, replaced and deleted counts."""
    changes = effective_changes(table.read().select(KEY, *MESSAGE_COLUMNS), events)
    existed = "previous IS NOT NULL AND NOT previous.change_type <=> 'withdrawal'"
    counts = changes.agg(
        F.expr(f"count_if({IS_RECORD} AND NOT ({existed})) AS inserted"),
        F.expr(f"count_if({IS_RECORD} AND {existed}) AS replaced"),
        F.expr(f"count_if(NOT ({IS_RECORD}) AND {existed}) AS deleted"),
    ).first()
    table.update(changes, **counts.asDict())
    log.info("Merged messages: %d inserted, %d replaced, %d deleted", *counts)
    return counts.asDict()


@job
def upsert_accident_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge reports, corrections and withdrawals into one current record per accident.

    The ``accidents`` table in ``out_dir`` is initialized with the first record per key. Later runs
    only append their changes, recording the counts in the commit metadata. Rows with a null key
    are written to ``quarantine``.
    """
    accidents = nan_to_null(read_table(spark, data_dir, "accidents"))
    events = nan_to_null(read_table(spark, data_dir, "accident_updates"))
    folder = resolve_output_folder(spark, out_dir)
    initial_state = starting_states(
        accidents, [name for name in RECORD_COLUMNS if name != KEY]
    )
    table = KeyedTable(folder / "accidents", [KEY], initial_state.schema)

    def merge_updates() -> None:
        if table.latest() is None:
            table.update(initial_state)
        merge_change_events(table, events)

    has_null_key = F.col(KEY).isNull()
    run_in_parallel(
        spark,
        merge_updates,
        lambda: store(accidents.where(has_null_key), folder / "quarantine/accidents"),
        lambda: store(events.where(has_null_key), folder / "quarantine/messages"),
    )
    return table.read().where(IS_RECORD).select(*RECORD_COLUMNS, "update_id")


def _aggregate_district_totals(deltas: DataFrame) -> DataFrame:
    return (
        deltas.where("district IS NOT NULL")
        .groupBy("district")
        .agg(
            F.sum("accidents").alias("accidents"),
            sum_or_zero("casualties").alias("casualties"),
        )
        .where("accidents > 0")
    )


def _district_deltas(signed_df: DataFrame) -> DataFrame:
    return signed_df.selectExpr(
        f"{DISTRICT} AS district",
        "bigint(sign) AS accidents",
        f"bigint(sign) * {CASUALTIES} AS casualties",
    )


@job
def refresh_district_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored accident and casualty totals per district; return the old and new values.

    The refresh is incremental: each change retracts the record it replaces and adds the new one.
    Totals and state are committed atomically to ``districts``, so no event is applied twice.
    """
    initial_state = starting_states(
        read_table(spark, data_dir, "accidents"), [DISTRICT, CASUALTIES]
    )
    table = KeyedTable(
        resolve_output_folder(spark, out_dir) / "districts", [KEY], initial_state.schema
    )
    if table.latest() is None:
        with table.updating(initial_state) as version:
            inserts = read_stored_table(
                version.folder / "rows", initial_state.schema
            ).withColumn("sign", F.lit(1))
            store(
                _aggregate_district_totals(_district_deltas(inserts)),
                version.folder / "totals",
            )

    totals_before = read_stored_table(table.latest().folder / "totals")
    events = read_table(spark, data_dir, "accident_updates").select(
        *initial_state.columns
    )
    changes = effective_changes(table.read(), events)
    with table.updating(changes) as version:
        refreshed_totals = _aggregate_district_totals(
            totals_before.union(_district_deltas(signed_records(changes)))
        )
        totals_after = store(refreshed_totals, version.folder / "totals")

    joined_df = totals_before.alias("before").join(
        totals_after.alias("after"), "district", "full"
    )
    return joined_df.selectExpr(
        "district",
        *(
            f"coalesce({snapshot}.{metric}, 0) AS {metric}_{snapshot}"
            for metric in ("accidents", "casualties")
            for snapshot in ("before", "after")
        ),
    )


@job
def combine_archive_and_current(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the coded archive and the raw files together by district and calendar year.

    Writes the result to ``history``. Both inputs are aggregated before resolving district names.
    """

    def aggregate_by_district_year(table_name: str) -> DataFrame:
        year = F.year(parse_date("accident_date")).alias("calendar_year")
        grouped = read_table(spark, data_dir, table_name).groupBy(DISTRICT, year)
        return grouped.agg(
            F.count("*").alias(table_name), F.sum(CASUALTIES).alias("casualties")
        )

    lookup = materialize_side_table(read_table(spark, data_dir, "code_labels"))
    archive = decode_labels(
        aggregate_by_district_year("coded_accidents"), [DISTRICT], lookup
    )
    aliases = NameAliases.read(spark, data_dir).for_accidents
    current = replace_values(
        aggregate_by_district_year("accidents"), [DISTRICT], aliases
    )
    history = (
        archive.unionByName(current, allowMissingColumns=True)
        .where(~is_missing_marker(DISTRICT))
        .groupBy(F.col(DISTRICT).alias("district"), "calendar_year")
        .agg(
            sum_or_zero("coded_accidents").alias("archive_rows"),
            sum_or_zero("accidents").alias("current_rows"),
            sum_or_zero("casualties").alias("casualties"),
        )
        .dropna()
    )
    return store(history, resolve_output_folder(spark, out_dir) / "history")


def with_file_year(accidents: DataFrame) -> DataFrame:
    """Fill null years with ``UNKNOWN_YEAR``, the partition value for those records."""
    return accidents.fillna({YEAR: UNKNOWN_YEAR})


def write_partitioned_by_year(accidents: DataFrame, folder: Folder) -> PartitionedTable:
    """Write records partitioned by file year, overwriting only the partitions in the input."""
    table = PartitionedTable(folder, YEAR, accidents.schema)
    table.replace_partitions(with_file_year(accidents))
    return table


def summarize_years(table: PartitionedTable) -> DataFrame:
    """Return the row count, distinct key count and total casualties for each year partition."""
    return (
        table.read()
        .groupBy(YEAR)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(KEY).alias("distinct_keys"),
            sum_or_zero(CASUALTIES).alias("casualties"),
        )
    )


@job
def load_yearly_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new or corrected yearly files into ``accidents_by_year``, and summarize every year.

    Each year in the input fully overwrites its partition. Other partitions are left unchanged.
    """
    folder = resolve_output_folder(spark, out_dir) / "accidents_by_year"
    return summarize_years(
        write_partitioned_by_year(read_table(spark, data_dir, "accidents"), folder)
    )
