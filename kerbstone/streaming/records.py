"""Streaming jobs that validate or enrich each incoming record and append it to a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.jobs import job
from kerbstone.operators.matching import NameMatcher
from kerbstone.operators.outliers import find_violations, sigma_cutoff
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.operators.statistics import (
    FittedStatistics,
    summarize_histogram,
    histogram,
)
from kerbstone.plans.cleaning import normalize_records, with_drop_reason
from kerbstone.plans.messages import IS_RECORD
from kerbstone.plans.places import (
    NAME_TOKENS,
    NameAliases,
    load_census_entries,
    with_district,
)
from kerbstone.schema import COUNT_COLUMNS, DISTRICT, KEY, RECORD_COLUMNS, RECORD_SCHEMA
from kerbstone.sources import deliveries
from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import (
    REASON,
    read_stored_table,
    read_table,
    store,
    load_or_compute,
)
from kerbstone.streaming import runner
from kerbstone.workspace import checkpoint, resolve_output_folder


@job
def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest the records of each CSV delivery exactly once and return row counts per file.

    Reads new files from ``csv_dir`` if given. Otherwise, replays the lines archived since the last
    run over several micro-batches. Records are written to ``records`` as strings, and malformed
    lines are quarantined.
    """
    folder = resolve_output_folder(spark, out_dir)
    if csv_dir:
        input_folder = Folder(spark, csv_dir)
        reader = runner.create_file_stream_reader(spark)
    else:
        input_folder = folder / "inbox"
        deliveries.restore_new_lines(
            read_table(spark, data_dir, "accident_csv_lines"), input_folder
        )
        reader = runner.create_file_stream_reader(
            spark, at_most_bytes=input_folder.size() // 2
        )
    records = deliveries.text_records(
        deliveries.read_lines(reader, input_folder), RECORD_SCHEMA
    )
    is_valid = F.col(REASON).isNull()
    return (
        runner.append_with_quarantine(records, folder, "records")
        .rows.groupBy("file_name")
        .agg(
            F.count_if(is_valid).alias("stored_rows"),
            F.count_if(~is_valid).alias("quarantined_rows"),
            F.count_distinct(F.when(is_valid, F.nullif(KEY, F.lit("")))).alias(
                "distinct_keys"
            ),
        )
    )


@job
def stream_clean_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming reports and corrections and apply the batch job's cleaning rules.

    Missing values are not imputed. Records are written to ``records``; invalid ones are quarantined.
    """
    messages = runner.deduplicate_stream(
        runner.read_message_stream(spark, data_dir).where(IS_RECORD)
    )
    cleaned = with_drop_reason(normalize_records(messages))
    table = runner.append_with_quarantine(
        cleaned, resolve_output_folder(spark, out_dir), "records"
    )
    return table.accepted.select("update_id", *RECORD_COLUMNS)


@job
def stream_enrich_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each report and correction with the census population of its district.

    Each micro-batch matches its distinct districts by exact name, then by substring. It overwrites
    its own partition of ``enriched``, so replaying a batch after a restart is idempotent.
    """
    aliases = NameAliases.read(spark, data_dir)
    matcher = NameMatcher.of(load_census_entries(spark, data_dir, aliases), NAME_TOKENS)
    folder = resolve_output_folder(spark, out_dir)
    table_folder = folder / "enriched"

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        district_df = with_district(checkpoint(batch_df), aliases).drop(DISTRICT)
        matches = matcher.match(district_df.select("district").distinct(), "district")
        populations = materialize_side_table(
            matches.select("district", "match_kind", "entry.population")
        )
        enriched = populations.join_to(district_df, ["district"]).fillna(
            {"match_kind": "none"}
        )
        store(enriched, table_folder / f"batch={batch_id}")

    messages = (
        runner.read_message_stream(spark, data_dir)
        .where(IS_RECORD)
        .select("update_id", DISTRICT)
    )
    table_folder.create()
    runner.run(
        runner.deduplicate_stream(messages).writeStream.foreachBatch(enrich_batch),
        folder,
    )
    schema = "update_id BIGINT, district STRING, match_kind STRING, population BIGINT"
    return read_stored_table(table_folder, schema).drop("batch")


@job
def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each vehicle or casualty count that is an outlier against historical data.

    The cutoff is the historical mean plus three standard deviations. The first run saves it to
    ``cutoffs`` and later runs reuse it, so it stays fixed. Alerts are appended to ``alerts``.
    """
    folder = resolve_output_folder(spark, out_dir)

    def fit_cutoffs() -> DataFrame:
        stats = summarize_histogram(
            histogram(read_table(spark, data_dir, "accidents"), COUNT_COLUMNS), {}
        )
        cutoff = sigma_cutoff(F.struct("mean", "deviation"))
        return stats.select("column_name", cutoff.alias("cutoff"))

    def check_cutoff(value: Column, column_stats: Column) -> Column:
        return F.when(value > column_stats["cutoff"], column_stats)

    cutoffs = FittedStatistics(
        materialize_side_table(load_or_compute(fit_cutoffs, folder / "cutoffs"))
    )
    messages = runner.read_message_stream(spark, data_dir).where(IS_RECORD)
    alerts = find_violations(
        messages, ["update_id", KEY], COUNT_COLUMNS, cutoffs, check_cutoff
    )
    # Deduplicate last, so the state store holds only the few messages that trigger an alert.
    key_columns = ["update_id", "column_name"]
    unique_alerts = runner.deduplicate_stream(
        alerts.select(*key_columns, KEY, "observed", "cutoff"), key_columns
    )
    return runner.append_to_table(unique_alerts, folder, "alerts")
