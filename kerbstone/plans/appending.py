"""Incrementally append new reports to a stored feature table, using its saved feature model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.columns import as_column, fingerprint
from kerbstone.jobs import job
from kerbstone.operators.duplicates import keep_first
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.plans.places import NameAliases
from kerbstone.plans.preparation import (
    COMPARED_COLUMNS,
    FeatureModel,
    Prepared,
    prepare_unless_stored,
    stored_parts,
)
from kerbstone.schema import RECORD_COLUMNS, ROW_ORDER
from kerbstone.sources.csv_files import write_csv
from kerbstone.sources.fingerprint_index import FingerprintIndex
from kerbstone.sources.tables import read_table, store
from kerbstone.sources.versions import VersionedOutput
from kerbstone.workspace import checkpoint, run_in_parallel, resolve_output_folder

REPORT_ID = "update_id"


def open_feature_table(versions: VersionedOutput) -> Prepared:
    """Load the current feature table, including all appended rows.

    Rows from the initial load have a ``source_ref``; appended reports have an ``update_id`` instead.
    """
    base_part, *appended_parts = stored_parts(versions.current())
    prepared = Prepared.load(versions.root / base_part)
    features_df = prepared.rows.withColumn(REPORT_ID, F.lit(None).cast("long"))
    if appended_parts:
        paths = [(versions.root / name / "features").path for name in appended_parts]
        features_df = features_df.union(
            features_df.sparkSession.read.schema(features_df.schema).parquet(*paths)
        )
    return replace(prepared, rows=features_df)


def append_reports(
    versions: VersionedOutput, reports_df: DataFrame, aliases: NameAliases
) -> None:
    """Transform reports with the table's saved model and append those not already present.

    The new version contains only the appended rows, as ``features`` and ``features_csv``, and
    references the versions it extends. Existing files are not modified, and nothing is appended if
    there are no new rows. Extra table columns that are missing from the reports are set to null.

    Deduplication uses a fingerprint index of the stored rows and appended IDs instead of scanning
    the table. The first call builds the index, and each version extends it in the same commit.
    """
    _ensure_fingerprint_index(versions)
    current_version = versions.current()
    index = FingerprintIndex.open(versions.root, current_version.notes["index"])
    parts = stored_parts(current_version)
    table = Prepared.load(versions.root / parts[0])
    model = FeatureModel.load(versions.root / parts[0], table.scope)
    extra_columns = (
        (as_column(name) if name in reports_df.columns else F.lit(None))
        .cast(table.rows.schema[stored_name].dataType)
        .alias(name)
        for name, stored_name in zip(table.extras.names, table.extras.stored_names)
    )
    records_df = reports_df.select(
        F.col(REPORT_ID).alias(ROW_ORDER), *RECORD_COLUMNS, *extra_columns
    )
    features_df = model.transform(
        table.extras.normalize(records_df), aliases, table.extras.stored_names
    )
    # Labels without a one-hot column must set no indicator, and so compare equal in deduplication.
    features_df = model.without_unlisted_labels(features_df)

    features_df = keep_first(
        features_df, _dedup_columns(table), [ROW_ORDER], costly=True
    )
    features_df = features_df.withColumns(
        {ROW_ORDER: F.lit(None).cast("long"), REPORT_ID: F.col(ROW_ORDER)}
    )
    features_df = checkpoint(
        features_df.withColumn("_fingerprints", _fingerprints(features_df, table))
    )
    fingerprints_df = features_df.select(
        REPORT_ID, F.explode("_fingerprints").alias("fingerprint")
    )
    existing_fingerprints = materialize_side_table(
        index.known(fingerprints_df.select("fingerprint"))
    )
    duplicate_ids = materialize_side_table(
        existing_fingerprints.join_to(fingerprints_df, ["fingerprint"], "semi").select(
            REPORT_ID
        )
    )
    new_df = checkpoint(duplicate_ids.join_to(features_df, [REPORT_ID], "anti"))
    if new_df.isEmpty():
        return
    increment = replace(table, rows=new_df.select(*table.rows.columns, REPORT_ID))
    new_fingerprints_df = new_df.select(F.explode("_fingerprints").alias("fingerprint"))
    with versions.publish(after=current_version, continues=parts) as version:
        updated_index, *_ = run_in_parallel(
            new_df.sparkSession,
            lambda: index.extended(new_fingerprints_df, f"{version.name}/fingerprints"),
            lambda: store(increment.rows, version.folder / "features"),
            lambda: write_csv(
                increment.wide(), version.folder / "features_csv", table.scope
            ),
        )
        version.notes["index"] = updated_index.segments


def _ensure_fingerprint_index(versions: VersionedOutput) -> None:
    """Build the fingerprint index if it is missing, and publish it as a version with no rows."""
    current_version = versions.current()
    if "index" in current_version.notes:
        return
    table = open_feature_table(versions)
    fingerprints_df = table.rows.select(
        F.explode(_fingerprints(table.rows, table)).alias("fingerprint")
    )
    with versions.publish(
        after=current_version, continues=stored_parts(current_version)
    ) as version:
        empty_index = FingerprintIndex(versions.root)
        index = empty_index.extended(
            checkpoint(fingerprints_df), f"{version.name}/fingerprints"
        )
        store(table.rows.limit(0), version.folder / "features")
        version.notes["index"] = index.segments


def _dedup_columns(table: Prepared) -> list[str]:
    return [*table.scope, *COMPARED_COLUMNS, *table.extras.compared]


def _fingerprints(df: DataFrame, table: Prepared) -> Column:
    """Return an array of fingerprints: one for the dedup columns and one for the report ID, if set."""
    id_fingerprint = F.when(F.col(REPORT_ID).isNotNull(), fingerprint(df, [REPORT_ID]))
    return F.array_compact(
        F.array(fingerprint(df, _dedup_columns(table)), id_fingerprint)
    )


@job
def append_prepared_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new reports to the feature table in ``prepared`` and return all appended reports.

    The job is idempotent. The model is not refitted, so the schema, encodings, scaling and existing
    rows are unchanged. Historical data is read only if the output folder has no feature table yet.
    ``out_dir`` may be the output folder of ``prepare_accidents``.
    """
    versions = VersionedOutput(resolve_output_folder(spark, out_dir) / "prepared")
    aliases = NameAliases.read(spark, data_dir)
    updates_df = read_table(spark, data_dir, "accident_updates", keep_others=True)
    prepare_unless_stored(versions, data_dir, aliases)
    append_reports(versions, updates_df.where("change_type = 'report'"), aliases)
    return (
        open_feature_table(versions)
        .packed(REPORT_ID)
        .where(F.col(REPORT_ID).isNotNull())
    )
