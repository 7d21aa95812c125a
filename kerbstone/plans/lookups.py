"""Jobs that build, apply and maintain the code-to-label lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.text import is_missing_marker
from kerbstone.jobs import job
from kerbstone.operators import encoding
from kerbstone.operators.cleaning import null_containing, replace_values
from kerbstone.operators.counting import value_counts
from kerbstone.operators.ranking import with_running_totals
from kerbstone.operators.scaling import fit_min_max, minmax_scale
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.operators.statistics import FittedStatistics
from kerbstone.plans.messages import distinct_records
from kerbstone.plans.places import NameAliases
from kerbstone.schema import (
    AUTHORITY_COLUMNS,
    CODED_COLUMNS,
    KEY,
    ROW_ORDER,
    SCALED_COLUMNS,
    YEAR,
)
from kerbstone.sources.csv_files import read_lookups, write_csv, write_lookups
from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import read_table, store, load_or_compute
from kerbstone.sources.versions import VersionedOutput
from kerbstone.workspace import checkpoint, run_in_parallel, resolve_output_folder


def standard_labels(records: DataFrame, aliases: NameAliases) -> DataFrame:
    """Null out missing-value markers and standardize place names to match the saved lookup."""
    cleaned_df = null_containing(records, CODED_COLUMNS)
    return replace_values(cleaned_df, AUTHORITY_COLUMNS, aliases.for_accidents)


def _load_current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    aliases = NameAliases.read(spark, data_dir)
    accidents_df = standard_labels(read_table(spark, data_dir, "accidents"), aliases)
    return encoding.count_label_frequencies(accidents_df, CODED_COLUMNS).drop(
        "row_count"
    )


def _load_saved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    code_labels_df = read_table(spark, data_dir, "code_labels")
    return code_labels_df.where(F.col("column_name").isin(*CODED_COLUMNS))


def _publish_encoded_tables(
    facts_df: DataFrame, lookup_df: DataFrame, output: VersionedOutput
) -> DataFrame:
    """Publish the encoded facts and their lookup as one version so that they stay consistent."""
    with output.publish() as version:
        stored_facts_df, _ = run_in_parallel(
            facts_df.sparkSession,
            lambda: store(facts_df, version.folder / "facts"),
            lambda: store(lookup_df, version.folder / "lookup"),
        )
    return stored_facts_df


@job
def build_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign codes to each coded column's labels in sorted order, and count the rows per label.

    Writes one CSV per column to ``lookups``.
    """
    accidents_df = null_containing(
        read_table(spark, data_dir, "accidents"), CODED_COLUMNS
    )
    lookup = materialize_side_table(encoding.build_lookup(accidents_df, CODED_COLUMNS))
    write_lookups(lookup, resolve_output_folder(spark, out_dir) / "lookups")
    return lookup.frame.select("column_name", "label", "code", "row_count")


@job
def label_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode the coded columns in sorted label order; missing-value markers become null.

    Publishes the facts and their lookup as one version of ``encoded``.
    """
    accidents_df = read_table(spark, data_dir, "accidents").select(
        ROW_ORDER, *CODED_COLUMNS
    )
    cleaned_df = null_containing(accidents_df, CODED_COLUMNS)
    lookup = materialize_side_table(
        encoding.build_lookup(cleaned_df, CODED_COLUMNS).drop("row_count")
    )
    encoded_df = encoding.label_encode(cleaned_df, CODED_COLUMNS, lookup)
    output = VersionedOutput(resolve_output_folder(spark, out_dir) / "encoded")
    return _publish_encoded_tables(encoded_df, lookup.frame, output)


@job
def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archive's codes to labels, dropping rows with a null or unknown code."""
    archive_df = read_table(spark, data_dir, "coded_accidents")
    encoded_df = archive_df.select("archive_ref", KEY, *CODED_COLUMNS)
    return encoding.decode_labels(
        encoded_df,
        CODED_COLUMNS,
        materialize_side_table(_load_saved_codes(spark, data_dir)),
    )


@job
def master_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union the per-column lookups into one sparse table with a label column per coded column.

    Writes the per-column CSVs to ``lookups``, and the union of those files to ``master_lookup``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    write_lookups(
        materialize_side_table(_load_saved_codes(spark, data_dir)),
        output_folder / "lookups",
    )
    combined_df = encoding.build_master_lookup(
        read_lookups(output_folder / "lookups"), CODED_COLUMNS
    )
    master_df = checkpoint(combined_df)
    write_csv(master_df, output_folder / "master_lookup")
    return master_df


@job
def extend_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign the next available codes to new labels, so that archived codes remain valid.

    Publishes the extended lookup as a new version of ``lookup``. The first run starts from the
    archive's lookup, and later runs from the latest published version.
    """
    output = VersionedOutput(resolve_output_folder(spark, out_dir) / "lookup")
    latest_version = output.latest()
    lookup_df = read_table(
        spark, latest_version.folder.path if latest_version else data_dir, "code_labels"
    )
    extended_df = encoding.extend_lookup(
        lookup_df, _load_current_labels(spark, data_dir)
    )
    with output.publish() as version:
        return store(extended_df, version.folder / "code_labels.parquet")


@job
def recode_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-encode the archive with a sorted lookup that covers both archived and current labels.

    Unknown codes become null. Publishes the archive and its lookup as one version of ``archive``.
    """
    old_lookup_df = _load_saved_codes(spark, data_dir)
    labels_df = (
        _load_current_labels(spark, data_dir)
        .union(old_lookup_df.select("column_name", "label"))
        .distinct()
    )
    new_lookup_df = checkpoint(
        encoding.assign_label_codes(materialize_side_table(labels_df))
    )
    code_pairs_df = old_lookup_df.join(
        new_lookup_df.withColumnRenamed("code", "new_code"), labels_df.columns
    )
    code_mapping = materialize_side_table(code_pairs_df.drop("label"))
    archive_df = read_table(spark, data_dir, "coded_accidents").select(
        "archive_ref", *CODED_COLUMNS
    )
    recoded_df = encoding.translate(
        archive_df, CODED_COLUMNS, code_mapping, "code", "new_code"
    )
    return _publish_encoded_tables(
        recoded_df,
        new_lookup_df,
        VersionedOutput(resolve_output_folder(spark, out_dir) / "archive"),
    )


@job
def encode_updates_from_saved_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_dir: str | None = None,
    refit: bool = False,
) -> DataFrame:
    """Encode and scale update messages using the saved lookup and historical min-max ranges.

    Reuses the ``ranges`` saved in ``state_dir`` (default: the output folder) to keep old and new
    rows comparable, so scaled values may fall outside [0, 1]. Historical data is read only if no
    ranges are saved yet or ``refit`` is set. Unseen labels are written to ``unlisted_labels``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    ranges_df = load_or_compute(
        lambda: fit_min_max(read_table(spark, data_dir, "accidents"), SCALED_COLUMNS),
        (Folder(spark, state_dir) if state_dir else output_folder) / "ranges",
        refit,
    )
    codes_by_label = _load_saved_codes(spark, data_dir).groupBy("column_name", "label")
    lookup = materialize_side_table(codes_by_label.agg(F.min("code").alias("code")))
    updates_df = checkpoint(
        read_table(spark, data_dir, "accident_updates")
        .transform(distinct_records, [*CODED_COLUMNS, *SCALED_COLUMNS])
        .transform(standard_labels, NameAliases.read(spark, data_dir))
    )
    label_counts_df = encoding.count_label_frequencies(updates_df, CODED_COLUMNS)
    store(
        lookup.join_to(label_counts_df, ["column_name", "label"], "anti"),
        output_folder / "unlisted_labels",
    )

    non_null_count_sql = " + ".join(
        f"int({name} IS NOT NULL)" for name in CODED_COLUMNS
    )
    return (
        updates_df.withColumn("labels", F.expr(non_null_count_sql))
        .transform(encoding.label_encode, CODED_COLUMNS, lookup)
        .transform(
            minmax_scale,
            SCALED_COLUMNS,
            FittedStatistics(materialize_side_table(ranges_df)),
        )
        .selectExpr(
            *updates_df.columns, f"labels - ({non_null_count_sql}) AS unseen_labels"
        )
    )


@job
def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived codes that are missing from the lookup, and unused lookup entries."""
    archive_df = read_table(spark, data_dir, "coded_accidents")
    code_counts_df = value_counts(
        archive_df, CODED_COLUMNS, as_type="bigint"
    ).withColumnRenamed("value", "code")
    return (
        code_counts_df.join(
            _load_saved_codes(spark, data_dir), ["column_name", "code"], "full"
        )
        .where("label IS NULL OR row_count IS NULL")
        .selectExpr(
            "column_name",
            "code",
            "if(label IS NULL, 'unknown', 'unused') AS finding",
            "label",
            "coalesce(row_count, 0) AS row_count",
        )
    )


@job
def label_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each coded column's label drift between consecutive yearly files.

    Counts added and removed labels and the codes that refitting would shift. ``distance`` is the
    total variation distance between the two years' label distributions.
    """
    accidents_df = read_table(spark, data_dir, "accidents").where(
        F.col(YEAR).isNotNull()
    )
    label_counts_df = encoding.count_label_frequencies(
        accidents_df, CODED_COLUMNS, [YEAR]
    ).where(~is_missing_marker("label"))
    group_keys = ["column_name", YEAR]
    measures = {"labels": F.lit(1), "rows": F.col("row_count")}
    ranked_df = with_running_totals(
        materialize_side_table(label_counts_df), group_keys, ["label"], measures
    )
    # Explode each label into two rows, as it is compared in both its own year and the next.
    comparison_df = (
        ranked_df.selectExpr(
            "*", "row_count / rows_total AS share", "explode(array(0L, 1L)) AS age"
        )
        .groupBy(
            "column_name", F.expr(f"try_cast({YEAR} + age AS int) AS {YEAR}"), "label"
        )
        .agg(
            F.expr("max(if(age = 0, labels_so_far, NULL)) AS rank_now"),
            F.expr("max(if(age = 1, labels_so_far, NULL)) AS rank_before"),
            F.expr("sum(if(age = 0, share, -share)) AS growth"),
        )
    )
    return (
        comparison_df.groupBy(*group_keys)
        .agg(
            F.expr("count_if(rank_before IS NULL) AS new_labels"),
            F.expr("count_if(rank_now IS NULL) AS lost_labels"),
            F.expr("count_if(rank_now <> rank_before) AS shifted_codes"),
            F.expr("least(sum(abs(growth)) / 2, 1) AS distance"),
            F.expr("count(rank_now) > 0 AND count(rank_before) > 0 AS both_years"),
        )
        .where("both_years")
        .drop("both_years")
    )
