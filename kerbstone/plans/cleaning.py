"""Clean accident records: repair fields, normalize missing values, impute and drop incomplete rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.text import is_plain_decimal
from kerbstone.jobs import job
from kerbstone.operators import cleaning
from kerbstone.operators.cleaning import OverwriteRule
from kerbstone.operators.counting import value_counts
from kerbstone.operators.imputation import ModeImputationRule, fill_modes, fit_modes
from kerbstone.operators.side_tables import SideTable, materialize_side_table
from kerbstone.schema import (
    DISTRICT,
    EASTING,
    KEY,
    OFFICER_ATTENDED,
    ROAD_NUMBERS,
    LSOA,
    SURFACE,
    TEXT,
    TEXT_COLUMNS,
    extra_columns,
)
from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import REASON, read_table, store
from kerbstone.workspace import (
    run_in_parallel,
    resolve_output_folder,
    split_codegen_stage,
)

UNKNOWN_MARKER = "-1"

# Minor roads have no number. The class "-1" means that there is no second road.
ROAD_REPAIRS = (
    OverwriteRule(
        "first_road_class IN ('C', 'Unclassified')", "first_road_number", "0"
    ),
    OverwriteRule(
        "second_road_class IN ('C', 'Unclassified')", "second_road_number", "0"
    ),
    OverwriteRule("second_road_class = '-1'", "second_road_number", "-1"),
    OverwriteRule("second_road_class = '-1'", "second_road_class", "Not Present"),
)

# Rows with a null in any of these columns are dropped before the modes are fitted.
EARLY_REQUIRED_COLUMNS = (EASTING, SURFACE)

# Rows with a null in any of these columns still count towards the modes, and are dropped afterwards.
LATE_REQUIRED_COLUMNS = (
    *ROAD_NUMBERS,
    "light_conditions",
    "carriageway_hazards",
    "special_conditions_at_site",
)

CONSTANT_FILLS = {OFFICER_ATTENDED: "No"}

ROAD_AND_WEATHER_MODE_RULES = (
    ModeImputationRule("road_type", by="first_road_class"),
    ModeImputationRule("trunk_road_flag", by="speed_limit"),
    ModeImputationRule("weather_conditions", by=SURFACE),
)
CROSSING_MODE_RULES = (
    ModeImputationRule("pedestrian_crossing_human_control"),
    ModeImputationRule(
        "pedestrian_crossing_physical_facilities",
        by="pedestrian_crossing_human_control",
    ),
)
LSOA_MODE_RULE = ModeImputationRule(LSOA, by=DISTRICT, default="Not Available")
JUNCTION_MODE_RULE = ModeImputationRule(
    "junction_detail", where="second_road_number = -1"
)
MODE_IMPUTATION_RULES = (
    *ROAD_AND_WEATHER_MODE_RULES,
    *CROSSING_MODE_RULES,
    LSOA_MODE_RULE,
    JUNCTION_MODE_RULE,
)


def null_unknowns(records: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """Replace missing-value markers and the unknown-LSOA sentinel with null.

    String columns in ``extras`` are included. The key and road number columns are left unchanged.
    """
    columns = [name for name in TEXT_COLUMNS if name not in (KEY, *ROAD_NUMBERS)]
    columns += [name for name in extras if records.schema[name].dataType == TEXT]
    lsoa_cleaned_df = cleaning.replace_sentinels_with_null(
        records, [LSOA], [UNKNOWN_MARKER]
    )
    return cleaning.null_containing(lsoa_cleaned_df, columns)


def normalize_records(records: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """Repair the road fields and normalize missing values to null, without dropping rows.

    A missing-value marker in ``junction_control`` usually means that there is no junction, so it is
    kept as a category.
    """
    return (
        records.transform(cleaning.set_where, ROAD_REPAIRS)
        .transform(cleaning.cast_numeric, ROAD_NUMBERS)
        .transform(cleaning.nan_to_null)
        .transform(cleaning.recode_containing, "junction_control", UNKNOWN_MARKER)
        .transform(null_unknowns, extras)
    )


def with_drop_reason(normalized_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column giving why cleaning drops each row, or null if the row is kept.

    Required columns are never imputed, so the reason is known before imputation.
    """
    return normalized_df.withColumn(
        REASON,
        cleaning.first_missing_label(EARLY_REQUIRED_COLUMNS + LATE_REQUIRED_COLUMNS),
    )


def fit_fill_values(normalized_df: DataFrame, scope: Sequence[str] = ()) -> SideTable:
    """Compute the modes used to impute nulls in normalized records, grouped by ``scope``."""
    return materialize_side_table(
        fit_modes(
            normalized_df.dropna(subset=list(EARLY_REQUIRED_COLUMNS)),
            MODE_IMPUTATION_RULES,
            scope,
        )
    )


def drop_incomplete_records(normalized_df: DataFrame) -> DataFrame:
    """Drop normalized records that have a null in any required column."""
    return normalized_df.dropna(
        subset=[*EARLY_REQUIRED_COLUMNS, *LATE_REQUIRED_COLUMNS]
    )


def impute_missing_values(
    valid_df: DataFrame, fill_values: SideTable, scope: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls with constants and with the modes from ``fit_fill_values``."""
    return fill_modes(
        valid_df.fillna(CONSTANT_FILLS), MODE_IMPUTATION_RULES, fill_values, scope
    )


def _find_non_numeric_road_numbers(records: DataFrame) -> DataFrame:
    counts_df = value_counts(cleaning.set_where(records, ROAD_REPAIRS), ROAD_NUMBERS)
    return counts_df.where(~is_plain_decimal("value"))


class RoadNumberError(ValueError):
    """Raised when a numbered road has a non-numeric road number."""


def validate_road_numbers(records: DataFrame) -> None:
    """Raise if any road number is non-numeric after repair, even in a row that cleaning drops."""
    top_invalid_row = (
        _find_non_numeric_road_numbers(records)
        .orderBy(F.desc("row_count"), "value")
        .first()
    )
    if top_invalid_row is not None:
        raise RoadNumberError(
            f"{top_invalid_row.column_name} is {top_invalid_row.value!r} in {top_invalid_row.row_count} records"
        )


def write_invalid_road_numbers(records: DataFrame, folder: Folder) -> None:
    """Write the road numbers that are still non-numeric after repair, with their counts."""
    store(_find_non_numeric_road_numbers(records), folder / "non_numeric_road_numbers")


def quarantine_incomplete_records(normalized_df: DataFrame, folder: Folder) -> None:
    """Write the rows that cleaning drops to ``quarantine``, each with its drop reason."""
    store(
        with_drop_reason(normalized_df).where(F.col(REASON).isNotNull()),
        folder / "quarantine",
    )


@job
def non_numeric_road_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-numeric road numbers of numbered roads. Cleaning drops the affected rows."""
    return _find_non_numeric_road_numbers(read_table(spark, data_dir, "accidents"))


@job
def normalize_missing_markers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair road fields and replace sentinels and missing-value markers with null, keeping all rows.

    Also writes the ``non_numeric_road_numbers`` table.
    """
    accidents_df = read_table(spark, data_dir, "accidents", keep_others=True)
    write_invalid_road_numbers(accidents_df, resolve_output_folder(spark, out_dir))
    return normalize_records(accidents_df, extra_columns(accidents_df))


@job
def clean_accidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Normalize the raw records, drop incomplete rows and impute missing values with modes.

    Writes dropped rows to ``quarantine`` and invalid road numbers to ``non_numeric_road_numbers``.
    If ``strict`` is set, an invalid road number fails the job instead. Extra columns are kept, with
    their missing-value markers replaced by null.
    """
    accidents_df = read_table(spark, data_dir, "accidents", keep_others=True)
    if strict:
        validate_road_numbers(accidents_df)
    normalized_df = normalize_records(accidents_df, extra_columns(accidents_df))
    folder = resolve_output_folder(spark, out_dir)
    fill_values, *_ = run_in_parallel(
        spark,
        lambda: fit_fill_values(normalized_df),
        lambda: quarantine_incomplete_records(normalized_df, folder),
        lambda: write_invalid_road_numbers(accidents_df, folder),
    )
    return impute_missing_values(
        split_codegen_stage(drop_incomplete_records(normalized_df)), fill_values
    )
