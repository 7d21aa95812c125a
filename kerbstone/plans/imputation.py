"""Jobs that fit, save and apply the modes used to impute missing values."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.jobs import job
from kerbstone.operators.imputation import fill_modes, fit_modes
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.plans.cleaning import (
    CONSTANT_FILLS,
    CROSSING_MODE_RULES,
    JUNCTION_MODE_RULE,
    ROAD_AND_WEATHER_MODE_RULES,
    LSOA_MODE_RULE,
    normalize_records,
    null_unknowns,
)
from kerbstone.plans.messages import distinct_records
from kerbstone.schema import ROW_ORDER, LSOA
from kerbstone.sources.tables import read_table, store, load_or_compute
from kerbstone.workspace import resolve_output_folder


def _fit_historical_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = (
        *ROAD_AND_WEATHER_MODE_RULES,
        *CROSSING_MODE_RULES,
        replace(LSOA_MODE_RULE, default=None),
        replace(JUNCTION_MODE_RULE, where="second_road_class = '-1'"),
    )
    return fit_modes(null_unknowns(read_table(spark, data_dir, "accidents")), rules)


@job
def fit_imputation_modes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit all imputation modes on the full history, each with its count and a tie flag.

    Writes them to ``modes``. Pass this output folder to ``impute_updates_from_saved_modes`` as its
    ``state_dir`` to impute missing values without reading the history.
    """
    return store(
        _fit_historical_modes(spark, data_dir),
        resolve_output_folder(spark, out_dir) / "modes",
    )


@job
def fill_group_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute road type, trunk road flag, weather and pedestrian crossing columns with group modes.

    ``filled_columns`` is the number of imputed values in each row.
    """
    rules = (*ROAD_AND_WEATHER_MODE_RULES, *CROSSING_MODE_RULES)
    targets = [rule.target for rule in rules]
    non_null_count_expr = " + ".join(f"int({target} IS NOT NULL)" for target in targets)
    return (
        null_unknowns(read_table(spark, data_dir, "accidents"))
        .withColumn("known_before", F.expr(non_null_count_expr))
        .transform(fill_modes, rules)
        .selectExpr(
            ROW_ORDER,
            *targets,
            f"{non_null_count_expr} - known_before AS filled_columns",
        )
    )


@job
def fill_junction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing junction types with the mode among accidents that have no second road.

    This assumes that the field is omitted when there is no junction to describe.
    """
    target = JUNCTION_MODE_RULE.target
    return (
        normalize_records(read_table(spark, data_dir, "accidents"))
        .withColumn("given", F.col(target))
        .transform(fill_modes, [JUNCTION_MODE_RULE])
        .selectExpr(ROW_ORDER, target, f"NOT {target} <=> given AS was_filled")
    )


@job
def fill_lsoa_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing LSOAs with the district's mode, and record the source of each value.

    ``origin`` is given, mode, default (the district has no known LSOA) or none (no district).
    """
    origin_expr = f"""CASE WHEN given THEN 'given'
                      WHEN {LSOA} IS NOT NULL THEN 'mode'
                      WHEN {LSOA_MODE_RULE.by} IS NOT NULL THEN 'default' ELSE 'none' END"""
    default_lsoa = F.when(F.col("origin") == "default", LSOA_MODE_RULE.default)
    return (
        null_unknowns(read_table(spark, data_dir, "accidents"))
        .withColumn("given", F.col(LSOA).isNotNull())
        .transform(fill_modes, [replace(LSOA_MODE_RULE, default=None)])
        .withColumn("origin", F.expr(origin_expr))
        .select(ROW_ORDER, F.coalesce(LSOA, default_lsoa).alias(LSOA), "origin")
    )


@job
def impute_updates_from_saved_modes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_dir: str | None = None,
    refit: bool = False,
) -> DataFrame:
    """Impute missing values in new updates with historical modes, so no update affects another.

    Uses the ``modes`` saved in ``state_dir``, which defaults to the output folder. The history is
    read only if no modes have been saved there yet or ``refit`` is set.
    """
    rules = ROAD_AND_WEATHER_MODE_RULES
    state_folder = resolve_output_folder(spark, state_dir or out_dir)
    saved_modes = load_or_compute(
        lambda: _fit_historical_modes(spark, data_dir), state_folder / "modes", refit
    )
    return (
        null_unknowns(read_table(spark, data_dir, "accident_updates"))
        .transform(fill_modes, rules, materialize_side_table(saved_modes))
        .fillna(CONSTANT_FILLS)
        .transform(
            distinct_records, [*(rule.target for rule in rules), *CONSTANT_FILLS]
        )
    )
