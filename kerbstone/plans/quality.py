"""Data quality checks and profiling jobs for the raw accident table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.columns import fingerprint, sql_string_literal
from kerbstone.functions.dates import hour_of, parse_date
from kerbstone.functions.text import MISSING_MARKER, is_plain_decimal
from kerbstone.jobs import job
from kerbstone.operators import profiling
from kerbstone.operators.cleaning import cast_numeric, nan_to_null, select_categorical
from kerbstone.operators.ranking import top_n_rows_by_key
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.plans.cleaning import (
    CONSTANT_FILLS,
    MODE_IMPUTATION_RULES,
    EARLY_REQUIRED_COLUMNS,
    LATE_REQUIRED_COLUMNS,
    ROAD_REPAIRS,
    UNKNOWN_MARKER,
)
from kerbstone.schema import (
    FORCE,
    KEY,
    RECORD_COLUMNS,
    ROAD_NUMBERS,
    ROW_ORDER,
    LSOA,
    TEXT_COLUMNS,
)
from kerbstone.sources.tables import REASON, read_table, write_with_quarantine
from kerbstone.workspace import resolve_output_folder

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The column that each validation rule checks.
COLUMN_BY_RULE = {
    "key_null": KEY,
    "key_repeated": KEY,
    "first_road_number": "first_road_number",
    "second_road_number": "second_road_number",
    "date": "accident_date",
    "time": "accident_time",
    "weekday": "day_of_week",
}


def with_rule_violations(accidents_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column of comma-separated violated rule names, or null for valid rows."""
    duplicate_keys_df = (
        accidents_df.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.min(ROW_ORDER).alias("_first_ref"), F.count("*").alias("_uses"))
        .where("_uses > 1")
    )
    expected_day_name = F.get(F.lit(list(DAY_NAMES)), F.weekday("_day"))
    violation_conditions = {
        "key_null": F.col(KEY).isNull(),
        "key_repeated": F.col(ROW_ORDER) > F.col("_first_ref"),
        **{column: _is_invalid_road_number(column) for column in ROAD_NUMBERS},
        "date": F.col("_day").isNull(),
        "time": hour_of("accident_time").isNull(),
        "weekday": F.col("_day").isNotNull()
        & ~expected_day_name.eqNullSafe(F.col("day_of_week")),
    }
    violated_rules = F.concat_ws(
        ",",
        *(F.when(condition, rule) for rule, condition in violation_conditions.items()),
    )
    return (
        materialize_side_table(duplicate_keys_df)
        .join_to(accidents_df, [KEY])
        .withColumn("_day", parse_date("accident_date"))
        .select(
            *accidents_df.columns, F.nullif(violated_rules, F.lit("")).alias(REASON)
        )
    )


def _is_invalid_road_number(column: str) -> Column:
    """Flag non-numeric road numbers, unless a cleaning rule would overwrite them anyway."""
    repair_condition = " OR ".join(
        rule.where for rule in ROAD_REPAIRS if rule.column == column
    )
    return ~is_plain_decimal(column) & F.expr(f"({repair_condition}) IS NOT TRUE")


@job
def validate_accidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the raw records and return one row per rule violation, with the offending value.

    The rules cover what downstream stages rely on: a unique key, numeric road numbers, a parseable
    date and time, and a weekday that matches the date. Writes valid and quarantined rows
    separately under ``accidents``.
    """
    validated_df = with_rule_violations(read_table(spark, data_dir, "accidents"))
    quarantined_df = write_with_quarantine(
        validated_df, resolve_output_folder(spark, out_dir) / "accidents"
    ).quarantined
    when_clauses = " ".join(
        f"WHEN '{rule}' THEN {column}" for rule, column in COLUMN_BY_RULE.items()
    )
    return quarantined_df.withColumn(
        "rule_name", F.explode(F.split(REASON, ","))
    ).selectExpr(
        ROW_ORDER, "rule_name", f"CASE rule_name {when_clauses} END AS bad_value"
    )


@job
def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's type and exact non-null, distinct and missing-marker counts."""
    return profiling.profile_columns(read_table(spark, data_dir, "accidents"))


@job
def preview_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` records in source file order, regardless of physical layout."""
    accidents_df = nan_to_null(read_table(spark, data_dir, "accidents"))
    return top_n_rows_by_key(accidents_df, count, ROW_ORDER).select(
        "place", *accidents_df.columns
    )


@job
def select_categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidates for encoding: columns that are still non-numeric after type casting."""
    return (
        read_table(spark, data_dir, "accidents")
        .transform(cast_numeric, ROAD_NUMBERS)
        .withColumn("accident_date", parse_date("accident_date"))
        .transform(select_categorical)
    )


@job
def missing_values_by_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value rates per police force for labels that cleaning imputes or requires."""
    imputed_columns = {
        *(rule.target for rule in MODE_IMPUTATION_RULES),
        *CONSTANT_FILLS,
    }
    checked_columns = imputed_columns | {
        *EARLY_REQUIRED_COLUMNS,
        *LATE_REQUIRED_COLUMNS,
    }

    def missing_counts_sql(column: str) -> str:
        marker_condition = f"contains({column}, {sql_string_literal(MISSING_MARKER)})"
        if column == LSOA:
            marker_condition += f" OR {column} = {sql_string_literal(UNKNOWN_MARKER)}"
        return f"""struct('{column}' AS column_name, count(*) AS row_count,
                          count_if({column} IS NULL) AS null_values,
                          count_if({marker_condition}) AS marker_values)"""

    count_exprs = (
        missing_counts_sql(column)
        for column in TEXT_COLUMNS
        if column in checked_columns - set(ROAD_NUMBERS)
    )
    return (
        read_table(spark, data_dir, "accidents")
        .where(F.col(FORCE).isNotNull())
        .groupBy(FORCE)
        .agg(F.expr(f"array({', '.join(count_exprs)}) AS gaps"))
        .select(FORCE, F.inline("gaps"))
        .withColumn(
            "missing_share", F.expr("(null_values + marker_values) / row_count")
        )
    )


@job
def repeated_accident_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, and distinguish exact duplicate records from conflicting versions."""
    accidents_df = nan_to_null(read_table(spark, data_dir, "accidents")).where(
        F.col(KEY).isNotNull()
    )
    duplicate_keys = materialize_side_table(
        accidents_df.groupBy(KEY).count().where("count > 1").select(KEY)
    )
    return (
        duplicate_keys.join_to(accidents_df, [KEY], "semi")
        .groupBy(KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(fingerprint(accidents_df, RECORD_COLUMNS)).alias(
                "versions"
            ),
            F.min(ROW_ORDER).alias("first_ref"),
            F.max(ROW_ORDER).alias("last_ref"),
        )
        .withColumn("conflicting", F.col("versions") > 1)
        .select(KEY, "row_count", "versions", "conflicting", "first_ref", "last_ref")
    )
