"""Reports computed directly from the raw accident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbstone.functions.columns import sum_or_zero
from kerbstone.functions.dates import in_small_hours, is_weekend, parse_date, week_start
from kerbstone.functions.text import is_missing_marker
from kerbstone.jobs import job
from kerbstone.operators.cleaning import null_containing, replace_values
from kerbstone.plans.messages import first_records
from kerbstone.plans.places import NameAliases
from kerbstone.schema import (
    ALL_GROUPS_LABEL,
    CASUALTIES,
    DISTRICT,
    FORCE,
    NULL_GROUP_LABEL,
    SEVERITIES,
    VEHICLES,
)
from kerbstone.sources.tables import read_table

TREND_WEEKS = 4


@job
def weekend_night_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accident severity by speed limit, weekend flag and night-time flag."""
    severity = F.col("accident_severity")
    return (
        read_table(spark, data_dir, "accidents")
        .where(F.col("speed_limit").isNotNull() & severity.isin(*SEVERITIES))
        .groupBy(
            "speed_limit",
            is_weekend("day_of_week").alias("isweekend"),
            in_small_hours("accident_time").alias("ismidnight"),
        )
        .agg(
            F.count("*").alias("accidents"),
            *(
                F.count_if(severity == label).alias(label.lower())
                for label in SEVERITIES
            ),
            F.expr(
                "count_if(accident_severity <> 'Slight') / count(*) AS severe_share"
            ),
            F.avg(CASUALTIES).alias("mean_casualties"),
        )
    )


@job
def weekly_force_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per force and ISO week, with the weekly change and four-week moving average.

    Weeks without accidents count as 0, so the windows use range frames over days rather than row
    frames. They run over weekly totals, so each partition is bounded by the number of weeks.
    """
    force_window = Window.partitionBy(FORCE).orderBy(F.unix_date("week_start"))
    previous_week_count = F.coalesce(
        F.sum("accidents").over(force_window.rangeBetween(-7, -7)), F.lit(0)
    )
    rolling_sum = F.sum("accidents").over(
        force_window.rangeBetween(-7 * (TREND_WEEKS - 1), 0)
    )
    return (
        read_table(spark, data_dir, "accidents")
        .where(~is_missing_marker(FORCE))
        .groupBy(FORCE, week_start(parse_date("accident_date")).alias("week_start"))
        .agg(F.count("*").alias("accidents"))
        .select(
            FORCE,
            "week_start",
            F.weekofyear("week_start").alias("week_number"),
            "accidents",
            (F.col("accidents") - previous_week_count).alias("weekly_change"),
            (rolling_sum / TREND_WEEKS).alias("four_week_mean"),
        )
        .where("week_start IS NOT NULL")
    )


@job
def force_district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accidents by key and roll up totals by force and district, with a grand total."""
    aggregations = {
        "accidents": F.count("*"),
        "fatal": F.expr("count_if(accident_severity = 'Fatal')"),
        "casualties": F.sum(CASUALTIES),
        "vehicles": F.sum(VEHICLES),
    }
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'district' WHEN 1 THEN 'force' ELSE 'total' END"
    )
    rollup_df = (
        read_table(spark, data_dir, "accidents")
        .transform(
            first_records, [FORCE, DISTRICT, "accident_severity", CASUALTIES, VEHICLES]
        )
        .groupBy(FORCE, F.col(DISTRICT).alias("district"))
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .transform(null_containing, [FORCE, "district"])
        .transform(
            replace_values,
            ["district"],
            NameAliases.read(spark, data_dir).for_accidents,
        )
        .fillna(NULL_GROUP_LABEL, [FORCE, "district"])
        .rollup(FORCE, "district")
        .agg(
            level.alias("level_name"),
            *(F.sum(name).alias(name) for name in aggregations),
        )
    )
    # A rollup of empty input has no grand total row, so union a placeholder with null measures.
    total_placeholder_df = spark.range(1).select(F.lit("total").alias("level_name"))
    return (
        rollup_df.unionByName(total_placeholder_df, allowMissingColumns=True)
        .fillna(ALL_GROUPS_LABEL, [FORCE, "district"])
        .groupBy("level_name", FORCE, "district")
        .agg(*(sum_or_zero(name).alias(name) for name in aggregations))
    )
