"""Exact summary statistics for the raw accident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.jobs import job
from kerbstone.operators import outliers
from kerbstone.operators.encoding import count_label_frequencies
from kerbstone.operators.ranking import with_running_totals
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.operators.statistics import summarize_histogram, histogram, percentiles
from kerbstone.schema import (
    COORDINATES,
    COUNT_COLUMNS,
    DISTRICT,
    FORCE,
    KEY,
    MEASURES,
    ROAD_NUMBERS,
    ROW_ORDER,
    TEXT_COLUMNS,
    VEHICLES,
)
from kerbstone.sources.tables import read_table

SUMMARY_PERCENTILES = (10, 25, 50, 75, 90)

CATEGORY_COLUMNS = tuple(
    name
    for name in TEXT_COLUMNS
    if name not in (KEY, "accident_date", "accident_time", *ROAD_NUMBERS)
)


@job
def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, standard deviation, range and quantiles of each measure."""
    histogram_df = histogram(read_table(spark, data_dir, "accidents"), MEASURES)
    measure_names_df = spark.range(1).select(
        F.explode(F.lit(list(MEASURES))).alias("column_name")
    )
    summary_df = summarize_histogram(histogram_df, percentiles(*SUMMARY_PERCENTILES))
    return measure_names_df.join(summary_df, "column_name", "left").fillna(
        {"value_count": 0}
    )


@job
def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and frequency rank of each raw label in every categorical column."""
    label_counts = materialize_side_table(
        count_label_frequencies(
            read_table(spark, data_dir, "accidents"), CATEGORY_COLUMNS
        )
    )
    sum_exprs = {"labels": F.lit(1), "rows": F.col("row_count")}
    ranked_df = with_running_totals(
        label_counts, ["column_name"], [F.desc("row_count"), "label"], sum_exprs
    )
    return ranked_df.selectExpr(
        "column_name",
        "label",
        "row_count",
        "row_count / rows_total AS share",
        "labels_so_far AS place",
    )


@job
def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicle and casualty counts more than 1.5 interquartile ranges beyond the quartiles."""
    accidents_df = read_table(spark, data_dir, "accidents")
    return outliers.find_iqr_outliers(accidents_df, [ROW_ORDER], COUNT_COLUMNS)


@job
def iqr_fences_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences per district. Coordinate outliers indicate mislocated accidents."""
    accidents_df = read_table(spark, data_dir, "accidents").withColumnRenamed(
        DISTRICT, "district"
    )
    return outliers.compute_iqr_fences(
        accidents_df, [*COUNT_COLUMNS, *COORDINATES], by=["district"]
    )


@job
def repeated_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cutoff for each force's vehicle counts by three-sigma clipping until convergence.

    A single pass misses moderate outliers, because extreme ones inflate the standard deviation.
    """
    cutoffs_df = outliers.iterative_sigma_clip(
        read_table(spark, data_dir, "accidents"), VEHICLES, [FORCE]
    )
    return cutoffs_df.withColumnRenamed("passes", "rounds")
