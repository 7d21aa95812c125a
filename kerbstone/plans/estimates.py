"""Approximate statistics with bounded error and a shuffle size independent of the row count."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.columns import is_finite
from kerbstone.functions.dates import parse_date
from kerbstone.jobs import job
from kerbstone.operators.ranking import with_running_totals
from kerbstone.operators.statistics import histogram
from kerbstone.plans.cleaning import null_unknowns
from kerbstone.plans.features import DATE_BINS
from kerbstone.plans.summaries import SUMMARY_PERCENTILES
from kerbstone.schema import ALL_GROUPS_LABEL, DISTRICT, FORCE, KEY, MEASURES, LSOA
from kerbstone.sources.tables import read_table
from kerbstone.workspace import checkpoint

# A KLL sketch of this size has a rank error below 0.04 percent with 99 percent confidence.
QUANTILE_SKETCH_SIZE = 8192

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8 percent.
DISTINCT_SKETCH_LG_K = 14

# Partial sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256

# An LSOA is frequent if it accounts for at least 1/N of the accidents, where N is this value.
FREQUENT_ITEM_INVERSE_SUPPORT = 1000


def _build_column_sketches(
    df: DataFrame,
    columns: Sequence[str],
    build_sketch: Callable[[Column], Column],
    merge_sketches: Callable[[str], Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a sketch per column in one scan, returning ``(*by, column_name, non_null, sketch)``."""
    sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null"),
            build_sketch(F.col(name)).alias("sketch"),
        )
        for name in columns
    )
    return (
        df.select(
            *by, *columns, (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
        )
        .groupBy(*by, "merge_group")
        .agg(F.array(*sketches).alias("sketches"))
        .select(*by, F.inline("sketches"))
        .groupBy(*by, "column_name")
        .agg(
            F.sum("non_null").alias("non_null"),
            merge_sketches("sketch").alias("sketch"),
        )
    )


@job
def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric measure's quantiles in one scan, with rank error within 0.1 percent."""
    finite_df = read_table(spark, data_dir, "accidents").withColumns(
        {name: F.when(is_finite(name), F.col(name).cast("double")) for name in MEASURES}
    )
    build_sketch = partial(F.kll_sketch_agg_double, k=QUANTILE_SKETCH_SIZE)
    merge_sketches = partial(F.kll_merge_agg_double, k=QUANTILE_SKETCH_SIZE)
    probabilities = F.lit([percent / 100 for percent in SUMMARY_PERCENTILES])
    estimates = F.arrays_zip(
        F.lit(list(SUMMARY_PERCENTILES)),
        F.kll_sketch_get_quantile_double("sketch", probabilities),
    )
    estimates_or_null = F.when(F.col("non_null") > 0, estimates)
    return (
        _build_column_sketches(finite_df, MEASURES, build_sketch, merge_sketches)
        .select("*", F.inline(estimates_or_null).alias("percent_no", "estimate"))
        .selectExpr("column_name", "percent_no", "non_null AS value_count", "estimate")
    )


@job
def approx_date_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine inner date decile edges as whole days, with the cumulative count at each.

    Dates have bounded cardinality, so a daily histogram serves as the sketch. Each edge is the
    first day on which the cumulative count reaches that decile, without interpolation.
    """
    epoch_day = F.unix_date(parse_date("accident_date")).alias("day")
    daily_counts = histogram(
        read_table(spark, data_dir, "accidents").select(epoch_day), ["day"]
    )
    lower_bound = f"{DATE_BINS} * (rows_so_far - row_count)"
    upper_bound = f"{DATE_BINS} * rows_so_far"
    edges_expr = f"""filter(sequence(1, {DATE_BINS - 1}),
                         edge -> edge * rows_total BETWEEN {lower_bound} + 1 AND {upper_bound})"""
    cumulative_counts = with_running_totals(
        daily_counts, ["column_name"], ["value"], {"rows": F.col("row_count")}
    )
    return cumulative_counts.selectExpr(
        f"explode({edges_expr}) AS edge_no",
        "rows_total AS value_count",
        "date_from_unix_date(int(value)) AS edge_date",
        "rows_so_far AS rows_up_to",
    )


@job
def approx_distinct_by_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key and label counts per police force and overall.

    Useful for detecting duplicates and sizing lookup tables. A single scan builds the per-force
    sketches, which are then merged for the overall estimates.
    """

    def build_sketch(value: Column) -> Column:
        # Hash the values first because the sketch would ignore empty strings.
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_LG_K
        )

    merge_sketches = partial(F.hll_union_agg, allowDifferentLgConfigK=True)
    accidents = read_table(spark, data_dir, "accidents")
    columns = (KEY, DISTRICT, "first_road_number", LSOA)
    force_sketches = _build_column_sketches(
        accidents, columns, build_sketch, merge_sketches, by=[FORCE]
    )
    # These null-force rows do not affect the estimates, but ensure empty input still yields totals.
    placeholder_rows = spark.range(1).select(
        F.lit(None), F.explode(F.lit(list(columns))), F.lit(0), F.lit(None)
    )
    levels_expr = f"explode(if({FORCE} IS NULL, array('total'), array('total', 'force'))) AS level_name"
    # After a union the estimate depends only on the set of values, not on their order.
    estimate_expr = "if(non_null = 0, 0, hll_sketch_estimate(hll_union(sketch, sketch))) AS estimate"
    return (
        force_sketches.union(placeholder_rows)
        .selectExpr("*", levels_expr)
        .withColumn(
            FORCE, F.expr(f"if(level_name = 'force', {FORCE}, '{ALL_GROUPS_LABEL}')")
        )
        .groupBy("level_name", FORCE, "column_name")
        .agg(
            F.sum("non_null").alias("non_null"),
            merge_sketches("sketch").alias("sketch"),
        )
        .selectExpr("level_name", FORCE, "column_name", "non_null", estimate_expr)
    )


@job
def approx_frequent_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the LSOAs that account for at least 0.1 percent of the accidents with a known LSOA.

    With far fewer LSOAs than accidents, map-side partial aggregation shuffles as little as a
    sketch would, needs no second scan, and gives exact counts.
    """
    lsoas = (
        null_unknowns(read_table(spark, data_dir, "accidents")).select(LSOA).dropna()
    )
    counts = checkpoint(lsoas.groupBy(LSOA).agg(F.count("*").alias("estimate")))
    total_count = counts.agg(F.sum("estimate")).scalar()
    return counts.where(
        F.col("estimate") * FREQUENT_ITEM_INVERSE_SUPPORT >= total_count
    )
