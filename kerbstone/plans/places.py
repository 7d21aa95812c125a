"""Jobs that standardize district names and match them to census populations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.columns import sum_or_zero
from kerbstone.functions.dates import parse_date
from kerbstone.functions.text import (
    mismatch_label,
    parse_grouped_int,
    strip_text,
    strip_tokens,
)
from kerbstone.jobs import job
from kerbstone.operators.cleaning import null_containing, replace_values
from kerbstone.operators.matching import NameMatcher, nearest_entries
from kerbstone.operators.ranking import with_row_number
from kerbstone.operators.side_tables import SideTable, materialize_side_table
from kerbstone.schema import AUTHORITY_COLUMNS, CASUALTIES, DISTRICT, ROW_ORDER
from kerbstone.sources.tables import read_table

# Removed from a candidate name, in this order, before substring matching against district names.
# "South" has no trailing space, so "Southampton" also matches "Northampton".
NAME_TOKENS = ("City of ", "East ", "West ", "North ", "South", " of ")

MAX_EDIT_DISTANCE = 2
RATE_PER_INHABITANTS = 100_000


class NameAliases:
    """Place name alias mappings: one for accident records and one for population sources."""

    def __init__(self, name_aliases: DataFrame) -> None:
        alias_table = materialize_side_table(name_aliases)
        self.for_accidents: SideTable = alias_table.part("applies_to", "accident")
        self.for_pages: SideTable = alias_table.part("applies_to", "page")

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> NameAliases:
        return cls(read_table(spark, data_dir, "name_aliases"))


def with_district(df: DataFrame, aliases: NameAliases) -> DataFrame:
    """Add a ``district`` column with the standardized district name, or null if it is missing."""
    district_df = df.withColumn("district", F.col(DISTRICT))
    return null_containing(
        replace_values(district_df, ["district"], aliases.for_accidents), ["district"]
    )


def load_census_entries(
    spark: SparkSession, data_dir: str, aliases: NameAliases
) -> DataFrame:
    """Load census rows with a name and a valid population, as ``name`` and an ``entry`` struct."""
    population = parse_grouped_int(strip_text(strip_tokens("population_text", [","])))
    valid_df = (
        read_table(spark, data_dir, "census_areas")
        .select(
            "entry_no",
            strip_text("area_name").alias("name"),
            population.alias("population"),
        )
        .dropna()
    )
    standardized_df = replace_values(valid_df, ["name"], aliases.for_pages)
    return standardized_df.select(
        "name", F.struct("entry_no", "name", "population").alias("entry")
    )


def _count_rows_by_district(
    spark: SparkSession, data_dir: str, aliases: NameAliases
) -> DataFrame:
    raw_counts_df = read_table(spark, data_dir, "accidents").groupBy(DISTRICT).count()
    standardized_df = with_district(raw_counts_df, aliases).where(
        "district IS NOT NULL"
    )
    return standardized_df.groupBy("district").agg(F.sum("count").alias("row_count"))


@job
def standardize_authority_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the names in the three authority columns, and count changed columns per row.

    Police forces spell the same place in several ways, which would otherwise get different codes.
    """
    authorities_df = read_table(spark, data_dir, "accidents").select(
        ROW_ORDER, *AUTHORITY_COLUMNS, F.struct(*AUTHORITY_COLUMNS).alias("raw")
    )
    standardized_df = replace_values(
        authorities_df,
        AUTHORITY_COLUMNS,
        NameAliases.read(spark, data_dir).for_accidents,
    )
    change_count_sql = " + ".join(
        f"int(NOT {name} <=> raw.{name})" for name in AUTHORITY_COLUMNS
    )
    return standardized_df.selectExpr(
        ROW_ORDER, *AUTHORITY_COLUMNS, f"{change_count_sql} AS changed_columns"
    )


@job
def district_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose reported and ONS districts still differ after name standardization."""
    district_columns = ["district", "ons_district"]
    return (
        read_table(spark, data_dir, "accidents")
        .select(ROW_ORDER, DISTRICT, "local_authority_ons_district")
        .toDF(ROW_ORDER, *district_columns)
        .transform(null_containing, district_columns)
        .transform(
            replace_values,
            district_columns,
            NameAliases.read(spark, data_dir).for_accidents,
        )
        .where("NOT district <=> ons_district")
        .withColumn("mismatch", mismatch_label("ons_district", "district"))
    )


@job
def join_population_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join accidents to census entries on the exact district name.

    This shows the effect of a plain equi-join: unmatched districts get nulls, and duplicate census
    names fan out the matching accidents.
    """
    aliases = NameAliases.read(spark, data_dir)
    accidents_df = with_district(read_table(spark, data_dir, "accidents"), aliases)
    census_df = load_census_entries(spark, data_dir, aliases).selectExpr(
        "name AS district", "entry.entry_no", "entry.population"
    )
    return materialize_side_table(census_df).join_to(
        accidents_df.select(ROW_ORDER, "district"), ["district"]
    )


@job
def match_district_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each district to a census entry and report the match type: exact, substring or none.

    The first candidate is chosen, not the closest, so review districts with multiple candidates.
    """
    aliases = NameAliases.read(spark, data_dir)
    matcher = NameMatcher.of(load_census_entries(spark, data_dir, aliases), NAME_TOKENS)
    return matcher.match(
        _count_rows_by_district(spark, data_dir, aliases), "district"
    ).selectExpr(
        "district",
        "row_count",
        "match_kind",
        "candidates",
        "entry.entry_no",
        "entry.name AS matched_name",
        "entry.population",
    )


@job
def suggest_district_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest census name within ``MAX_EDIT_DISTANCE`` for each unmatched district."""
    aliases = NameAliases.read(spark, data_dir)
    census_df = load_census_entries(spark, data_dir, aliases)
    unmatched_df = _count_rows_by_district(spark, data_dir, aliases).join(
        census_df.selectExpr("name AS district").distinct(), "district", "anti"
    )
    return nearest_entries(
        unmatched_df, "district", census_df, MAX_EDIT_DISTANCE
    ).selectExpr("district", "row_count", "entry.name AS suggested_name", "distance")


@job
def district_accident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's districts by accidents per 100,000 inhabitants.

    Raw counts mostly reflect district size. Districts without a known population get a null rank.
    """
    aliases = NameAliases.read(spark, data_dir)
    populations_df = (
        load_census_entries(spark, data_dir, aliases)
        .groupBy(F.col("name").alias("district"))
        .agg(F.min("entry")["population"].alias("population"))
    )
    totals_df = (
        with_district(read_table(spark, data_dir, "accidents"), aliases)
        .groupBy("district", F.year(parse_date("accident_date")).alias("calendar_year"))
        .agg(
            F.count("*").alias("accidents"), sum_or_zero(CASUALTIES).alias("casualties")
        )
        .dropna()
    )
    rates_df = (
        materialize_side_table(populations_df)
        .join_to(totals_df, ["district"])
        .withColumn(
            "rate",
            F.try_divide(F.col("accidents") * RATE_PER_INHABITANTS, "population"),
        )
    )
    ranked_df = with_row_number(
        materialize_side_table(rates_df),
        ["calendar_year"],
        [F.desc_nulls_last("rate"), "district"],
    )
    return ranked_df.selectExpr(
        *rates_df.columns, "if(rate IS NULL, NULL, int(place)) AS place"
    )
