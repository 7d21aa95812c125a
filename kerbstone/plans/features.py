"""Feature engineering jobs, each deriving one kind of feature from the raw records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.columns import flag
from kerbstone.functions.dates import hour_of, in_small_hours, is_weekend, parse_date
from kerbstone.jobs import job
from kerbstone.operators import indicators, outliers, scaling
from kerbstone.operators.cleaning import null_containing, recode_containing
from kerbstone.operators.counting import top_categories, value_counts
from kerbstone.operators.encoding import count_label_frequencies
from kerbstone.operators.side_tables import (
    SideTable,
    materialize_side_table,
    with_lookups,
)
from kerbstone.operators.statistics import FittedStatistics
from kerbstone.plans.cleaning import UNKNOWN_MARKER
from kerbstone.schema import (
    CASUALTIES,
    COUNT_COLUMNS,
    ONE_HOT_COLUMNS,
    ROW_ORDER,
    VEHICLES,
)
from kerbstone.sources.tables import read_table, store
from kerbstone.sources.versions import VersionedOutput
from kerbstone.workspace import resolve_output_folder

DATE_BINS = 10
TOP_JUNCTIONS = 4


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Parse ``accident_date`` and add ``week_number``, ``isweekend`` and ``ismidnight``.

    Call this before ``day_of_week`` is encoded, since weekends are identified by day name.
    """
    return df.withColumn("accident_date", parse_date("accident_date")).withColumns(
        {
            "week_number": F.weekofyear("accident_date"),
            "isweekend": is_weekend("day_of_week"),
            "ismidnight": in_small_hours("accident_time"),
        }
    )


def treat_count_outliers(df: DataFrame, stats: FittedStatistics) -> DataFrame:
    """Replace vehicle count outliers with the median and winsorize the casualty counts."""
    treated_df = outliers.replace_sigma_outliers(df, VEHICLES, stats)
    return outliers.winsorize(treated_df, CASUALTIES, stats)


def fit_date_deciles(
    df: DataFrame, scope: Sequence[str] = (), strict: bool = True
) -> SideTable:
    """Compute the decile edges of a parsed ``accident_date``, in days since 1970-01-01.

    Duplicate edges fail the job if ``strict``, and otherwise leave a bin empty.
    """
    edges = scaling.fit_bin_edges(df, F.unix_date("accident_date"), DATE_BINS, scope)
    if strict:
        scaling.validate_distinct_edges(edges, "date decile")
    return edges


def with_date_bins(
    df: DataFrame, edges: SideTable, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``binned_date``, ``binned_date_lo`` and ``binned_date_hi``."""
    return scaling.with_quantile_bin(
        df, F.unix_date("accident_date"), edges, "binned_date", scope
    )


@job
def calendar_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse date and time, and derive the week, month, hour, weekend and night-time features.

    Writes the unparseable values and their counts to ``unreadable``.
    """
    accidents = read_table(spark, data_dir, "accidents")
    parsers = {"accident_date": parse_date, "accident_time": hour_of}
    unparseable_df = accidents.withColumns(
        {
            name: F.when(parse(name).isNull(), F.col(name))
            for name, parse in parsers.items()
        }
    )
    store(
        value_counts(unparseable_df, list(parsers)),
        resolve_output_folder(spark, out_dir) / "unreadable",
    )
    return with_calendar_features(accidents).select(
        ROW_ORDER,
        "accident_date",
        "week_number",
        F.month("accident_date").alias("month_no"),
        hour_of("accident_time").alias("hour_no"),
        "isweekend",
        "ismidnight",
    )


@job
def one_hot_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode seven categorical columns, with one indicator per label found in the data.

    Writes the wide table and its indicator list as one version of ``one_hot``. Its schema depends
    on the data, so the result instead holds a ``bits`` string and the active indicator names.
    """
    accidents = (
        read_table(spark, data_dir, "accidents")
        .transform(recode_containing, "junction_control", UNKNOWN_MARKER)
        .transform(null_containing, ONE_HOT_COLUMNS)
    )
    vocabulary = indicators.list_indicators(
        count_label_frequencies(accidents, ONE_HOT_COLUMNS)
    )
    with VersionedOutput(
        resolve_output_folder(spark, out_dir) / "one_hot"
    ).publish() as version:
        store(
            indicators.one_hot(accidents, ONE_HOT_COLUMNS, vocabulary),
            version.folder / "facts",
        )
        version.folder.add_json(
            "indicators.json", [indicator._asdict() for indicator in vocabulary]
        )
    return accidents.select(
        ROW_ORDER,
        indicators.indicator_bitstring(vocabulary).alias("bits"),
        indicators.active_indicator_names(ONE_HOT_COLUMNS).alias("indicators"),
    )


@job
def one_hot_top_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the four most frequent junction types; all other types encode as zeros."""
    column = "junction_detail"
    accidents = null_containing(read_table(spark, data_dir, "accidents"), [column])
    top_junctions = materialize_side_table(
        top_categories(accidents, column, TOP_JUNCTIONS)
    )
    rank_col = F.col("place")
    return with_lookups(
        accidents, {"place": top_junctions.look_up({"value": column}, "place")}
    ).select(
        ROW_ORDER,
        *(
            flag(rank_col == rank).alias(f"top_{rank}")
            for rank in range(1, TOP_JUNCTIONS + 1)
        ),
        F.when(rank_col.isNotNull(), F.col(column)).alias("top_label"),
    )


@job
def treat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat outliers in the vehicle and casualty counts, and flag the changed values.

    Vehicle counts more than three standard deviations above the mean are replaced with the median.
    Casualty counts are clamped to their 10th and 90th percentiles.
    """
    accidents = read_table(spark, data_dir, "accidents")
    stats = FittedStatistics.fit(
        accidents, COUNT_COLUMNS, outliers.OUTLIER_TREATMENT_QUANTILES
    )
    counts = accidents.select(
        ROW_ORDER, *COUNT_COLUMNS, F.struct(*COUNT_COLUMNS).alias("raw")
    )
    return treat_count_outliers(counts, stats).selectExpr(
        ROW_ORDER,
        *COUNT_COLUMNS,
        f"NOT {VEHICLES} <=> raw.{VEHICLES} AS vehicles_changed",
        f"NOT {CASUALTIES} <=> raw.{CASUALTIES} AS casualties_changed",
    )


@job
def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the vehicle count, casualty count and speed limit to the range 0 to 1."""
    columns = [*COUNT_COLUMNS, "speed_limit"]
    accidents = read_table(spark, data_dir, "accidents").select(ROW_ORDER, *columns)
    return scaling.minmax_scale(accidents, columns)


@job
def date_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a date decile bin, failing if the bin edges are not distinct."""
    dates_df = read_table(spark, data_dir, "accidents").select(
        ROW_ORDER, parse_date("accident_date").alias("accident_date")
    )
    return with_date_bins(dates_df, fit_date_deciles(dates_df)).drop("accident_date")
