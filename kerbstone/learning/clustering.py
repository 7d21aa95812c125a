"""Cluster districts by the timing, location and severity of their accidents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.columns import flag
from kerbstone.functions.dates import in_small_hours, is_weekend
from kerbstone.jobs import job
from kerbstone.operators.ranking import top_n_rows
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.plans.places import NameAliases, with_district
from kerbstone.sources.tables import read_table
from kerbstone.workspace import checkpoint

NUM_DISTRICT_CLUSTERS = 5

_SEEDS = range(20)
_MAX_ITERATIONS = 500


def build_district_profiles(accidents: DataFrame, aliases: NameAliases) -> DataFrame:
    """Compute each district's share of weekend, night-time, severe and urban accidents."""
    indicators = {
        "weekend_share": is_weekend("day_of_week"),
        "night_share": in_small_hours("accident_time"),
        "severe_share": flag(F.col("accident_severity").isin("Serious", "Fatal")),
        "urban_share": flag(F.col("urban_or_rural_area") == "Urban"),
    }
    return (
        with_district(accidents, aliases)
        .groupBy("district")
        .agg(*(F.avg(indicator).alias(name) for name, indicator in indicators.items()))
        .where("district IS NOT NULL")
    )


def assign_clusters(
    df: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> DataFrame:
    """Add ``cluster_no`` by running k-means to convergence, retrying if any cluster is empty.

    If there are at most ``num_clusters`` distinct points, each gets its own cluster.
    """
    df = checkpoint(df)
    distinct_points = materialize_side_table(
        top_n_rows(df.select(*feature_cols).distinct(), num_clusters + 1, feature_cols)
    )
    if distinct_points.row_count <= num_clusters:
        return distinct_points.join_to(df, feature_cols).selectExpr(
            *df.columns, "place - 1 AS cluster_no"
        )

    features_df = df.withColumn("features", array_to_vector(F.array(*feature_cols)))
    for seed in _SEEDS:
        kmeans = KMeans(k=num_clusters, seed=seed, tol=1e-9, maxIter=_MAX_ITERATIONS)
        model = kmeans.setPredictionCol("cluster_no").fit(features_df)
        if min(model.summary.clusterSizes) > 0:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means left a cluster empty from each of {len(_SEEDS)} starts"
    )


@job
def cluster_district_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the districts into five clusters with similar accident profiles."""
    accidents = read_table(spark, data_dir, "accidents")
    profiles = build_district_profiles(accidents, NameAliases.read(spark, data_dir))
    return assign_clusters(profiles, profiles.columns[1:], NUM_DISTRICT_CLUSTERS)
