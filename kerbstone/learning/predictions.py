"""Models that are trained on the accident history and score new reports.

Label and feature cardinality is unbounded, and neither is collected to the driver. The severity and
casualty models use target encoding: each feature value is replaced by its mean outcome, smoothed
towards the global mean. The encodings are joined in as a lookup table, and a regression is fitted
on the resulting fixed-width vectors. The weather model uses only frequency tables.

Nulls are treated as their own category and values unseen in training are neutral, so every report
gets a score. Records with identical features are aggregated into one weighted example, so training
iterates over the distinct feature combinations, which are far fewer than the accidents.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.dates import in_small_hours, is_weekend, parse_date
from kerbstone.jobs import job
from kerbstone.operators.side_tables import (
    SideTable,
    materialize_side_table,
    with_lookups,
)
from kerbstone.plans.cleaning import null_unknowns
from kerbstone.schema import CASUALTIES, SEVERITIES, SURFACE, VEHICLES
from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import read_stored_table, read_table, store
from kerbstone.sources.versions import VersionedOutput
from kerbstone.workspace import checkpoint, run_in_parallel, resolve_output_folder

log = logging.getLogger(__name__)

WEATHER_COLUMN = "weather_conditions"

ROAD_AND_CONDITION_COLUMNS = (
    "first_road_class",
    "road_type",
    "speed_limit",
    "junction_detail",
    "light_conditions",
    SURFACE,
    "urban_or_rural_area",
)

# Lower bounds of the vehicle count buckets.
VEHICLE_BANDS = (1, 2, 3, 4, 5, 6, 10)

# Smoothing strength: the weight of the global mean, as a pseudo-count of accidents.
PRIOR_ACCIDENTS = 20.0

# L2 (ridge) regularization strength, expressed as a number of accidents.
PENALTY_ACCIDENTS = 3.0

MAX_ITERATIONS = 200
TOLERANCE = 1e-5

# Added to every prediction so that it is never exactly zero.
_EPSILON = 1e-9


def _build_feature_struct(features: Mapping[str, Column]) -> Column:
    """Build a struct of non-null strings: each value prefixed with ``=``, or empty if null."""
    fields = (
        F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("")).alias(name)
        for name, value in features.items()
    )
    return F.struct(*fields).alias("features")


def _explode_features(df: DataFrame) -> DataFrame:
    """Explode the ``features`` struct into one row per field, as ``feature`` and ``value``."""
    feature_names = df.schema["features"].dataType.names
    structs_sql = ", ".join(
        f"struct('{name}' AS feature, features.{name} AS value)"
        for name in feature_names
    )
    return df.selectExpr("*", f"inline(array({structs_sql}))")


def accident_features() -> Column:
    """Build the road, condition, time and vehicle features, excluding all outcome columns."""
    bucket_cases = " ".join(
        f"WHEN {VEHICLES} >= {lower} THEN {lower}" for lower in reversed(VEHICLE_BANDS)
    )
    derived_features = {
        "vehicles": F.expr(f"CASE {bucket_cases} END"),
        "weekend": is_weekend("day_of_week"),
        "small_hours": in_small_hours("accident_time"),
    }
    return _build_feature_struct(
        {name: F.col(name) for name in ROAD_AND_CONDITION_COLUMNS} | derived_features
    )


@dataclass(frozen=True)
class OutcomeModel:
    """A target encoding table ``(feature, value, evidence)`` and the regression fitted on it."""

    encodings: SideTable
    regression: PipelineModel
    converged: bool

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        targets: Mapping[str, Column],
        estimator: Estimator,
        get_num_iterations: Callable[..., int],
    ) -> OutcomeModel:
        """Fit on ``(features, label, weight)``. Non-convergence is logged and flagged on the model.

        For each target, a value is encoded as ``log(smoothed mean / global mean)``.
        """
        examples = checkpoint(examples)
        weight_sum = F.sum("weight")
        target_sums = {
            name: F.sum(F.col("weight") * target) for name, target in targets.items()
        }
        num_accidents, *global_means = examples.agg(
            weight_sum, *(s / weight_sum for s in target_sums.values())
        ).first()
        encoding_exprs = (
            F.log(
                (target_sums[name] / mean + PRIOR_ACCIDENTS)
                / (weight_sum + PRIOR_ACCIDENTS)
            ).alias(name)
            for name, mean in zip(target_sums, global_means)
        )
        by_value = _explode_features(examples).groupBy("feature", "value")
        encodings = materialize_side_table(
            by_value.agg(F.struct(*encoding_exprs).alias("evidence"))
        )

        estimator.setParams(
            weightCol="weight",
            regParam=PENALTY_ACCIDENTS / num_accidents,
            tol=TOLERANCE,
        )
        regression = estimator.fit(checkpoint(_encode_features(examples, encodings)))
        converged = get_num_iterations(regression.summary) < estimator.getMaxIter()
        if not converged:
            log.warning(
                "The model has not converged after %d iterations",
                estimator.getMaxIter(),
            )
        return cls(encodings, PipelineModel([regression]), converged)

    @classmethod
    def load(cls, folder: Folder) -> OutcomeModel:
        """Load the current model version from a job's output folder."""
        version = VersionedOutput(folder / "model").current()
        encodings = materialize_side_table(
            read_stored_table(version.folder / "encodings")
        )
        regression = PipelineModel.load((version.folder / "regression").path)
        return cls(encodings, regression, version.notes["converged"])

    def save(self, folder: Folder) -> None:
        """Publish a new version of the ``model`` output."""
        with VersionedOutput(folder / "model").publish(
            converged=self.converged
        ) as version:
            run_in_parallel(
                folder.spark,
                lambda: store(self.encodings.frame, version.folder / "encodings"),
                lambda: self.regression.save((version.folder / "regression").path),
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the regression's output columns to a DataFrame with a ``features`` column."""
        return self.regression.transform(_encode_features(df, self.encodings))


def _encode_features(df: DataFrame, encodings: SideTable) -> DataFrame:
    """Replace the ``features`` struct with a vector of target encodings."""
    feature_names = df.schema["features"].dataType.names
    target_names = encodings.frame.schema["evidence"].dataType.names
    features = F.col("features")
    lookups = {
        name: encodings.part("feature", name).look_up(
            {"value": features[name]}, "evidence"
        )
        for name in feature_names
    }
    elements_sql = ", ".join(
        f"coalesce({name}.{target}, 0)"
        for name in feature_names
        for target in target_names
    )
    vector = array_to_vector(F.expr(f"array({elements_sql})"))
    return with_lookups(df, lookups).withColumn("features", vector).drop(*feature_names)


def _add_prior_examples(examples: DataFrame, *labels: float) -> DataFrame:
    """Add a low-weight, featureless example per label, in case the training data lacks it."""
    prior_examples = examples.sparkSession.range(1).select(
        F.explode(F.lit(list(labels))).alias("label"), F.lit(0.5).alias("weight")
    )
    return examples.unionByName(prior_examples, allowMissingColumns=True)


def train_severity_model(
    history: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> OutcomeModel:
    """Fit a multinomial logistic regression on accidents with one of the three known severities."""
    label = F.array_position(F.lit(list(SEVERITIES)), F.col("accident_severity")) - 1
    examples = history.groupBy(accident_features(), label.alias("label")).agg(
        F.expr("count(*) weight")
    )
    return OutcomeModel.fit(
        _add_prior_examples(examples.where("label >= 0"), *range(len(SEVERITIES))),
        {"severe": F.expr("int(label > 0)"), "fatal": F.expr("int(label = 2)")},
        LogisticRegression(family="multinomial", maxIter=max_iterations),
        lambda summary: summary.totalIterations,
    )


def train_casualty_model(
    history: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> OutcomeModel:
    """Fit a Poisson regression on accidents with at least one casualty."""
    examples = (
        history.where(F.col(CASUALTIES) >= 1)
        .groupBy(accident_features())
        .agg(F.avg(CASUALTIES).alias("label"), F.count("*").alias("weight"))
    )
    return OutcomeModel.fit(
        _add_prior_examples(examples, 1.0),
        {"casualties": F.col("label")},
        GeneralizedLinearRegression(
            family="poisson", link="log", maxIter=max_iterations
        ),
        lambda summary: summary.numIterations,
    )


def _read_accident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_unknowns(read_table(spark, data_dir, "accidents"))


def extract_new_reports(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``update_id`` and the given columns (e.g. features) from new reports, deduplicated."""
    reports = null_unknowns(messages).where("change_type = 'report'")
    return reports.select("update_id", *columns).distinct()


def _read_reports_to_score(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return extract_new_reports(
        read_table(spark, data_dir, "accident_updates"), *columns
    )


@job
def predict_severity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each new report's probability of being slight, serious or fatal from its features.

    Saves the ``model`` output with its encodings and convergence status.
    """
    model = train_severity_model(
        _read_accident_history(spark, data_dir), max_iterations
    )
    model.save(resolve_output_folder(spark, out_dir))
    scored = model.score(_read_reports_to_score(spark, data_dir, accident_features()))
    normalizer = 1 + len(SEVERITIES) * _EPSILON
    probability_exprs = (
        f"(shares[{index}] + {_EPSILON}) / {normalizer} AS p_{label.lower()}"
        for index, label in enumerate(SEVERITIES)
    )
    probabilities_df = scored.withColumn("shares", vector_to_array("probability"))
    return probabilities_df.selectExpr("update_id", *probability_exprs)


@job
def predict_casualties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each new report's expected number of casualties from its features.

    Saves the ``model`` output with its encodings and convergence status.
    """
    model = train_casualty_model(
        _read_accident_history(spark, data_dir), max_iterations
    )
    model.save(resolve_output_folder(spark, out_dir))
    scored = model.score(_read_reports_to_score(spark, data_dir, accident_features()))
    return scored.selectExpr(
        "update_id", f"prediction + {_EPSILON} AS expected_casualties"
    )


def weather_features() -> Column:
    """Build the weather features. A wet road implies rain in some months and thaw in others."""
    month = F.month(parse_date("accident_date")).cast("string")
    return _build_feature_struct(
        {
            "surface": F.col(SURFACE),
            "surface_in_month": F.to_json(F.array(SURFACE, month)),
            "light": F.col("light_conditions"),
            "hazard": F.col("carriageway_hazards"),
        }
    )


def predict_most_likely_weather(
    history: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Return ``(features, predicted_weather)`` for each distinct ``weather_features`` value given.

    A label's score is its count for the surface and month, with backoff to the surface alone and
    then to the global prior. Light and hazard each contribute a factor, as in naive Bayes. A feature
    value never seen with a label does not affect its score, so only observed counts are joined, and
    the most frequent label is the fallback for all labels that match no feature value. Ties are
    broken by the smallest label.
    """
    labelled = history.where(F.col(WEATHER_COLUMN).isNotNull()).select(
        weather_features(), WEATHER_COLUMN
    )
    counts = checkpoint(
        _explode_features(labelled).groupBy("feature", "value", WEATHER_COLUMN).count()
    )
    surface_counts = counts.where("feature = 'surface'")
    (num_accidents,) = surface_counts.agg(F.sum("count")).first()
    priors = surface_counts.groupBy(WEATHER_COLUMN).agg(
        (F.sum("count") / num_accidents).alias("prior")
    )
    surface_totals = surface_counts.groupBy("feature", "value").agg(
        F.sum("count").alias("total")
    )
    feature_stats = materialize_side_table(surface_totals).join_to(
        materialize_side_table(priors).join_to(counts, [WEATHER_COLUMN]),
        ["feature", "value"],
    )
    most_frequent_label = priors.orderBy(F.desc("prior"), WEATHER_COLUMN).limit(1)
    fallback = most_frequent_label.selectExpr("*", "'any' AS feature", "'' AS value")

    features_with_fallback = features_df.select(
        F.col("features").withField("any", F.lit("")).alias("features")
    )
    matched_stats = materialize_side_table(
        feature_stats.unionByName(fallback, allowMissingColumns=True)
    ).join_to(_explode_features(features_with_fallback), ["feature", "value"], "inner")
    log_score_sql = f"""
        ln(sum(CASE feature WHEN 'surface_in_month' THEN count
                            WHEN 'surface' THEN {PRIOR_ACCIDENTS}D * count / total ELSE 0 END)
           + max(prior) / {PRIOR_ACCIDENTS}D)
        + sum(if(feature IN ('light', 'hazard'), log1p(count / ({PRIOR_ACCIDENTS}D * prior)), 0))"""
    return (
        matched_stats.groupBy(
            F.col("features").dropFields("any").alias("features"), WEATHER_COLUMN
        )
        .agg(F.expr(f"{log_score_sql} AS weight"))
        .groupBy("features")
        .agg(
            F.expr(
                f"min(struct(-weight, {WEATHER_COLUMN})).{WEATHER_COLUMN} AS predicted_weather"
            )
        )
    )


@job
def learned_weather_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weather in new reports with the most likely weather for their conditions.

    This outperforms mode imputation per road surface, mainly because it accounts for seasonality.
    Any label in the training data can be predicted, however rare it is.
    """
    reports = checkpoint(
        _read_reports_to_score(spark, data_dir, weather_features(), WEATHER_COLUMN)
    )
    predictions = predict_most_likely_weather(
        _read_accident_history(spark, data_dir), reports.select("features").distinct()
    )
    return (
        materialize_side_table(predictions)
        .join_to(reports, ["features"])
        .selectExpr(
            "update_id",
            f"{WEATHER_COLUMN} IS NULL AS was_missing",
            "predicted_weather",
            f"coalesce({WEATHER_COLUMN}, predicted_weather) AS filled_weather",
        )
    )
