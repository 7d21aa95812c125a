"""Tests for the ML jobs, including that models beat simple baselines on held-out reports."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from kerbstone.learning import clustering, predictions
from kerbstone.plans.shared_sql import IS_NIGHT_SQL, IS_WEEKEND_SQL, resolve_alias_sql
from kerbstone.schema import SEVERITIES
from kerbstone.sources.tables import read_table, table_path
from tests import made_up
from tests.comparing import rows, run_sql
from tests.made_up import frame, message, record


@pytest.fixture(scope="module")
def history(sample_dir):
    return pd.read_parquet(table_path(sample_dir, "accidents"))


def join_scores_to_messages(scores, data_dir):
    """Join scores to report messages, asserting that each report has exactly one score."""
    messages = pd.read_parquet(table_path(data_dir, "accident_updates"))
    reports = messages[messages["change_type"] == "report"].drop_duplicates("update_id")
    scores = scores.toArrow().to_pandas()
    assert sorted(scores["update_id"]) == sorted(reports["update_id"])
    return reports.merge(scores, on="update_id")


def test_severity_model_beats_class_prior_baseline(spark, sample_dir, history):
    scored = join_scores_to_messages(
        predictions.predict_severity(spark, sample_dir), sample_dir
    )
    probabilities = scored[["p_slight", "p_serious", "p_fatal"]].to_numpy()
    assert probabilities.min() > 0 and np.allclose(
        probabilities.sum(axis=1), 1, rtol=0, atol=1e-9
    )
    y_true = scored[["accident_severity"]].to_numpy() == np.array(SEVERITIES)
    counts = history["accident_severity"].value_counts()[list(SEVERITIES)].to_numpy()
    loss, baseline = (
        -(y_true * np.log(p)).sum() for p in (probabilities, counts / counts.sum())
    )
    assert loss < 0.95 * baseline


def test_casualty_model_beats_mean_baseline_and_matches_after_reload(
    spark, sample_dir, history, folder
):
    scores_df = predictions.predict_casualties(spark, sample_dir, folder.path)
    scored = join_scores_to_messages(scores_df, sample_dir)
    assert np.isfinite(np.log(scored["expected_casualties"])).all()
    with_casualties = scored[scored["number_of_casualties"] >= 1]
    y_true = with_casualties["number_of_casualties"]
    y_train = history["number_of_casualties"]
    loss, baseline = (
        (y_true * np.log(y_true / y_pred) - y_true + y_pred).mean()
        for y_pred in (
            with_casualties["expected_casualties"],
            y_train[y_train >= 1].mean(),
        )
    )
    assert loss < 0.9 * baseline

    model = predictions.OutcomeModel.load(folder)
    assert model.converged
    messages_df = read_table(spark, sample_dir, "accident_updates")
    rescored_df = model.score(
        predictions.extract_new_reports(messages_df, predictions.accident_features())
    )
    expected = dict(zip(scored["update_id"], scored["expected_casualties"]))
    assert dict(rows(rescored_df.select("update_id", "prediction"))) == pytest.approx(
        expected
    )


def test_weather_imputation_beats_per_surface_mode_baseline(spark, sample_dir, history):
    scored = join_scores_to_messages(
        predictions.learned_weather_imputation(spark, sample_dir), sample_dir
    )
    reported_weather = scored["weather_conditions"]
    assert (
        scored["was_missing"] == reported_weather.str.contains("missing", na=True)
    ).all()
    imputed_weather = reported_weather.mask(
        scored["was_missing"], scored["predicted_weather"]
    )
    assert (scored["filled_weather"] == imputed_weather).all()
    labelled_history = history[
        ~history["weather_conditions"].str.contains("missing", na=True)
    ]
    by_surface = labelled_history.groupby("road_surface_conditions")[
        "weather_conditions"
    ]
    modes = by_surface.agg(lambda weather: weather.mode()[0])
    accuracy, baseline = (
        (y_pred == reported_weather)[~scored["was_missing"]].mean()
        for y_pred in (
            scored["predicted_weather"],
            scored["road_surface_conditions"].map(modes),
        )
    )
    assert accuracy > baseline + 0.02


@pytest.mark.parametrize(
    ("job", "score"),
    [
        (predictions.predict_severity, "p_fatal"),
        (predictions.predict_casualties, "expected_casualties"),
        (predictions.learned_weather_imputation, "predicted_weather"),
    ],
)
def test_every_report_is_scored_without_target_leakage(spark, tmp_path, job, score):
    messages = [
        message(1, 1),
        message(
            2,
            1,
            accident_severity="Fatal",
            number_of_casualties=9,
            weather_conditions="Fog",
        ),
        message(3, 1, **dict.fromkeys(record())),
        message(4, 1, road_surface_conditions="Lava", number_of_vehicles=2**31 - 1),
    ]
    tables = {"accidents": made_up.accidents(record()), "accident_updates": messages}
    result_df = job(spark, made_up.write_tables(tmp_path, **tables))
    scores = dict(rows(result_df.select("update_id", score)))
    assert len(scores) == 4 and all(scores.values())
    assert scores[1] == scores[2]


def test_every_weather_label_can_be_predicted(spark, tmp_path):
    def make_conditions(index):
        return {
            "road_surface_conditions": f"surface {index}",
            "weather_conditions": f"sky {index}",
        }

    history = made_up.accidents(
        *(record(**make_conditions(n)) for n in range(40) for _ in range(1 + 3 * n))
    )
    reports = [
        message(n, 1, accident_date="1/7/2005", **make_conditions(n)) for n in range(41)
    ]
    data_dir = made_up.write_tables(
        tmp_path, accidents=history, accident_updates=reports
    )
    imputed_df = predictions.learned_weather_imputation(spark, data_dir)
    assert rows(imputed_df.select("update_id", "predicted_weather")) == [
        (n, f"sky {min(n, 39)}") for n in range(41)
    ]


def test_models_learn_from_rarest_category_of_high_cardinality_feature(spark, tmp_path):
    common_records = (record(road_type=f"kind {n // 6}") for n in range(6 * 2500))
    rare_records = [
        record(road_type="rarest", accident_severity="Fatal", number_of_casualties=9)
    ] * 5
    reports = [message(1, 1, road_type="kind 7"), message(2, 1, road_type="rarest")]
    history = made_up.accidents(*common_records, *rare_records)
    data_dir = made_up.write_tables(
        tmp_path, accidents=history, accident_updates=reports
    )
    common_prediction, rare_prediction = rows(
        predictions.predict_casualties(spark, data_dir)
    )
    assert rare_prediction[1] > 4 * common_prediction[1]
    common_prediction, rare_prediction = rows(
        predictions.predict_severity(spark, data_dir)
    )
    assert rare_prediction[3] > 0.5 > 100 * common_prediction[3]


def test_non_convergence_is_reported(spark, odd_dir, folder, caplog):
    predictions.predict_severity(spark, odd_dir, folder.path, max_iterations=2)
    assert "not converged" in caplog.text
    assert not predictions.OutcomeModel.load(folder).converged


def test_districts_are_assigned_to_nearest_centroid(spark, sample_dir):
    actual = pd.DataFrame(rows(clustering.cluster_district_profiles(spark, sample_dir)))
    profiles = actual[[1, 2, 3, 4]].to_numpy()
    clusters = actual[5].to_numpy()
    profiles_sql = f"""
        SELECT {resolve_alias_sql("local_authority_district")} AS district, avg({IS_WEEKEND_SQL}), avg({IS_NIGHT_SQL}),
               count_if(accident_severity IN ('Serious', 'Fatal') IS TRUE) / count(*),
               count_if(urban_or_rural_area IS NOT DISTINCT FROM 'Urban') / count(*)
        FROM accidents WHERE NOT contains(local_authority_district, 'missing')
        GROUP BY 1 ORDER BY 1"""
    assert np.allclose(
        profiles, run_sql(profiles_sql, sample_dir).to_pandas().iloc[:, 1:]
    )
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).all()


def test_each_distinct_point_forms_a_cluster_when_fewer_than_k(spark):
    points_df = frame(spark, "id INT, x DOUBLE", (1, 0.5), (2, 0.0), (3, 0.5))
    assert rows(clustering.assign_clusters(points_df, ["x"], 5).drop("x")) == [
        (1, 1),
        (2, 0),
        (3, 1),
    ]
