"""Test the rule ensemble for lasso optimality, held-out accuracy and edge-case labels."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbstone.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from kerbstone.llm.queries import quality_scores
from kerbstone.llm.rule_ensemble import RuleLearner, fit_lasso_logistic
from kerbstone.llm.tables import read_corpus_table
from tests.comparing import get_physical_plan, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose, table


def labels(spark, records):
    return table(spark, list(records), "doc_id long, quality int")


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    rule_matrix = rng.random((2000, 30)) < 0.3
    y_true = rng.random(2000) < np.where(
        rule_matrix[:, 0], 0.9, np.where(rule_matrix[:, 1], 0.1, 0.5)
    )
    intercept, weights = fit_lasso_logistic(rule_matrix, y_true, penalty=0.015)
    residuals = 1 / (1 + np.exp(-intercept - rule_matrix @ weights)) - y_true
    gradient = residuals @ rule_matrix / len(y_true)
    assert abs(residuals.mean()) < 1e-4
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-0.015, 0.015], abs=1e-4)
    assert np.abs(gradient[2:]).max() <= 0.015 + 1e-4


def test_learns_conjunction_from_noisy_labels_and_compiles_to_spark_expression(spark):
    rng = np.random.default_rng(2)
    features = {name: rng.random(4000) for name in "abc"}
    y_true = (features["a"] > 0.4) & (features["b"] <= 0.7)
    y_noisy = y_true ^ (rng.random(4000) < 0.05)
    model = RuleLearner().fit(
        {name: v[:3000] for name, v in features.items()}, y_noisy[:3000]
    )
    assert len(model.rules) < 40
    assert "a > 0.4" in str(model) or "a > 0.39" in str(model)
    held_out_df = spark.createDataFrame(pa.table(features | {"truth": y_true})[3000:])
    is_correct = (model.probability(F.struct(*"abc")) >= 0.5) == F.col("truth")
    assert held_out_df.where(is_correct).count() >= 985

    for row in held_out_df.withColumn(
        "score", model.probability(F.struct(*"abc"))
    ).collect():
        rule_matches = (
            all((row[c.feature] > c.threshold) == c.above for c in r)
            for r in model.rules
        )
        log_odds = model.intercept + sum(compress(model.weights, rule_matches))
        assert row.score == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_held_out_recall_on_sample_data(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir)
    labelled_df = scores_df.where("held_out").join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    recall = dict(
        labelled_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recall[1] >= 0.97
    assert recall[0] >= 0.7
    assert "Python" not in get_physical_plan(scores_df)


def test_handles_edge_case_texts_and_labels(spark):
    # Even-numbered texts are deliberately corrupted to serve as low-quality examples.
    texts = [
        (
            generate_prose(80, n)
            if n % 2
            else generate_prose(80, n).upper().replace(" ", "!! ")
        )
        for n in range(60)
    ]
    docs_df = documents(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (1, texts[1]), (None, texts[0])]
    )
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, 1),
        (60, 0),
        (61, None),
        (62, 7),
        (999, 0),
    ]
    model = fit_quality_model(
        docs_df, labels(spark, [*((n, n % 2) for n in range(40)), *edge_case_labels])
    )
    scores = rows(score_quality(docs_df, model))
    assert len(scores) == docs_df.count()
    assert all(0 < score < 1 for _, score in scores)
    assert dict(scores)[60] == dict(scores)[61]
    filtered_df = filter_by_quality(docs_df, model).where(
        "doc_id < 60 OR doc_id IS NULL"
    )
    assert rows(filtered_df.select("doc_id", "score")) == [
        (n, "clash") for n in [1, *range(1, 60, 2)]
    ]


@pytest.mark.parametrize(
    ("given", "bound", "score"),
    [([], 9, 0.5), ([1, 1, 1], 9, 0.8), ([0, 0, 0], 2, 0.25)],
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, given, bound, score
):
    docs_df = documents(spark, enumerate("abc"))
    model = fit_quality_model(
        docs_df, labels(spark, enumerate(given)), max_training_rows=bound
    )
    assert [s for _, s in rows(score_quality(docs_df, model))] == pytest.approx(
        [score] * 3
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        score_quality(
            docs_df, fit_quality_model(docs_df, labels(spark, [(1, 1)]))
        ).count()
        == 0
    )
