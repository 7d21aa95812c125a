"""Score text quality with a sparse rule ensemble over text statistics.

The model is fitted on a bounded sample of labelled documents. Its rules are then compiled into one
column expression, so scoring a corpus needs neither a Python UDF nor a shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.columns import evaluate_once
from kerbstone.llm.expressions import (
    with_computed_column,
    non_blank_lines,
    text_or_empty,
    split_words,
)
from kerbstone.llm.quality_rules import SYMBOL_PATTERN
from kerbstone.llm.rule_ensemble import RuleEnsemble, RuleLearner

MAX_TRAINING_ROWS = 20_000


def text_statistics(text: Column) -> Column:
    """Return a struct of the classifier's features, all finite and language-independent."""

    def compute_features(parsed: Column) -> Column:
        text = parsed["text"]
        words = parsed["words"]
        lines = parsed["lines"]
        n_words = F.size(words)

        def per_word(count: Column) -> Column:
            return count / F.greatest(n_words, F.lit(1))

        def per_line(count: Column) -> Column:
            return count / F.greatest(F.size(lines), F.lit(1))

        def matches_per_word(pattern: str) -> Column:
            return per_word(F.regexp_count(text, F.lit(pattern)))

        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i - 1)
        )
        punctuated_lines = F.filter(
            lines, lambda line: F.substring(F.rtrim(line), -1, 1).isin(*".!?")
        )
        n_distinct_words = F.size(
            F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))
        )
        features = {
            "words": n_words,
            "chars_per_word": per_word(F.length(text)),
            # The Heaps' law exponent, which is less sensitive to length than the type-token ratio.
            "word_variety": F.log1p(n_distinct_words)
            / F.log(F.greatest(n_words + 1, F.lit(2))),
            "echo_share": per_word(F.size(consecutive_repeats)),
            "short_word_share": per_word(
                F.size(F.filter(words, lambda w: F.length(w) <= 3))
            ),
            "capitals_per_word": matches_per_word(r"\p{Lu}"),
            "digits_per_word": matches_per_word("[0-9]"),
            "symbols_per_word": matches_per_word(SYMBOL_PATTERN),
            "marks_per_word": matches_per_word("[.,;:!?]"),
            "words_per_line": per_line(n_words),
            "finished_line_share": per_line(F.size(punctuated_lines)),
            "repeated_line_share": per_line(
                F.size(lines) - F.size(F.array_distinct(lines))
            ),
        }
        return F.struct(
            *(value.cast("double").alias(name) for name, value in features.items())
        )

    def parse_text(text: Column) -> Column:
        words = split_words(text)
        lines = non_blank_lines(text)
        return F.struct(text.alias("text"), words.alias("words"), lines.alias("lines"))

    return evaluate_once(evaluate_once(text, parse_text), compute_features)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    learner: RuleLearner = RuleLearner(),
) -> RuleEnsemble:
    """Fit a text-only classifier to ``labels (doc_id, quality)``, where 1 is good and 0 is bad.

    At most ``max_training_rows`` labelled documents are sampled by a hash of their id, and their
    features are collected to the driver without the text. Labels that are null or not 0 or 1, have
    a null id, or conflict for the same id are ignored. Duplicate rows count once. With no valid
    labels every score is 0.5, and with a single class every score is the smoothed base rate.
    """
    valid_labels_df = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .where("low = high")
        .selectExpr("doc_id", "low = 1 AS is_good")
    )
    hash_order = (F.xxhash64("doc_id"), "doc_id")
    sampled_labels_df = valid_labels_df.orderBy(*hash_order).limit(max_training_rows)
    training_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select("doc_id", "is_good", text_statistics(text_or_empty()).alias("features"))
        .distinct()
        .orderBy(*hash_order, "features")
        .limit(max_training_rows)
    )
    rows = training_df.collect()
    feature_names = training_df.schema["features"].dataType.names
    features = np.array([row.features for row in rows], float).reshape(
        len(rows), len(feature_names)
    )
    return learner.fit(
        dict(zip(feature_names, features.T)),
        np.array([row.is_good for row in rows], bool),
    )


def quality_score(model: RuleEnsemble) -> Column:
    """Return the probability that the ``text`` column is good. Null is scored as empty text."""
    return evaluate_once(text_statistics(text_or_empty()), model.probability)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicate rows and null ids.

    Other columns are ignored, texts are scored without truncation, and an empty table returns no
    rows.
    """
    scored_df, score = with_computed_column(
        docs.select("doc_id", "text"), quality_score(model)
    )
    return scored_df.select("doc_id", score.alias("score"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Return the rows scoring at least ``min_score``, preserving all columns."""
    return docs.where(quality_score(model) >= min_score)
