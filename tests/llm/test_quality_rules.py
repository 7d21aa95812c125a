"""Test line-level quality rules on examples, and document-level counts against brute force."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from kerbstone.llm.quality_rules import (
    QualityRules,
    clean_documents,
    evaluate_documents,
)
from tests.comparing import get_physical_plan, rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    split_on_ascii_whitespace,
    generate_prose,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

LINE_CASES = {
    "A plain sentence.": None,
    "No.": None,
    "He asked: “Why?”": None,
    "It ended. 555-0100": None,
    "今日は晴れです。明日は雨": None,
    "If a > b and b > c, then the first of these three numbers is the greatest, "
    "as we all know.": None,
    "  ": None,
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "» Read more...": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "The privacy policy was " + "very, " * 40 + "long.": None,
    "a heading without an end": "punctuation",
    "Buy*** now### cheap$$$ pills.": "punctuation",
    "WOW!! SO!! GOOD!!": "punctuation",
}


def compute_expected_counts(text):
    words = split_on_ascii_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if split_on_ascii_whitespace(line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "A ", "#\n", "\n"], k=n)) for n in range(150)
    ]
    records = [
        (None, "a a a a"),
        (-1, "x"),
        (-1, "x"),
        *enumerate([*EDGE_CASE_TEXTS, *repetitive_texts]),
    ]
    evaluated_df = evaluate_documents(documents(spark, records))
    assert rows(evaluated_df.select("doc_id", *COUNT_COLUMNS)) == [
        (n, *compute_expected_counts(text)) for n, text in records
    ]
    assert evaluated_df.where("base_failed AND kept").isEmpty()


def test_reports_expected_failed_rule_for_each_line(spark):
    evaluated_df = documents(spark, enumerate(LINE_CASES)).select(
        "text", QualityRules().failed_by(F.col("text"))
    )
    assert dict(evaluated_df.collect()) == LINE_CASES


def test_removes_failing_lines_then_drops_documents_over_removal_limit(spark):
    body = generate_prose(60, 1)
    body += "." * (-len(body.replace("\n", "")) % 4)
    line_at_limit = "x" * (len(body.replace("\n", "")) // 4)
    texts = [
        f"Home\n{body}\n\nWe use cookies.",
        f"{body}\n{line_at_limit}",
        f"{body}\n{line_at_limit}x",
        generate_prose(50, 2),
        generate_prose(49, 2),
        None,
    ]
    docs_df = documents(spark, enumerate(texts)).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected_texts = {0: f"{body}\n", 1: body, 3: texts[3]}
    assert rows(cleaned_df.select("doc_id", "text", "n_chars", "kept")) == [
        (doc_id, text, len(text), "clash") for doc_id, text in expected_texts.items()
    ]
    first_doc = evaluate_documents(docs_df).where("doc_id = 0").first()
    assert (
        first_doc.n_navigation_lines,
        first_doc.n_boilerplate_lines,
        first_doc.n_punctuation_lines,
    ) == (1, 1, 0)


def test_handles_empty_input(spark):
    assert evaluate_documents(documents(spark, [])).count() == 0
    assert clean_documents(documents(spark, [])).count() == 0


def test_cleaning_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        clean_documents(spark.range(9).selectExpr("id AS doc_id", "string(id) text"))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
