"""Synthetic text and tables for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import frame

_SYLLABLES = "ka to mi ren sol bea dur in ost vel pra nu ché ög za li".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "kept score n_words n_tokens component_id node bucket digest row doc item hash rank partition "
    "verdict host path rule listed canonical_url start length offset sequence_id trains payload"
).split()


def words(count: int, seed: object) -> list[str]:
    """Generate random synthetic words, most of them distinct."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(word_count: int, seed: object) -> str:
    """Generate text with one ten-word sentence per line."""
    word_list = words(word_count, seed)
    return "\n".join(
        " ".join(word_list[n : n + 10]).capitalize() + "."
        for n in range(0, word_count, 10)
    )


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_on_ascii_whitespace((text or "").translate(_ASCII_LOWERCASE_TABLE))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\v\f ",
    "one",
    "One  two\tthree\nfour",
    "no-break\xa0space and\u2003em space \u3000 ideographic \x85 next \x1f unit",
    "É\u0301cole ΟΔΟΣ İstanbul ẞ 東京 🙂 \x00 nul",
    "a <|endoftext|> b<|startoftext|>c  <|endoftext|>",
    "it's 3.5, isn't it... we'll see ,and .so\r\n\r\n  on   ",
    "x" * 30_000,
    "again " * 30_000,
    generate_prose(40_000, "long"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and conflicting column names."""
    return with_conflicting_columns(
        table(spark, list(rows), "doc_id long, text string")
    )


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    return frame(spark, schema, *rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("clash") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


# None of these is a valid four-dimensional vector.
EDGE_CASE_VECTORS = [
    None,
    [],
    [1.0],
    [1, None, 1, 1],
    [1, float("nan"), 1, 1],
    [float("inf"), 1, 1, 1],
]


def embeddings(
    spark: SparkSession, rows: Sequence[tuple], element_type: str = "float"
) -> DataFrame:
    """Build a multi-partition DataFrame of ``vec_id``, ``embedding`` and conflicting column names."""
    conflicting_columns = dict.fromkeys(
        ("region", "part", "reach", "query_id", "whitened"), F.lit("clash")
    )
    df = table(spark, rows, f"vec_id long, embedding array<{element_type}>")
    return with_conflicting_columns(df).withColumns(conflicting_columns)
