"""Line-level quality filtering: remove non-prose lines and reject documents that lose too much text.

Follows Penedo et al., "The RefinedWeb dataset for Falcon LLM" (2023). Every rule is a row-level
column expression, so there is no shuffle. Runtime is O(n log n) in a document's word count, even
for highly repetitive text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.columns import evaluate_once
from kerbstone.llm.expressions import (
    WORD_CHAR_PATTERN,
    with_computed_column,
    non_blank_lines,
    text_or_empty,
    split_words,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

SYMBOL_PATTERN = "[#*$%&|<>]"

# Sentence terminators in Latin, Arabic, Devanagari and East Asian scripts.
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(\s|\z)|[。！？]"""

# Characters that are rare in prose: markup symbols and repeated "!" or "?". This pattern and the
# next start with a single character class, which is the fastest way to scan past ordinary text.
_NOISE_PATTERN = r"[#*$%&|<>^~=\\{}!?](?:(?<![!?])|(?=[!?])|(?<=[!?]{2}))"

# Menu item separators. The last two also appear in quotes and comparisons, so they require spaces.
_MENU_SEPARATOR_PATTERN = r"[|›·•»>](?:(?<![»>])|(?<= .)(?= ))"

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases found in legal footers, consent banners and unfinished page templates.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "items in cart",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
    "we use cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Phrase lists and thresholds for removing lines and rejecting documents."""

    # Navigation: a known label, or a line made up mostly of separators and items up to this length.
    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    max_menu_item_chars: int = 30
    # Boilerplate: a known phrase in a line up to this length. Longer lines likely just discuss it.
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    # Punctuation: no sentence terminator, or more than this fraction of noise characters.
    max_noise_share: float = 0.1
    # Documents: maximum fraction of characters (excluding newlines) that cleaning may remove.
    max_removed_share: float = 0.2
    # Documents, before cleaning: minimum word count and maximum percentage in repeated trigrams.
    min_words: int = 50
    max_repeated_percent: int = 50

    def failed_by(self, line: Column) -> Column:
        """Return the first of ``LINE_RULES`` that a line fails, or null for prose and blank lines."""
        line_length = F.length(line)
        is_label = line.rlike(
            rf"(?iu)\A\W*+({_build_alternation_pattern(self.navigation_labels)})\W*\z"
        )
        long_items = F.filter(
            F.split(line, _MENU_SEPARATOR_PATTERN),
            lambda item: F.length(item) > self.max_menu_item_chars,
        )
        is_menu = (F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)) >= 2) & (
            2 * F.length(F.concat_ws("", long_items)) < line_length
        )
        is_boilerplate = (line_length <= self.max_boilerplate_chars) & line.rlike(
            rf"(?iu)\b({_build_alternation_pattern(self.boilerplate_phrases)})\b"
        )
        is_noisy = (
            F.regexp_count(line, F.lit(_NOISE_PATTERN))
            > self.max_noise_share * line_length
        )
        has_sentence = line.endswith(".") | line.rlike(_SENTENCE_END_PATTERN)
        return (
            F.when(~line.rlike(WORD_CHAR_PATTERN), F.lit(None))
            .when(is_label | is_menu, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(~has_sentence | is_noisy, "punctuation")
        )


def _build_alternation_pattern(phrases: Sequence[str]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each document line by line and return its quality metrics and filter decision.

    Words are delimited by ASCII whitespace. The output has ``doc_id`` followed by:

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and symbols;
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: number of words covered by a trigram that occurs more than once;
    * ``base_failed``: whether the raw text has too few words or too many repeated words;
    * ``kept``: whether it passes those checks and cleaning removes at most ``max_removed_share``;
    * ``removed_share``, and ``n_<rule>_lines`` for each line rule. A line that fails several rules
      is attributed to the first one in ``LINE_RULES``;
    * ``clean_text``: the remaining lines in their original order, including blank lines.

    Null text is treated as empty: its counts are zero and it is rejected. A value equal to a
    threshold passes. Text is never truncated, and empty input returns no rows. Each input row
    produces one output row, including duplicate rows and null IDs. Other columns are ignored.
    """
    evaluated_df, evaluation = with_computed_column(
        docs.select("doc_id", "text"), _evaluate_text(text_or_empty(), rules)
    )
    return evaluated_df.select("doc_id", evaluation.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, with ``text`` cleaned.

    If present, ``n_chars`` is updated to the cleaned length. All other columns pass through
    unchanged, regardless of their names.
    """
    evaluated_df, evaluation = with_computed_column(
        docs, _evaluate_text(text_or_empty(), rules)
    )
    column_updates = {"text": evaluation["clean_text"]}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = F.length(evaluation["clean_text"]).cast(
            docs.schema["n_chars"].dataType
        )
    return (
        evaluated_df.where(evaluation["kept"])
        .withColumns(column_updates)
        .drop(evaluation)
    )


def _evaluate_text(text: Column, rules: QualityRules) -> Column:
    def apply_thresholds(analysis: Column) -> Column:
        counts = analysis["counts"]
        cleaned = analysis["cleaned"]
        base_failed = (counts["n_words"] < rules.min_words) | (
            100 * counts["n_repeat_words"]
            > rules.max_repeated_percent * counts["n_words"]
        )
        is_kept = ~base_failed & (cleaned["removed_share"] <= rules.max_removed_share)
        count_fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        cleaning_fields = (
            "removed_share",
            *(f"n_{rule}_lines" for rule in LINE_RULES),
            "clean_text",
        )
        return F.struct(
            *(counts[name].alias(name) for name in count_fields),
            base_failed.alias("base_failed"),
            is_kept.alias("kept"),
            *(cleaned[name].alias(name) for name in cleaning_fields),
        )

    def analyze_text(text: Column) -> Column:
        return F.struct(
            _compute_text_counts(text).alias("counts"),
            _clean_text(text, rules).alias("cleaned"),
        )

    return evaluate_once(evaluate_once(text, analyze_text), apply_thresholds)


def _clean_text(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return F.struct(line.alias("text"), rules.failed_by(line).alias("rule"))

    def summarize_lines(lines: Column) -> Column:
        def filter_by_rule(rule: str | None) -> Column:
            return F.filter(lines, lambda line: line["rule"].eqNullSafe(rule))

        def count_chars(selected_lines: Column) -> Column:
            return F.length(F.concat_ws("", selected_lines["text"]))

        removed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
        return F.struct(
            (
                count_chars(removed_lines) / F.greatest(count_chars(lines), F.lit(1))
            ).alias("removed_share"),
            *(
                F.size(filter_by_rule(rule)).cast("long").alias(f"n_{rule}_lines")
                for rule in LINE_RULES
            ),
            F.concat_ws("\n", filter_by_rule(None)["text"]).alias("clean_text"),
        )

    return evaluate_once(
        F.transform(F.split(text, "\n"), classify_line), summarize_lines
    )


def _compute_text_counts(text: Column) -> Column:
    def build_counts_struct(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                non_blank_lines(text),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return evaluate_once(split_words(text), build_counts_struct)


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent.

    Sorting structs is slow, so trigrams are first sorted as longs, with the hash in the high bits
    and the start index in the low bits. Only those that share a hash are sorted and compared by text.
    """
    last_start = F.size(words) - 3

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(3))

        return F.aggregate(
            F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
        )

    packed_trigrams = F.transform(F.sequence(F.lit(0), last_start), pack_trigram)
    candidates = _filter_to_duplicates(
        packed_trigrams, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_to_duplicates(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["text"]
    )
    return F.when(
        last_start > 0,
        evaluate_once(F.sort_array(duplicates["start"]), count_covered_words),
    ).otherwise(0)


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements with a non-unique key. Sorting ``values`` must make equal keys adjacent."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_adjacent_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                *(key(F.get(sorted_values, index + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_values, has_adjacent_duplicate)

    return evaluate_once(F.sort_array(values), filter_sorted)
