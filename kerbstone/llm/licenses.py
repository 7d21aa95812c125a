"""Find licence notices and licence texts in documents, by the Dice coefficient of word bigrams.

A licence is usually a small part of a document, so templates are compared with its *passages*: all
spans of consecutive sentences or lines. With a bigrams in a passage and b in a template, of which s
are shared, counting repeats, the coefficient is 2s / (a + b). As s is at most a and at most b, a
coefficient of t or more requires

    b t / (2 - t)  <=  s  <=  a  <=  b (2 - t) / t.

These bounds leave few candidate templates per document, and few candidate passages per template,
without pruning any true match. Documents are scanned independently, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.batches import (
    BatchIterator,
    EncodedWords,
    hash_texts,
    map_batches,
    mix64,
    lengths_to_offsets,
    ranges,
    segment_sums,
    slice_text_batches,
)
from kerbstone.llm.expressions import text_or_empty
from kerbstone.llm.license_templates import LicenseTemplate, build_standard_templates

# Limit the total template size because it is broadcast. The full SPDX list is a few megabytes.
MAX_TEMPLATE_CHARS = 16 << 20

_SENTENCE_END, _LINE_END = ".", "/"
_ROUNDING_TOLERANCE = 1e-9

# The pattern matches each operator in an SPDX tag's expression and captures the text before it.
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_OPERATOR_PATTERN = (
    rf"((?:{_SPDX_TAG}|\G(?!\A))[ \t(]*+[\w.+-]++\)*+)[ \t]++(?i:OR|AND|WITH)\b"
)

_NOTICE_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "dice": pa.float64(),
        "first_line": pa.int64(),
        "last_line": pa.int64(),
    }
)
_NOTICE_SCHEMA = (
    "license string, terms string, dice double, first_line long, last_line long"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and the licence ``notices`` found in each document.

    Each notice has a licence, terms, Dice coefficient and 1-based line range. Matching ignores
    case, punctuation, line wrapping and the spelling *licence*. Notices are ranked by shared
    bigrams minus differing bigrams, and any that overlaps a higher-ranked notice is dropped. Ties
    are broken by template order and then by passage position.

    A null or empty text has no notices, and a template of fewer than two words matches nothing.
    There is one output row per input row, including duplicates and null ids. Other columns are
    ignored, texts are never truncated, and empty input returns no rows. Each licence in the
    expression of an SPDX tag is reported as a separate notice.
    """
    spark = docs.sparkSession
    templates = build_standard_templates() if templates is None else list(templates)
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates exceed {MAX_TEMPLATE_CHARS} characters; scan in parts"
        )
    template_texts = pa.table(
        {"text": pa.array([template.text for template in templates], pa.string())}
    )
    template_texts = (
        spark.createDataFrame(template_texts)
        .select(_normalize_text(F.col("text")))
        .toArrow()
    )
    index = _TemplateIndex(
        templates, _Bigrams.of(template_texts["text"].combine_chunks()), threshold
    )
    broadcast_index = spark.sparkContext.broadcast(index)

    def scan_batches(batches: BatchIterator) -> BatchIterator:
        for batch in slice_text_batches(batches):
            notices_by_row = dict(
                broadcast_index.value.notices(_Bigrams.of(batch["text"]))
            )
            notices = pa.array(
                [notices_by_row.get(row, []) for row in range(len(batch))],
                pa.list_(_NOTICE_ARROW_TYPE),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "notices": notices})

    texts = docs.select(F.col("doc_id").cast("long"), _normalize_text(text_or_empty()))
    return map_batches(
        texts, scan_batches, f"doc_id long, notices array<struct<{_NOTICE_SCHEMA}>>"
    )


def _normalize_text(text: Column) -> Column:
    """Normalize text to lower-case alphanumeric tokens, with markers for sentence and line ends."""
    with_split_tags = F.regexp_replace(
        text, _SPDX_OPERATOR_PATTERN, f"$1 . {_SPDX_TAG}"
    )
    text = F.when(text.contains(_SPDX_TAG), with_split_tags).otherwise(text)
    text = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    text = F.regexp_replace(
        text, r"[^\p{L} \n.!?\p{M}\p{N}]+|[.!?]++(?=[\p{L}\p{N}])", " "
    )
    text = F.regexp_replace(text, "[.!?]+", f" {_SENTENCE_END} ")
    return F.replace(text, F.lit("\n"), F.lit(f" {_LINE_END} ")).alias("text")


@dataclass(frozen=True)
class _Bigrams:
    """Hashed word bigrams of a batch of normalized texts, concatenated into one array.

    Bigram i covers words i and i + 1. The last word of each text has key 0.
    """

    keys: np.ndarray
    text_starts: np.ndarray
    # Word offsets of passage boundaries and of line breaks. Each falls just before its word.
    cuts: np.ndarray
    line_ends: np.ndarray
    lines_before_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Bigrams:
        words = EncodedWords.of(texts)
        tokens = words.hashes
        sentence_end, line_end = hash_texts(pa.array([_SENTENCE_END, _LINE_END]))
        is_line_end = tokens == line_end
        is_word = (tokens != sentence_end) & ~is_line_end
        word_offsets = lengths_to_offsets(is_word)
        text_starts = word_offsets[lengths_to_offsets(words.per_text)]

        keys = mix64(tokens[is_word]) + np.roll(tokens[is_word], -1)
        keys[text_starts[text_starts > 0] - 1] = 0
        is_boundary = np.zeros(len(keys) + 1, bool)
        is_boundary[text_starts] = is_boundary[word_offsets[:-1][~is_word]] = True
        lines_before_text = lengths_to_offsets(
            segment_sums(is_line_end, words.per_text)
        )
        line_ends = word_offsets[:-1][is_line_end]
        return cls(
            keys, text_starts, np.flatnonzero(is_boundary), line_ends, lines_before_text
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_starts, positions, "right") - 1

    def line_of(self, text_idx: int, position: int) -> int:
        lines_before = np.searchsorted(self.line_ends, position, "right")
        return int(lines_before - self.lines_before_text[text_idx] + 1)


class _TemplateIndex:
    """Inverted index of (bigram, template, count) entries, sorted by bigram."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], bigrams: _Bigrams, threshold: float
    ) -> None:
        self.names = [(template.license, template.terms) for template in templates]
        self.threshold = threshold
        positions = np.flatnonzero(bigrams.keys)
        pairs = np.array(
            [bigrams.keys[positions], bigrams.text_of(positions)], np.uint64
        )
        (self.keys, template_ids), self.repeats = np.unique(
            pairs, axis=1, return_counts=True
        )
        self.holders = template_ids.astype(np.int64)
        self.sizes = np.bincount(self.holders, self.repeats, len(templates)).astype(
            np.int64
        )
        self.least = self.sizes * threshold / (2 - threshold) - _ROUNDING_TOLERANCE
        self.most = self.sizes * (2 - threshold) / threshold + _ROUNDING_TOLERANCE
        # Bitmap prefilter that rejects nearly all non-template bigrams with a single lookup.
        self.may_hold = np.zeros(1 << 22, bool)
        self.may_hold[self.keys >> 42] = True

    def notices(self, bigrams: _Bigrams) -> Iterator[tuple[int, list[tuple]]]:
        """Yield ``(text index, notices)`` for each text that shares a bigram with a template."""
        positions = np.flatnonzero(self.may_hold[bigrams.keys >> 42])
        low, high = (
            np.searchsorted(self.keys, bigrams.keys[positions], s)
            for s in ("left", "right")
        )
        positions, low, high = (values[high > low] for values in (positions, low, high))
        text_indices, starts = np.unique(bigrams.text_of(positions), return_index=True)
        for text_idx, hit_idx in zip(
            text_indices.tolist(), np.split(np.arange(len(positions)), starts[1:])
        ):
            candidates = self._matches(
                bigrams, text_idx, positions[hit_idx], low[hit_idx], high[hit_idx]
            )
            matches = np.concatenate([np.empty((5, 0), np.int64), *candidates], axis=1)
            selected = []
            matches = matches[:, np.lexsort(matches[::-1])]
            while matches.size:
                cost, template_id, start, end, shared = matches[:, 0].tolist()
                lines = bigrams.line_of(text_idx, start), bigrams.line_of(
                    text_idx, end - 1
                )
                selected.append(
                    (*self.names[template_id], 2 * shared / (cost + 3 * shared), *lines)
                )
                matches = matches[:, (matches[3] <= start) | (matches[2] >= end)]
            yield text_idx, selected

    def _matches(
        self,
        bigrams: _Bigrams,
        text_idx: int,
        positions: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the ``_passages`` of every template that could reach the threshold in this text.

        ``low`` and ``high`` delimit the index entries of the bigram at each position.
        """
        entry_starts, first_idx, counts = np.unique(
            low, return_index=True, return_counts=True
        )
        lengths = high[first_idx] - entry_starts
        entries = ranges(entry_starts, lengths)
        clipped_counts = np.minimum(self.repeats[entries], np.repeat(counts, lengths))
        shared = np.bincount(self.holders[entries], clipped_counts, len(self.sizes))
        first_boundary, last_boundary = np.searchsorted(
            bigrams.cuts, bigrams.text_starts[text_idx : text_idx + 2]
        )
        boundaries = bigrams.cuts[first_boundary : last_boundary + 1]
        for template_id in np.flatnonzero(
            (shared > 0) & (shared >= self.least)
        ).tolist():
            template_counts = segment_sums(
                self.repeats[entries] * (self.holders[entries] == template_id), lengths
            )
            max_counts = template_counts[np.searchsorted(entry_starts, low)]
            is_hit = max_counts > 0
            displaced = _find_displaced_hits(low[is_hit], max_counts[is_hit])
            yield from self._passages(
                template_id, positions[is_hit], displaced, boundaries
            )

    def _passages(
        self,
        template_id: int,
        hits: np.ndarray,
        displaced: np.ndarray,
        boundaries: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield passages that reach the threshold, given the positions of the template's bigrams.

        Each array column is one passage: its cost (differing minus shared bigrams), template id,
        start word offset, exclusive end word offset, and shared bigram count.
        """
        size = self.sizes[template_id]
        max_size = self.most[template_id]
        min_hits = max(1, math.ceil(self.least[template_id]))
        first_hits = np.searchsorted(hits, boundaries)
        for i in np.flatnonzero(
            np.searchsorted(hits, boundaries + max_size) - first_hits >= min_hits
        ):
            start, first_hit = boundaries[i], first_hits[i]
            ends = boundaries[
                i + 1 : np.searchsorted(boundaries, int(start + 1 + max_size), "right")
            ]
            stops = np.searchsorted(hits, ends - 1)
            shared = lengths_to_offsets(
                displaced[first_hit : stops.max(initial=0)] < first_hit
            )[stops - first_hit]
            total = size + ends - start - 1
            ones = np.ones_like(ends)
            passages = np.array(
                [total - 3 * shared, template_id * ones, start * ones, ends, shared]
            )
            yield passages[
                :, 2 * shared / total >= self.threshold - _ROUNDING_TOLERANCE
            ]


def _find_displaced_hits(bigrams: np.ndarray, max_counts: np.ndarray) -> np.ndarray:
    """Return, per hit, the index of the same bigram's hit ``max_counts`` occurrences earlier, or -1.

    A passage shares a bigram at most as often as it occurs in the template, so a hit counts if and
    only if the hit it displaces lies before the passage.
    """
    order = np.argsort(bigrams, kind="stable")
    earlier = np.arange(len(order)) - max_counts[order]
    exists = earlier >= np.searchsorted(bigrams[order], bigrams[order])
    displaced = np.full(len(order), -1)
    displaced[order[exists]] = order[earlier[exists]]
    return displaced
