"""Cached tokenization that encodes each distinct pre-token once instead of on every occurrence.

A BPE tokenizer first splits a text into pre-tokens, such as words and runs of punctuation, and no
token spans two of them. A text's tokens are therefore the concatenation of its pre-tokens' tokens,
and pre-tokens repeat often. This module splits only where the tokenizer is guaranteed to split too.
An occasional segment such as ``it's`` then contains several pre-tokens, which the tokenizer itself
separates.

Pre-tokens are keyed by a 64-bit hash. With millions of cache entries, fewer than one lookup in a
trillion hits a hash collision.
"""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kerbstone.llm.batches import (
    build_binary_array,
    hash_texts,
    lengths_to_offsets,
    ranges,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A worker clears its cache once the combined number of pre-tokens and tokens exceeds this limit.
CACHE_SIZE = 8_000_000

_ENCODE_BATCH_SIZE = 2000

# Synthetic text covering every split rule, plus whitespace and punctuation that must not be split.
_PROBE_TEXT = " It's 3.5 km, i.e.  far...\n\n\tNaïve  text,1 (a.b) — 東京　 end.\r\n"


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file. Relative paths resolve against ``$TOKENIZER_DIR`` if set.

    Only the driver needs the file. Raises ``ValueError`` if pre-splitting a probe text changes its
    tokens.
    """
    definition = (Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / path).read_text(
        "utf-8"
    )
    encoder = CachingEncoder(definition)
    pretokens = PreTokens.of(pa.array([_PROBE_TEXT]))
    expected_ids = encoder.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if encoder.encode(pretokens)[0].tolist() != expected_ids:
        raise ValueError(
            f"{path} has tokens that span white space or sentence punctuation"
        )
    return definition


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens of a batch of texts. ``places`` indexes into ``distinct``."""

    distinct: pa.BinaryArray
    hashes: np.ndarray
    places: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> PreTokens:
        """Split before each run of whitespace, and between a letter and a comma or full stop."""
        texts = texts.cast(pa.binary())
        _, offsets, data = texts.buffers()
        text_offsets = np.frombuffer(offsets, np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        text_bytes = np.frombuffer(data or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        text_offsets = text_offsets - text_offsets[0]

        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        prev_byte = text_bytes[:-1]
        curr_byte = text_bytes[1:]
        is_boundary[1:-1] = ((curr_byte == ord(" ")) | (curr_byte == ord("\n"))) & (
            prev_byte > ord(" ")
        )
        # Non-ASCII whitespace in UTF-8 is two bytes led by C2, or three bytes led by E1, E2 or E3.
        is_boundary[2:-1] &= text_bytes[:-2] != 0xC2
        is_boundary[3:-1] &= text_bytes[:-3] - np.uint8(0xE1) > 2
        after_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] |= (
            (curr_byte == ord(",")) | (curr_byte == ord("."))
        ) & after_letter
        is_boundary[text_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        encoded = build_binary_array(text_bytes, boundaries).dictionary_encode()
        distinct = encoded.dictionary
        pretoken_counts = np.diff(np.searchsorted(boundaries, text_offsets))
        return cls(
            distinct, hash_texts(distinct), encoded.indices.to_numpy(), pretoken_counts
        )


class HashTable:
    """A vectorized linear-probing hash table mapping 64-bit hashes to non-negative integers."""

    def __init__(self, value_dtype: type = np.int64) -> None:
        self.keys = np.zeros(16, np.uint64)
        self.values = np.full(16, -1, value_dtype)
        self.size = 0

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 for missing keys."""
        return self.values[self._slots(keys)].astype(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert keys that are not yet present, resizing to keep the load factor at most 0.5."""
        self.size += len(keys)
        if 2 * self.size > len(self.keys):
            is_occupied = self.values >= 0
            slots = 1 << (2 * self.size - 1).bit_length()
            keys = np.concatenate([self.keys[is_occupied], keys])
            values = np.concatenate([self.values[is_occupied], values])
            self.keys = np.zeros(slots, np.uint64)
            self.values = np.full(slots, -1, self.values.dtype)
        while len(keys):
            slots = self._slots(keys)
            self.keys[slots] = keys
            is_inserted = self.keys[slots] == keys
            self.values[slots[is_inserted]] = values[is_inserted]
            keys = keys[~is_inserted]
            values = values[~is_inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the empty slot where it would be inserted."""
        mask = len(self.keys) - 1
        slots = (keys & np.uint64(mask)).astype(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            probe_slots = slots[pending]
            pending = pending[
                (self.keys[probe_slots] != keys[pending])
                & (self.values[probe_slots] >= 0)
            ]
            slots[pending] = (slots[pending] + 1) & mask
        return slots


class CachingEncoder:
    """A tokenizer wrapper with a size-bounded cache of token ids per pre-token."""

    def __init__(self, definition: str, cache_size: int = CACHE_SIZE) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache_size = cache_size
        self._forget()

    def encode(self, pretokens: PreTokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each pre-token."""
        starts, lengths = self._spans(pretokens.distinct, pretokens.hashes)
        lengths = lengths[pretokens.places]
        return self._ids[ranges(starts[pretokens.places], lengths)], lengths

    def lengths(self, distinct: pa.BinaryArray, hashes: np.ndarray) -> np.ndarray:
        """Return the token count of each distinct pre-token."""
        return self._spans(distinct, hashes)[1]

    def _forget(self) -> None:
        self._table, self._ids = HashTable(), np.empty(0, np.uint32)

    def _spans(
        self, distinct: pa.BinaryArray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's cache offset and token count, tokenizing any cache misses."""
        if self._table.size + len(self._ids) > self.cache_size:
            self._forget()
        spans = self._table.get(hashes)
        misses = np.flatnonzero(spans < 0)
        if len(misses):
            ids, lengths = self._tokenize(
                distinct.take(misses).cast(pa.string()).to_pylist()
            )
            spans[misses] = (
                len(self._ids) + lengths_to_offsets(lengths)[:-1]
            ) << 32 | lengths
            self._table.add(hashes[misses], spans[misses])
            self._ids = np.concatenate([self._ids, ids])
        return spans >> 32, spans & 0xFFFFFFFF

    def _tokenize(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for start in range(0, len(pretokens), _ENCODE_BATCH_SIZE):
            batch = pretokens[start : start + _ENCODE_BATCH_SIZE]
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return np.concatenate(ids), np.concatenate(lengths)


@functools.lru_cache(maxsize=1)
def worker_encoder(definition: str) -> CachingEncoder:
    """Return this Python worker's encoder, whose cache is reused across tasks."""
    return CachingEncoder(definition)
