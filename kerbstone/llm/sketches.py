"""Text shingling, similarity sketches, and exact set intersection sizes.

Shingles are represented by 64-bit hashes. For two documents with a million shingles each, the
probability of a hash collision between them is below one in ten million.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from kerbstone.llm.batches import EncodedWords, mix64, lengths_to_offsets, ranges

_EMPTY_BIN = np.uint64(2**64 - 1)

# Intersections are accumulated in chunks of this many shingles to bound the dense matrix size.
_SHINGLES_PER_CHUNK = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. Texts under ``width`` words form one shingle."""
    words = EncodedWords.of(texts)
    # Zero padding completes the shingle of a short text and stops shingles from spanning texts.
    offsets = lengths_to_offsets(words.per_text + width - 1)
    padded = np.zeros(offsets[-1] + width - 1, np.uint64)
    padded[ranges(offsets[:-1], words.per_text)] = words.hashes
    shingle_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        shingle_hashes = mix64(
            shingle_hashes + padded[shift : shift + len(shingle_hashes)]
        )

    shingle_counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    return [
        _sorted_unique(shingle_hashes[start : start + n])
        for start, n in zip(offsets, shingle_counts)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def compute_similarity_sketches(
    sets: Sequence[np.ndarray], num_bins: int
) -> np.ndarray:
    """Return one sketch per set. Bins match with probability equal to the sets' Jaccard similarity.

    Implements Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (FOCS 2017). Each pass
    hashes every element to a bin, which keeps the minimum value from the earliest pass to reach it.
    The last ``num_bins`` passes each send all elements to one bin, so a non-empty set fills every
    bin. A set is skipped once its sketch is full, after an expected O(n + num_bins log num_bins)
    hashes for n elements. The number of matching bins satisfies the same Chernoff bounds as
    independent MinHashes.
    """
    sketches = np.full((len(sets), num_bins), _EMPTY_BIN)
    elements = np.concatenate(sets)
    lengths = np.array([len(shingle_set) for shingle_set in sets])
    active = np.flatnonzero(lengths)
    for pass_index, seed in enumerate(
        mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(active):
            break
        hashes = mix64(elements ^ seed)
        bins = (
            ((hashes >> 32) * num_bins >> 32).view(np.int64)
            if pass_index < num_bins
            else pass_index - num_bins
        )
        values = np.uint64(pass_index << 32) | hashes & np.uint64(0xFFFFFFFF)
        np.minimum.at(
            sketches.ravel(),
            np.repeat(active * num_bins, lengths[active]) + bins,
            values,
        )
        has_empty_bins = sketches[active].max(axis=1) == _EMPTY_BIN
        elements = elements[np.repeat(has_empty_bins, lengths[active])]
        active = active[has_empty_bins]
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed hash per LSH band of each sketch, seeded by band to keep bands distinct."""
    keys = np.tile(mix64(np.arange(num_bands, dtype=np.uint64)), (len(sketches), 1))
    for band_values in np.hsplit(sketches, sketches.shape[1] // num_bands):
        keys = mix64(keys + band_values)
    return keys.view(np.int64)


def compute_intersection_sizes(
    left_sets: Sequence[np.ndarray], right_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for two lists of sorted, non-empty sets."""
    left_elements = np.concatenate(left_sets)
    right_elements = np.concatenate(right_sets)
    left_unique = _sorted_unique(left_elements)
    is_shared = (
        left_unique[np.searchsorted(left_unique, right_elements) % len(left_unique)]
        == right_elements
    )
    if len(left_sets) == 1:
        return np.bincount(
            _get_set_indices(right_sets)[is_shared], minlength=len(right_sets)
        )[np.newaxis]

    shared = _sorted_unique(right_elements[is_shared])
    counts = np.zeros((len(left_sets), len(right_sets)), np.int64)
    if len(shared):
        for left, right in zip(
            _iter_incidence_matrices(left_sets, shared),
            _iter_incidence_matrices(right_sets, shared),
        ):
            counts += (left @ right.T).astype(np.int64)
    return counts


def _get_set_indices(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.repeat(np.arange(len(sets)), [len(shingle_set) for shingle_set in sets])


def _iter_incidence_matrices(
    sets: Sequence[np.ndarray], shingles: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a binary set-by-shingle incidence matrix for each chunk of the sorted ``shingles``."""
    elements = np.concatenate(sets)
    shingle_indices = np.searchsorted(shingles, elements) % len(shingles)
    matches = np.flatnonzero(shingles[shingle_indices] == elements)
    matches = matches[np.argsort(shingle_indices[matches])]
    set_indices = _get_set_indices(sets)[matches]
    shingle_indices = shingle_indices[matches]
    for start, end in pairwise(
        [*range(0, len(shingles), _SHINGLES_PER_CHUNK), len(shingles)]
    ):
        chunk = slice(*np.searchsorted(shingle_indices, [start, end]))
        matrix = np.zeros((len(sets), end - start), np.float32)
        matrix[set_indices[chunk], shingle_indices[chunk] - start] = 1
        yield matrix
