"""Executor-side Arrow helpers: size-bounded batches, list columns, tokenization and hashing."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from kerbstone.workspace import ship_library

BatchIterator = Iterator[pa.RecordBatch]

# Texts are processed in slices of this size, which limits a task's arrays to tens of megabytes.
SLICE_BYTES = 4 << 20


def map_batches(
    df: DataFrame, func: Callable[[BatchIterator], BatchIterator], schema: str
) -> DataFrame:
    """Run ``df.mapInArrow`` with this library shipped to the executors.

    Python workers are reused across tasks, so unused Arrow memory is released after each task.
    """

    def apply_and_release_memory(batches: BatchIterator) -> BatchIterator:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(apply_and_release_memory, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Wrap ``map_batches`` for inherently row-wise work, such as reading or writing records."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_rows(batches: BatchIterator) -> BatchIterator:
        # Convert in small chunks to avoid holding a whole batch of large rows in memory twice.
        chunks = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        buffered_rows, buffered_bytes = [], 0
        for row in func(row for chunk in chunks for row in chunk.to_pylist()):
            buffered_rows.append(row)
            buffered_bytes += sum(map(sys.getsizeof, row.values()))
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return map_batches(df, apply_to_rows, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> BatchIterator:
    """Rebatch rows to about ``slice_bytes`` of ``column`` data each, without splitting texts."""
    buffered_slices: list[pa.RecordBatch] = []
    remaining_bytes = slice_bytes
    for batch in batches:
        # Add a per-row overhead so that slices of empty texts are also bounded.
        row_sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 16
        offsets, start = lengths_to_offsets(row_sizes), 0
        while start < len(batch):
            stop = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
            )
            buffered_slices.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered_slices)
                buffered_slices, remaining_bytes = [], slice_bytes
    if buffered_slices:
        yield pa.concat_batches(buffered_slices)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of integers. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from ``data`` and byte ``offsets``, without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each value in a string or binary array without nulls."""
    values = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts: ordered indices into a vocabulary of hashes."""

    vocabulary: np.ndarray
    places: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Lowercase ASCII letters, split on ASCII whitespace and encode. Texts must be non-null."""
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(pc.ascii_trim_whitespace(texts))
        )
        words = word_lists.flatten()
        word_counts = word_lists.value_lengths().to_numpy().astype(np.int64)
        # Splitting an empty text yields one empty token, which must be filtered out.
        is_word = pc.binary_length(words).to_numpy() > 0
        if not is_word.all():
            words = words.filter(is_word)
            word_counts = segment_sums(is_word, word_counts)
        encoded = words.dictionary_encode()
        return cls(
            hash_texts(encoded.dictionary), encoded.indices.to_numpy(), word_counts
        )

    @property
    def hashes(self) -> np.ndarray:
        return self.vocabulary[self.places]
