"""Array-packed rows for joins and aggregations with one key per corpus token.

With one Spark row per token, per-row overhead would dominate. Instead, each *block* of documents
sends one request row to each *shard* of the key space, holding the block's distinct keys in that
shard, and receives one response row. Blocked matrix factorization uses the same join strategy.
Keys are unsigned 64-bit hashes, range-partitioned into shards. Arrays are serialized as binary,
which Spark copies in bulk rather than element by element. Keys are delta-encoded.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kerbstone.llm.batches import (
    BatchIterator,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
)

# Leading columns of the rows produced by ``build_responses`` and ``scatter``.
ROUTING_SCHEMA = "shard long, block long"
KEYS_SCHEMA = f"{ROUTING_SCHEMA}, keys binary"


def iter_numbered_blocks(
    batches: BatchIterator, block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a task's texts into blocks with IDs unique across tasks. Materialize before reuse."""
    return enumerate(
        slice_text_batches(batches, block_bytes), TaskContext.get().partitionId() << 32
    )


def flat_map_rows(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each row as a single-row Arrow table and concatenate the results."""

    def process_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from func(pa.table(batch.slice(row_index, 1))).to_batches()

    return map_batches(df, process_batches, schema)


def cogroup_apply(
    key: str,
    left: DataFrame,
    right: DataFrame,
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``left`` and ``right`` by block or shard and apply ``func`` to each group."""
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(func, schema)


def pack_arrays(**arrays: np.ndarray) -> pa.Table:
    """Serialize non-negative integer arrays into a single row, with one binary column per array.

    Values are byte-shuffled (bytes grouped by significance), so small numbers compress well.
    """
    columns = {}
    for name, values in arrays.items():
        downcast = values.astype(
            np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<")
        )
        buffer = io.BytesIO()
        np.save(
            buffer, np.moveaxis(downcast[..., np.newaxis].view(np.uint8), -1, 0).copy()
        )
        columns[name] = [zstandard.compress(buffer.getbuffer(), 1)]
    return pa.table(columns)


def unpack_array(row: pa.Table, name: str, dtype: DTypeLike = np.int64) -> np.ndarray:
    """Deserialize an array written by ``pack_arrays`` from the first row."""
    byte_planes = np.load(io.BytesIO(zstandard.decompress(row[name][0].as_buffer())))
    return (
        np.stack(byte_planes, axis=-1)
        .view(f"<u{len(byte_planes)}")[..., 0]
        .astype(dtype, copy=False)
    )


def with_columns(
    row: pa.Table, extra_columns: pa.Table | None = None, **scalars: int
) -> pa.Table:
    """Return ``row`` with the given columns added or replaced."""
    columns = dict(zip(row.column_names, row.columns))
    if extra_columns is not None:
        columns |= zip(extra_columns.column_names, extra_columns.columns)
    return pa.table(
        columns | {name: pa.array([n], pa.int64()) for name, n in scalars.items()}
    )


def scatter(
    block: int, keys: np.ndarray, num_shards: int, **values: np.ndarray
) -> pa.Table:
    """Split sorted keys and values into one ``(shard, block, keys, ...)`` row per non-empty shard."""
    _, starts = _find_shard_starts(keys, num_shards)
    deltas = keys - np.roll(keys, 1)
    deltas[starts] = keys[starts]
    return scatter_values(block, keys, num_shards, keys=deltas, **values)


def scatter_values(
    block: int, keys: np.ndarray, num_shards: int, /, **values: np.ndarray
) -> pa.Table:
    """Like ``scatter``, but omit the keys, for shards that already store them."""
    shard_ids, starts = _find_shard_starts(keys, num_shards)
    offsets = np.append(starts, len(keys))
    return pa.table(
        {"shard": shard_ids, "block": np.full(len(starts), block)}
        | {name: _encode_segments(column, offsets) for name, column in values.items()}
    )


def _find_shard_starts(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of the non-empty shards and their start offsets in the sorted keys."""
    shard_ids = ((keys >> 32) * num_shards >> 32).view(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[starts], starts


def build_responses(
    requests: pa.Table, size_column: str = "keys", /, **values: np.ndarray
) -> pa.Table:
    """Build a ``(shard, block, ...)`` row per scattered request with its keys' compressed values.

    ``size_column`` holds eight uncompressed bytes per key, which gives each request's key count.
    """
    byte_sizes = map(zstandard.frame_content_size, requests[size_column].to_numpy())
    offsets = lengths_to_offsets(np.fromiter(byte_sizes, np.int64) // 8)
    responses = {
        name: _compress_segments(
            [column[start:stop] for start, stop in pairwise(offsets)]
        )
        for name, column in values.items()
    }
    return with_columns(requests.select(["shard", "block"]), pa.table(responses))


def rebuild_responses(
    previous_responses: pa.Table, index_column: str, **values: np.ndarray
) -> pa.Table:
    """Build responses for the same keys without new requests.

    Looks up ``values`` at the int32 indices in ``index_column`` of the previous responses.
    """
    segments = [
        np.frombuffer(raw, np.int32)
        for raw in _decompress_segments(previous_responses[index_column])
    ]
    responses = {
        name: _compress_segments([column[indices] for indices in segments])
        for name, column in values.items()
    }
    return with_columns(
        previous_responses.select(["shard", "block"]), pa.table(responses)
    )


def _compress_segments(segments: list[np.ndarray]) -> pa.BinaryArray:
    compressor = zstandard.ZstdCompressor(1)
    return pa.array(
        [compressor.compress(segment.tobytes()) for segment in segments], pa.binary()
    )


def _decompress_segments(segments: pa.ChunkedArray) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, segments.drop_null().to_numpy())


def _encode_segments(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets``, then byte-shuffle and compress each segment."""
    as_bytes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    return _compress_segments(
        [as_bytes[start:stop].T for start, stop in pairwise(offsets)]
    )


def _decode_segments(
    segments: pa.ChunkedArray, dtype: DTypeLike
) -> Iterator[np.ndarray]:
    yield np.empty(0, dtype)
    for segment in _decompress_segments(segments):
        byte_planes = np.frombuffer(segment, np.uint8).reshape(
            np.dtype(dtype).itemsize, -1
        )
        yield np.stack(byte_planes, axis=-1).view(dtype).ravel()


def flatten_values(
    rows: pa.Table, name: str, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """Decode a value column of scattered rows and concatenate it in row order."""
    return np.concatenate(list(_decode_segments(rows[name], dtype)))


def flatten_keys(rows: pa.Table) -> np.ndarray:
    """Decode and concatenate the delta-encoded keys of scattered rows."""
    return np.concatenate(
        [deltas.cumsum() for deltas in _decode_segments(rows["keys"], np.uint64)]
    )


def gather(responses: pa.Table, name: str, dtype: DTypeLike = np.int64) -> np.ndarray:
    """Concatenate a block's responses from all shards, in the order of its scattered keys."""
    sorted_responses = responses.select(["shard", name]).sort_by("shard")
    return np.frombuffer(b"".join(_decompress_segments(sorted_responses[name])), dtype)


def sums(indices: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    """Sum integer ``values`` grouped by ``indices``."""
    return np.bincount(indices, values, length).astype(np.int64)


class SortedKeys:
    """Sort and deduplicate hash keys.

    ``order`` holds the ascending sort indices, ``distinct`` the unique keys, and ``starts`` the
    offset of each unique key in sorted order.

    Sorting values is several times faster than an argsort, so each index is packed into the low
    bits of its hash. The rare hashes that differ only in those bits are reordered afterwards.
    """

    def __init__(self, keys: np.ndarray) -> None:
        index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
        packed = keys & ~index_mask
        packed |= np.arange(len(keys), dtype=np.uint64)
        packed.sort()
        packed &= index_mask
        self.order = packed.view(np.int64)
        sorted_keys = keys[self.order]
        if (sorted_keys[1:] < sorted_keys[:-1]).any():
            correction = np.argsort(sorted_keys, kind="stable")
            self.order = self.order[correction]
            sorted_keys = sorted_keys[correction]
        self._is_start = np.ones(len(keys), bool)
        self._is_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
        self.starts = np.flatnonzero(self._is_start)
        self.distinct = sorted_keys[self.starts]

    def places(self) -> np.ndarray:
        """Return each input key's index in ``distinct``, like ``np.unique``'s inverse indices."""
        inverse = np.empty(len(self.order), np.int32)
        inverse[self.order] = np.cumsum(self._is_start, dtype=np.int32) - 1
        return inverse
