"""Pack tokenized documents into training sequences using best-fit decreasing.

As in Ding et al., "Fewer truncations improve language modeling" (2024), only documents longer than
the context window are split, into full-window chunks and a remainder. Chunks are then
hash-partitioned into bounded-size shards. Each shard places its chunks, longest first, in the open
window with the least capacity that fits. A shard is a random sample of the chunks, so it packs
nearly as efficiently as the whole corpus would.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.batches import (
    BatchIterator,
    build_binary_array,
    map_batches,
    lengths_to_offsets,
    ranges,
    segment_sums,
    slice_text_batches,
)
from kerbstone.llm.expressions import text_or_empty
from kerbstone.llm.pretokens import PreTokens, read_tokenizer, worker_encoder

PIECES_PER_SHARD = 10_000

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Tokenizing a slice of texts uses about twenty times its size in array memory.
_SLICE_BYTES = 1 << 20


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, window: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into full-window chunks and a remainder.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens`` and the binary ``ids``. A null or empty text yields one chunk containing only
    ``eos_id``. Every input row is processed independently, including duplicate rows and null ids.
    Other columns are ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def tokenize_batches(batches: BatchIterator) -> BatchIterator:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            pretokens = PreTokens.of(batch["text"])
            ids, lengths = worker_encoder(tokenizer_bc.value).encode(pretokens)
            token_counts = segment_sums(lengths, pretokens.per_text)
            ids = np.insert(ids, np.cumsum(token_counts), eos_id).astype(
                TOKEN_ID_DTYPE, copy=False
            )

            chunk_counts = token_counts // window + 1
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = window * ranges(np.zeros_like(chunk_counts), chunk_counts)
            doc_tokens = token_counts[row_idx] + 1
            lengths = np.minimum(window, doc_tokens - starts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens,
                    "ids": build_binary_array(
                        ids, TOKEN_ID_DTYPE.itemsize * lengths_to_offsets(lengths)
                    ),
                }
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts_df, tokenize_batches, schema)


class OpenWindows:
    """Partially filled windows, tracked in a segment tree indexed by remaining capacity.

    Each leaf counts the windows with exactly that capacity; each internal node sums its children.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.opened = 0
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_capacity: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fit window, or a new one. Return (window index, offset)."""
        if not 0 < length <= self.window:
            raise ValueError(
                f"A piece of {length} tokens does not fit a window of {self.window}"
            )
        capacity = self._tightest(length)
        if capacity:
            window_idx = self._with_capacity[capacity].pop()
            self._count(capacity, -1)
        else:
            window_idx, capacity = self.opened, self.window
            self.opened += 1
        if capacity > length:
            self._with_capacity.setdefault(capacity - length, []).append(window_idx)
            self._count(capacity - length, 1)
        return window_idx, self.window - capacity

    def _tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length``, or 0 if there is none."""
        node = self._leaves + length
        while not self._tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return 0
            node += 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] else 2 * node + 1
        return node - self._leaves

    def _count(self, capacity: int, delta: int) -> None:
        node = self._leaves + capacity
        while node:
            self._tree[node] += delta
            node //= 2


def pack_pieces(
    chunks_df: DataFrame,
    window: int,
    document_count: int,
    chunks_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``. Chunks are contiguous from offset 0.

    ``chunks_df`` requires ``doc_id``, ``start`` and ``length``. Other columns pass through the
    single shuffle, except existing ``sequence_id`` and ``offset`` columns, which are replaced. Each
    document has at most one chunk shorter than the window, so ``document_count`` determines the
    number of shards; an estimate is sufficient.

    Chunks of equal length are ordered by id and start, so the result is independent of input
    partitioning. Sequence ids are unique but not consecutive.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")
    num_shards = max(1, math.ceil(document_count / chunks_per_shard))
    # Hash the length too, so that rows with a null id are still spread across shards.
    shard_id = F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(num_shards))
    sharded_df = chunks_df.withColumn(
        "sequence_id", F.shiftleft(shard_id, 32)
    ).repartition("sequence_id")
    sorted_df = sharded_df.sortWithinPartitions(
        "sequence_id", F.desc("length"), "doc_id", "start"
    )

    def assign_sequences(batches: BatchIterator) -> BatchIterator:
        current_shard, windows = None, OpenWindows(window)
        for batch in batches:
            base_ids = batch["sequence_id"].to_numpy()
            placements = np.empty((2, len(batch)), np.int64)
            for row_idx, chunk in enumerate(
                zip(base_ids.tolist(), batch["length"].to_pylist())
            ):
                if chunk[0] != current_shard:
                    current_shard = chunk[0]
                    windows = OpenWindows(window)
                placements[:, row_idx] = windows.place(chunk[1])
            yield (
                batch.drop_columns("sequence_id")
                .append_column("sequence_id", pa.array(base_ids + placements[0]))
                .append_column("offset", pa.array(placements[1]))
            )

    return map_batches(
        sorted_df,
        assign_sequences,
        f"{chunks_df.schema.toDDL()}, sequence_id long, offset long",
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int, eos_id: int
) -> DataFrame:
    """Run ``tokenize_and_split`` and then ``pack_pieces``. An empty table yields no chunks."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, window, eos_id), window, docs.count()
    )


def assemble_sequences(packed_df: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one training-ready row per sequence.

    Returns ``sequence_id``, ``n_tokens`` before padding, the ``doc_ids`` and ``offsets`` of the
    chunks (for building attention masks), and the token ``ids``. The ids are padded to the window
    size unless their count is a power of two, since such sequences can be batched without padding.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.rpad(
            ids, (TOKEN_ID_DTYPE.itemsize * padded_length).cast("int"), padding
        ).alias("ids"),
    )
