"""Helpers for ``(vec_id, embedding)`` DataFrames and for converting Arrow batches to matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.batches import BatchIterator

# Batches are processed in slices of this many values to bound the size of each task's matrices.
_MAX_VALUES_PER_SLICE = 1 << 20


def get_most_common_dimension(embeddings: DataFrame) -> tuple[int, int]:
    """Return the most common vector dimension and its row count. Ties go to the smallest."""
    counts_df = (
        embeddings.groupBy(F.size("embedding").alias("length"))
        .count()
        .where("length > 0")
    )
    return tuple(counts_df.orderBy(F.desc("count"), "length").first() or (1, 0))


def filter_by_dimension(embeddings: DataFrame, dim: int) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows whose vector has dimension ``dim``.

    Float arrays keep their type; all others are cast to double arrays.
    """
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    filtered_df = embeddings.where(F.size("embedding") == dim)
    return filtered_df.select(F.col("vec_id").cast("long"), vector.alias("embedding"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows. Null elements become NaN."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dim)


def slice_vector_batches(batches: BatchIterator, dim: int) -> BatchIterator:
    """Split batches into slices with a bounded number of values, given ``dim`` values per row."""
    rows_per_slice = max(1, _MAX_VALUES_PER_SLICE // dim)
    return (
        batch[i : i + rows_per_slice]
        for batch in batches
        for i in range(0, len(batch), rows_per_slice)
    )
