"""PCA whitening of embeddings, based on an exact scatter matrix.

Vectors are quantized to an integer grid, so sums and products accumulate without rounding error.
The fit is therefore bit-for-bit reproducible across partitionings and task retries, and a large
mean causes no precision loss. Each task emits one matrix of partial sums; no vectors are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.batches import BatchIterator, build_list_array, map_batches
from kerbstone.llm.spectrum import (
    characteristic_polynomial,
    compute_eigenvectors,
    find_largest_roots,
)
from kerbstone.llm.vectors import (
    as_matrix,
    get_most_common_dimension,
    filter_by_dimension,
    slice_vector_batches,
)

# Quantized values must stay below this limit so that their differences fit in a long.
_GRID_LIMIT = 2.0**61

# At this digit width, a double can sum pairwise products exactly over more rows than fit in a slice.
_DIGIT_BITS = 16

# Each task emits its sums as three long limbs of this width, which Spark aggregates as decimals.
_LIMB_BITS = 60
_LIMB_COLUMNS = ("low", "middle", "high")

_MAX_DECIMAL = 10**38


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a vector element c to the integer floor(scale * c) + offset."""

    scale: float = 2.0**20
    offset: int = 0

    def points(
        self, batches: BatchIterator, dim: int
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield ids and quantized vectors per slice, skipping rows that cannot be quantized."""
        for batch in slice_vector_batches(batches, dim):
            quantized = np.floor(
                as_matrix(batch["embedding"], dim).astype(float) * self.scale
            )
            in_range = (np.abs(quantized) < _GRID_LIMIT).all(axis=1)
            if in_range.any():
                yield batch["vec_id"].filter(in_range), quantized[in_range].astype(
                    np.int64
                ) + self.offset


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` quantized vectors with exact column ``sums``.

    The columns of ``axes`` are the unit eigenvectors of the covariance matrix, in descending order
    of ``variances``. ``explained`` is the explained variance ratio of each component.
    """

    grid: QuantizationGrid
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: list[float]

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        n_components: int,
        grid: QuantizationGrid = QuantizationGrid(),
    ) -> WhiteningModel:
        """Fit up to ``n_components`` components on all of ``embeddings (vec_id, embedding)``.

        A vector is excluded if it is null, does not have the most common dimension, or contains an
        element that is null, non-finite, or at least 2^61 grid steps from zero. Duplicate rows,
        zero vectors and null ids are all included. Other columns are ignored.

        Zero-variance directions cannot be whitened and are dropped, so empty input or identical
        vectors yield no components. Repeated eigenvalues get an arbitrary but deterministic
        orthonormal basis of their eigenspace.
        """
        dim, _ = get_most_common_dimension(embeddings)
        moments = _compute_moments(filter_by_dimension(embeddings, dim), dim, grid)
        count, sums = moments[0, 0], moments[0, 1:]
        scatter = count * moments[1:, 1:] - np.outer(sums, sums)
        polynomial = characteristic_polynomial(embeddings.sparkSession, scatter)
        eigenvalues = find_largest_roots(polynomial, n_components)
        variances = np.array(
            [float(eigenvalue / count**2) for eigenvalue in eigenvalues]
        )
        variance_ratios = [
            float(eigenvalue / scatter.trace()) for eigenvalue in eigenvalues
        ]
        return cls(
            grid,
            count,
            sums,
            compute_eigenvectors(scatter, eigenvalues),
            variances,
            variance_ratios,
        )

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Return ``(vec_id, whitened, deviation)`` for each row that is valid input to ``fit``.

        ``deviation`` is the squared distance from the mean in grid units, multiplied by ``count``
        squared to make it an exact integer. It is null if it exceeds 38 digits.
        """
        dim = len(self.sums)
        broadcast_model = embeddings.sparkSession.sparkContext.broadcast(self)

        def whiten_partition(batches: BatchIterator) -> BatchIterator:
            for ids, points in broadcast_model.value.grid.points(batches, dim):
                yield broadcast_model.value._whitened(ids, points)

        schema = "vec_id long, whitened array<double>, deviation decimal(38, 0)"
        return map_batches(
            filter_by_dimension(embeddings, dim), whiten_partition, schema
        )

    def _whitened(self, ids: pa.Array, points: np.ndarray) -> pa.RecordBatch:
        """Whiten one slice, subtracting the integer part of the mean before any rounding occurs."""
        count = max(self.count, 1)
        centered = points - (self.sums // count).astype(np.int64)
        remainders = self.sums % count
        whitened = (centered - (remainders / count).astype(float)) @ (
            self.axes / np.sqrt(self.variances)
        )

        max_abs = int(np.abs(centered).max())
        dtype = (
            np.int64
            if len(remainders) * max_abs * max(max_abs, count) < 2**63
            else object
        )
        centered = centered.astype(dtype, copy=False)
        squared_norms = (centered * centered).sum(axis=1)
        cross_terms = centered @ remainders.astype(dtype)
        exact_deviations = count**2 * squared_norms.astype(
            object
        ) - 2 * count * cross_terms.astype(object)
        exact_deviations += remainders @ remainders
        deviations = pa.array(
            np.where(exact_deviations < _MAX_DECIMAL, exact_deviations, None),
            pa.decimal128(38, 0),
        )
        whitened_array = build_list_array(
            whitened.ravel(), len(self.variances) * np.arange(len(ids) + 1)
        )
        return pa.record_batch(
            {"vec_id": ids, "whitened": whitened_array, "deviation": deviations}
        )


def _compute_moments(df: DataFrame, dim: int, grid: QuantizationGrid) -> np.ndarray:
    """Compute the exact Gram matrix of the quantized vectors, with a column of ones prepended."""
    upper_indices = np.triu_indices(dim + 1)

    def sum_partition(batches: BatchIterator) -> BatchIterator:
        total = sum(
            _compute_partial_moments(points)[upper_indices]
            for _, points in grid.points(batches, dim)
        )
        if isinstance(total, np.ndarray):
            mask = (1 << _LIMB_BITS) - 1
            limbs = total & mask, total >> _LIMB_BITS & mask, total >> 2 * _LIMB_BITS
            columns = [
                np.arange(len(total)),
                *(limb.astype(np.int64) for limb in limbs),
            ]
            yield pa.record_batch(columns, ["cell", *_LIMB_COLUMNS])

    partial_sums_df = map_batches(
        df, sum_partition, "cell long, low long, middle long, high long"
    )
    limb_sums = (F.sum(F.col(name).cast("decimal(28)")) for name in _LIMB_COLUMNS)
    totals_df = partial_sums_df.groupBy("cell").agg(*limb_sums)
    cell_ids, *limbs = (
        np.array(column.to_pylist(), object) for column in totals_df.toArrow().columns
    )
    values = np.zeros(len(upper_indices[0]), object)
    for limb_index, limb in enumerate(limbs):
        values[cell_ids.astype(int)] += (
            np.frompyfunc(int, 1, 1)(limb) << limb_index * _LIMB_BITS
        )
    moments = np.zeros((dim + 1, dim + 1), object)
    moments[upper_indices] = moments.T[upper_indices] = values
    return moments


def _compute_partial_moments(points: np.ndarray) -> np.ndarray:
    """Compute one slice's contribution to ``_compute_moments`` with exact float matrix products.

    Points are offset by the per-dimension minimum and split into ``_DIGIT_BITS``-bit digits. Most
    values need only one digit.
    """
    origin = points.min(axis=0)
    augmented = np.column_stack([np.ones(len(points), np.int64), points - origin])
    digits = {
        shift: (augmented >> shift & (1 << _DIGIT_BITS) - 1).astype(float)
        for shift in range(0, int(augmented.max()).bit_length(), _DIGIT_BITS)
    }
    products = sum(
        (digits[shift_a].T @ digits[shift_b]).astype(np.int64).astype(object)
        << shift_a + shift_b
        for shift_a in digits
        for shift_b in digits
    )
    origin = np.array([0, *origin.tolist()], object)
    products += np.outer(origin, products[0])
    return products + np.outer(products[:, 0], origin)


def identity_error(whitened_df: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the empirical covariance and the identity."""
    augmented_dim = n_components + 1

    def sum_partition(batches: BatchIterator) -> BatchIterator:
        total = np.zeros((augmented_dim, augmented_dim))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), as_matrix(batch[0], n_components)]
            )
            total += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    partial_sums_df = map_batches(
        whitened_df.select("whitened"), sum_partition, "cell long, total double"
    )
    totals = (
        partial_sums_df.groupBy("cell")
        .sum("total")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
    if not totals.any():
        return 0.0
    means = totals.reshape(augmented_dim, augmented_dim) / totals[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))
