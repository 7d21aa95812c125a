"""Eigendecomposition of a symmetric, positive semi-definite integer matrix.

The characteristic polynomial is computed exactly, using Hessenberg reduction modulo many primes
(Cohen, "A course in computational algebraic number theory", 2.2.9) and the Chinese remainder
theorem. Its roots are isolated and refined in exact arithmetic, so the rank and multiplicities are
exact and small eigenvalues have the same relative accuracy as large ones. Eigenvectors are then
computed by inverse iteration, with a decimal precision that scales with the eigenvalue spread.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import SparkSession

from kerbstone.llm.batches import BatchIterator, build_list_array, map_batches
from kerbstone.llm.vectors import as_matrix, slice_vector_batches

# Roots are refined to this many bits of relative precision.
_ROOT_PRECISION_BITS = 80

# Primes are partitioned so that each task performs roughly this many operations.
_OPERATIONS_PER_TASK = 1 << 24

_INVERSE_ITERATIONS = 3


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of det(xI - matrix), highest degree first, parallelized over primes."""
    size = len(matrix)
    # Roots are non-negative, so the absolute coefficients sum to at most (1 + mean root)^size.
    primes = _select_primes(size, 2 * (2 + matrix.trace() // size) ** size)
    broadcast_matrix = spark.sparkContext.broadcast(matrix)

    def compute_residues(batches: BatchIterator) -> BatchIterator:
        for batch in slice_vector_batches(batches, size * size):
            residues = characteristic_polynomial_mod(
                broadcast_matrix.value, primes[batch["id"].to_numpy()]
            )
            offsets = (size + 1) * np.arange(len(batch) + 1)
            yield batch.append_column(
                "residues", build_list_array(residues.ravel(), offsets)
            )

    num_partitions = min(
        len(primes), math.ceil(len(primes) * size**3 / _OPERATIONS_PER_TASK)
    )
    prime_indices_df = spark.range(len(primes), numPartitions=num_partitions)
    residue_table = map_batches(
        prime_indices_df, compute_residues, "id long, residues array<long>"
    ).toArrow()
    return _chinese_remainder(
        as_matrix(residue_table.sort_by("id")["residues"], size + 1), primes.tolist()
    )


def _select_primes(size: int, min_product: int) -> np.ndarray:
    """Return primes whose product exceeds ``min_product``, each with ``size * p**2`` within int64."""
    bits = (63 - size.bit_length()) // 2
    num_primes = min_product.bit_length() // (bits - 1) + 1
    start = (1 << bits) - 2 * bits * (num_primes + 20)
    is_prime = np.ones((1 << bits) - start, bool)
    for divisor in range(2, math.isqrt(1 << bits) + 1):
        is_prime[-start % divisor :: divisor] = False
    return start + np.flatnonzero(is_prime)[-num_primes:]


def characteristic_polynomial_mod(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Return the characteristic polynomial modulo each prime, one row per prime."""
    hessenberg = _reduce_to_hessenberg(matrix, primes)
    size = len(matrix)
    moduli = primes[:, np.newaxis]
    # Row n holds the polynomial of the leading n x n submatrix, constant term first.
    polynomials = np.zeros((len(primes), size + 1, size + 1), np.int64)
    polynomials[:, 0, 0] = 1
    subdiagonal_products = np.ones((len(primes), size), np.int64)
    for n in range(size):
        subdiagonal_products[:, :n] = (
            subdiagonal_products[:, :n] * hessenberg[:, n, n - 1, np.newaxis] % moduli
        )
        weights = hessenberg[:, : n + 1, n] * subdiagonal_products[:, : n + 1] % moduli
        expansion = np.einsum("pi,pik->pk", weights, polynomials[:, : n + 1])
        polynomials[:, n + 1] = (
            np.roll(polynomials[:, n], 1, axis=1) - expansion
        ) % moduli
    return polynomials[:, -1, ::-1]


def _reduce_to_hessenberg(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Reduce the matrix to upper Hessenberg form modulo each prime, using similarity transforms."""
    reduced = np.array([matrix % prime for prime in primes.tolist()], np.int64)
    prime_idx = np.arange(len(primes))
    moduli = primes[:, np.newaxis]
    for row in range(1, len(matrix) - 1):
        column = row - 1
        pivot = row + np.argmax(reduced[:, row:, column] != 0, axis=1)
        reduced[prime_idx, row], reduced[prime_idx, pivot] = (
            reduced[prime_idx, pivot],
            reduced[prime_idx, row],
        )
        reduced[prime_idx, :, row], reduced[prime_idx, :, pivot] = (
            reduced[prime_idx, :, pivot],
            reduced[prime_idx, :, row],
        )
        # Inverting via Fermat's little theorem gives 0 if the column is already eliminated.
        pivots = zip(reduced[:, row, column].tolist(), primes.tolist())
        inverses = [[pow(value, prime - 2, prime)] for value, prime in pivots]
        factors = reduced[:, row + 1 :, column] * inverses % moduli
        lower_rows = reduced[:, row + 1 :, column:]
        lower_rows -= factors[:, :, np.newaxis] * reduced[:, np.newaxis, row, column:]
        lower_rows %= moduli[:, :, np.newaxis]
        column_update = np.einsum("pij,pj->pi", reduced[:, :, row + 1 :], factors)
        reduced[:, :, row] = (reduced[:, :, row] + column_update) % moduli
    return reduced


def _chinese_remainder(residues: np.ndarray, primes: Sequence[int]) -> list[int]:
    """Reconstruct the integer of smallest absolute value from each column of residues."""
    modulus = math.prod(primes)
    crt_basis = np.array(
        [modulus // p * pow(modulus // p, -1, p) for p in primes], object
    )
    return list(
        (crt_basis @ residues.astype(object) + modulus // 2) % modulus - modulus // 2
    )


def find_largest_roots(polynomial: Sequence[int], max_roots: int) -> list[Fraction]:
    """Find up to ``max_roots`` positive roots by bisection, in descending order with multiplicity.

    The polynomial must be monic with only real roots, so that Descartes' rule of signs gives the
    exact number of roots above any point. Once a root is isolated, a sign check is enough.
    """
    roots: list[Fraction] = []
    intervals = [
        (Fraction(0), Fraction(-polynomial[1]), _count_sign_changes(polynomial))
    ]
    while intervals and len(roots) < max_roots:
        low, high, n_roots = intervals.pop()
        if not n_roots or (high - low) * 2**_ROOT_PRECISION_BITS <= low:
            roots += [high] * n_roots
            continue
        midpoint = (low + high) / 2
        if n_roots > 1:
            n_upper = _count_roots_above(polynomial, midpoint) - len(roots)
        else:
            n_upper = int(
                _evaluate_scaled(polynomial, midpoint) * (-1) ** len(roots) < 0
            )
        intervals += [(low, midpoint, n_roots - n_upper), (midpoint, high, n_upper)]
    return roots[:max_roots]


def _scale_roots(polynomial: Sequence[int], point: Fraction) -> list[int]:
    """Scale the polynomial's roots by the denominator of ``point``, which must be a power of two."""
    bits = point.denominator.bit_length() - 1
    return [coefficient << bits * n for n, coefficient in enumerate(polynomial)]


def _evaluate_scaled(polynomial: Sequence[int], point: Fraction) -> int:
    scaled = _scale_roots(polynomial, point)
    x = point.numerator
    return reduce(lambda acc, coefficient: acc * x + coefficient, scaled)


def _count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count the roots above ``point`` using a Taylor shift (repeated division by ``x - point``)."""
    quotient = _scale_roots(polynomial, point)
    shifted = []
    x = point.numerator
    while quotient:
        *quotient, remainder = accumulate(
            quotient, lambda acc, coefficient: acc * x + coefficient
        )
        shifted.append(remainder)
    return _count_sign_changes(shifted)


def _count_sign_changes(coefficients: Sequence[int]) -> int:
    return sum(
        a != b for a, b in pairwise(value > 0 for value in coefficients if value)
    )


def compute_eigenvectors(
    matrix: np.ndarray, eigenvalues: Sequence[Fraction]
) -> np.ndarray:
    """Return orthonormal columns for descending eigenvalues, each with its dominant entry positive."""
    size = len(matrix)
    if not eigenvalues:
        return np.empty((size, 0))
    to_decimal = np.frompyfunc(Decimal, 1, 1)
    spread_digits = math.ceil(matrix.trace() / eigenvalues[-1]).bit_length() // 3
    with decimal.localcontext(prec=70 + 2 * spread_digits):
        diagonal, off_diagonal, reflectors = _tridiagonalize(to_decimal(matrix))
        vectors = to_decimal(
            np.random.default_rng(0).standard_normal((len(eigenvalues), size))
        )
        for i, eigenvalue in enumerate(eigenvalues):
            # Perturb the shift so all directions in a repeated eigenvalue's eigenspace grow equally.
            shift = (
                Decimal(eigenvalue.numerator)
                / eigenvalue.denominator
                * (1 + Decimal(2) ** -70)
            )
            cluster_indices = [
                j for j in range(i) if eigenvalues[j] < eigenvalue * Fraction(1 + 1e-9)
            ]
            for _ in range(_INVERSE_ITERATIONS):
                vector = _solve_tridiagonal(
                    diagonal - shift, off_diagonal, vectors[i], shift.scaleb(-30)
                )
                for previous in vectors[cluster_indices]:
                    vector -= previous * (previous @ vector)
                vectors[i] = vector / (vector @ vector).sqrt()
        for reflector in reversed(reflectors):
            subvectors = vectors[:, -len(reflector) :]
            subvectors -= np.outer(subvectors @ reflector, reflector)
    eigenvectors = vectors.T.astype(float)
    return eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(len(eigenvalues))]
    )


def _tridiagonalize(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Tridiagonalize for cheap iteration; return the diagonal, subdiagonal and Householder vectors."""
    reflectors = []
    for column in range(len(matrix) - 2):
        reflector = matrix[column + 1 :, column].copy()
        submatrix = matrix[column + 1 :, column + 1 :]
        if signed_norm := (reflector @ reflector).sqrt().copy_sign(reflector[0]):
            reflector[0] += signed_norm
            reflector /= (reflector @ reflector / 2).sqrt()
            product = submatrix @ reflector
            update = np.outer(
                reflector, product - reflector * (reflector @ product / 2)
            )
            submatrix -= update + update.T
            matrix[column + 1, column] = -signed_norm
            reflectors.append(reflector)
    return matrix.diagonal(), matrix.diagonal(-1), reflectors


def _solve_tridiagonal(
    pivots: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray, min_pivot: Decimal
) -> np.ndarray:
    """Solve a near-singular symmetric tridiagonal system, clamping tiny pivots to ``min_pivot``."""
    solution = rhs.copy()
    for n in range(len(pivots)):
        if n:
            factor = off_diagonal[n - 1] / pivots[n - 1]
            pivots[n] -= factor * off_diagonal[n - 1]
            solution[n] -= factor * solution[n - 1]
        pivots[n] = max(pivots[n], min_pivot, key=abs)
    solution[-1] /= pivots[-1]
    for n in reversed(range(len(off_diagonal))):
        solution[n] = (solution[n] - off_diagonal[n] * solution[n + 1]) / pivots[n]
    return solution
