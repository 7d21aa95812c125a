"""Test nearest-neighbour search against brute force, using synthetic vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from kerbstone.llm.nearest_neighbours import IndexLayout, VectorIndex
from kerbstone.llm.queries import nearest_embeddings
from kerbstone.llm.vantage_tree import VantageTree, euclidean_distances
from tests.comparing import rows
from tests.llm.made_up import EDGE_CASE_VECTORS, embeddings

SMALL_SHARD_LAYOUT = IndexLayout(least_shards=8, leaf_rows=4)


def brute_force_neighbours(records, queries, k):
    neighbours = []
    for query_id, query in queries:
        candidates = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in records
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(candidates[:k], start=1)
        ]
    return neighbours


def assert_neighbours_match(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-14
    )


def make_clustered_vectors(count, dimensions):
    rng = np.random.default_rng(0)
    centres = 4 * rng.standard_normal((12, dimensions))
    return centres[rng.integers(12, size=count)] + rng.standard_normal(
        (count, dimensions)
    )


def test_tree_never_prunes_rows_within_radius_and_relaxation_scans_fewer_rows():
    vectors = make_clustered_vectors(4000, 5)
    tree, order = VantageTree.build(vectors, 256)
    queries, vectors = vectors[:50] + 0.1, vectors[order]
    distances = np.array([euclidean_distances(vectors, query) for query in queries])
    assert (tree.lower_bounds(queries)[:, tree.leaf_of(vectors)] <= distances).all()
    scanned_fractions = []
    for relaxation in (1, 3):
        scan_counts = np.zeros(distances.shape, int)
        for leaf, query_indices in tree.visits(queries, np.full(50, 1.2), relaxation):
            scan_counts[np.ix_(query_indices, tree.leaf_rows(leaf, 4000))] += 1
        assert (
            scan_counts.max() == 1 and scan_counts[distances <= 1.2 / relaxation].all()
        )
        scanned_fractions.append(scan_counts.mean())
    assert 2 * scanned_fractions[1] < scanned_fractions[0] < 0.2


def test_unrelaxed_search_is_exact_with_ties_duplicates_and_edge_case_rows(
    spark, folder
):
    lattice = (
        np.random.default_rng(1).integers(1, 5, size=(600, 4)).astype(float).tolist()
    )
    records = [
        (n, [2.0, 3.0, 2.0, 1.0] if n % 3 == 0 else v) for n, v in enumerate(lattice)
    ]
    edge_cases = [
        *enumerate([*EDGE_CASE_VECTORS, [0.0, -0.0, 0.0, 0.0]], start=1000),
        (None, lattice[1]),
    ]
    embeddings_df = embeddings(spark, [*records, *edge_cases, *records[:40]])
    VectorIndex.build(embeddings_df, folder, SMALL_SHARD_LAYOUT)
    neighbours_df = VectorIndex.open(folder).search(
        embeddings_df.where("nvl(vec_id, 0) % 1000 < 60")
    )
    assert_neighbours_match(
        rows(neighbours_df), brute_force_neighbours(records, records[:60], 10)
    )


def test_relaxed_search_meets_approximation_bound_regardless_of_partitioning(
    spark, folder
):
    records = list(enumerate(make_clustered_vectors(3000, 8).tolist()))
    embeddings_df = embeddings(spark, records, "double")
    exact = brute_force_neighbours(records, records[:100], 10)
    actual, actual_repartitioned = (
        rows(
            VectorIndex.build(
                embeddings_df.repartition(n), folder / str(n), SMALL_SHARD_LAYOUT
            ).search(embeddings_df.where("vec_id < 100"), relaxation=2, block_rows=40)
        )
        for n in (1, 5)
    )
    assert actual == actual_repartitioned
    assert all(
        actual_row[3] <= 2 * exact_row[3]
        for actual_row, exact_row in zip(actual, exact, strict=True)
    )
    assert (
        0.9
        <= len({row[::2] for row in actual} & {row[::2] for row in exact}) / len(exact)
        < 1
    )


def test_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    records = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    exact = brute_force_neighbours(
        records, [row for row in records if row[0] % 100 == 0], 10
    )
    result_df = nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert len(
        {row[::2] for row in rows(result_df)} & {row[::2] for row in exact}
    ) >= 0.9 * len(exact)


@pytest.mark.parametrize(
    "given", [[], [(0, [1.0, 2.0]), (1, [2.0**100, 2.0]), (2, [1.0, 3.0])]]
)
def test_handles_fewer_rows_than_requested_neighbours(spark, folder, given):
    embeddings_df = embeddings(spark, given)
    neighbours_df = VectorIndex.build(embeddings_df, folder).search(
        embeddings_df, relaxation=50
    )
    assert_neighbours_match(
        rows(neighbours_df), brute_force_neighbours(given, given, 10)
    )
