"""Euclidean k-nearest-neighbour search using one vantage-point tree per shard.

A small tree, fitted on a sample, partitions the space into regions. Each region's rows are
hash-partitioned into as many bounded-size shards as needed, so heavily duplicated vectors just
produce more shards. Every row is indexed, and every shard is stored with its own tree.

A search runs in rounds: first each query's own region, then 16 times as many regions per round,
nearest first. Each query tracks its search radius (``reach``), the distance to its current k-th
neighbour. The radius prunes whole regions and then the subtrees of each shard, so later rounds
return few rows. Queries are cogrouped with shards in bounded-size blocks, and are neither collected
nor broadcast.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.columns import collection_literal
from kerbstone.llm.batches import (
    BatchIterator,
    build_list_array,
    map_batches,
    lengths_to_offsets,
)
from kerbstone.llm.vantage_tree import (
    ROUNDING_TOLERANCE,
    VantageTree,
    euclidean_distances,
)
from kerbstone.llm.vectors import (
    as_matrix,
    get_most_common_dimension,
    filter_by_dimension,
    slice_vector_batches,
)
from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import empty_table, read_stored_table
from kerbstone.sources.versions import VersionedOutput
from kerbstone.workspace import LARGE_ROW_OPTIONS, stage

_SHARD_SCHEMA = "region int, part int, arrays binary"
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_TILE_KEYS = ("region", "part", "block")

_ROUND_GROWTH_FACTOR = 16
_SHARDS_PER_REGION = 4
_SAMPLE_ROWS_PER_REGION = 32
_MAX_TASKS = 100_000

# Exact distances are computed in chunks of this many vector components.
_MAX_VALUES_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class IndexLayout:
    """Index partitioning settings. They do not affect the result of an exact search."""

    # Vector components per shard, at 4 or 8 bytes each. Small tables get smaller shards.
    shard_values: int = 4 << 20
    least_shards: int = 16
    leaf_rows: int = 96
    # Regions are fitted on 32 sampled rows each, up to ``sample_values`` components in total.
    most_regions: int = 4096
    sample_values: int = 8 << 20


@dataclass(frozen=True)
class VectorIndex:
    """A vector index stored in a folder. ``parts`` is the shard count per leaf of ``regions``."""

    folder: Folder
    regions: VantageTree
    parts: list[int]

    @classmethod
    def build(
        cls, embeddings: DataFrame, folder: Folder, layout: IndexLayout = IndexLayout()
    ) -> VectorIndex:
        """Index ``embeddings (vec_id, embedding)`` and publish it as a new version in the folder.

        Rows are skipped if their id is null, or if their vector is null, zero, contains a null or
        non-finite component, or does not have the most common dimension. Duplicate rows are indexed
        once, and different vectors with the same id are each indexed. Other columns are ignored,
        and an empty table produces an empty index.
        """
        spark, (dim, row_count) = embeddings.sparkSession, get_most_common_dimension(
            embeddings
        )
        vectors_df = filter_by_dimension(embeddings, dim)
        rows_per_shard = max(
            1, min(layout.shard_values // dim, row_count // layout.least_shards)
        )
        regions = _fit_regions(vectors_df, dim, row_count, rows_per_shard, layout)
        regions_bc = spark.sparkContext.broadcast(regions)

        def assign_regions(batches: BatchIterator) -> BatchIterator:
            for batch in slice_vector_batches(batches, dim):
                batch, vectors = _select_valid_rows(batch, dim)
                leaves = regions_bc.value.leaf_of(vectors)
                yield batch.append_column("region", pa.array(leaves, pa.int32()))

        def index_shard(shard: pa.Table) -> pa.Table:
            shard, vectors = _select_valid_rows(shard, dim)
            serialized = bytes(
                _Shard.build(shard["vec_id"].to_numpy(), vectors, layout.leaf_rows)
            )
            return (
                shard[:1]
                .select(["region", "part"])
                .append_column("arrays", [[serialized]])
            )

        staged = stage(
            map_batches(
                vectors_df, assign_regions, f"{vectors_df.schema.toDDL()}, region int"
            )
        )
        shard_counts = _count_groups_by_region(
            staged.rows.select("region"), regions, rows_per_shard
        )
        sharded_df = staged.rows.withColumn("part", _assign_group(shard_counts))
        shards = sharded_df.repartition(
            _get_num_tasks(sum(shard_counts)), "region", "part"
        ).groupBy("region", "part")
        writer = shards.applyInArrow(index_shard, _SHARD_SCHEMA).write.options(
            **LARGE_ROW_OPTIONS
        )
        tree_metadata = {
            "points": regions.points.tolist(),
            "radii": regions.radii.tolist(),
        }
        with VersionedOutput(folder).publish() as version:
            writer.parquet((version.folder / "shards").path)
            version.folder.add_json(
                "regions.json", {"length": dim, "parts": shard_counts, **tree_metadata}
            )
        staged.discard()
        return cls(version.folder, regions, shard_counts)

    @classmethod
    def open(cls, folder: Folder) -> VectorIndex:
        """Open the latest successfully built index in a folder."""
        folder = VersionedOutput(folder).current().folder
        metadata = folder.read_json("regions.json")
        points = np.reshape(metadata["points"], (-1, metadata["length"]))
        return cls(
            folder, VantageTree(points, np.array(metadata["radii"])), metadata["parts"]
        )

    def search(
        self,
        queries: DataFrame,
        count: int = 10,
        relaxation: float = 1,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Return each query's ``count`` nearest neighbours as ``(query_id, rank, vec_id, score)``.

        ``score`` is the double-precision distance, and ties are broken by the smaller id. Rows with
        the query's own ``vec_id`` are excluded. If fewer than ``count`` others exist, all of them
        are returned.

        With a ``relaxation`` of 1 the search is exact. A larger value scales every
        triangle-inequality bound to prune more, and the neighbour at each rank is then at most
        ``relaxation`` times as far away as the true one.

        Queries that would be invalid for indexing return no rows. Duplicate queries count once, and
        different vectors with the same id share one result list. Other columns are ignored; either
        table may be empty.
        """
        if relaxation < 1 or count < 1:
            raise ValueError("The relaxation and the count must be at least 1")
        spark = queries.sparkSession
        dim = self.regions.points.shape[1]
        search = _NeighbourSearch(
            self, spark.sparkContext.broadcast(self.regions), count, relaxation
        )
        queries = stage(filter_by_dimension(queries, dim).distinct()).rows
        neighbours_df = empty_table(spark, _NEIGHBOUR_SCHEMA)
        num_searched = 0
        while num_searched < self.regions.leaves:
            region_ranks = slice(
                num_searched, max(1, _ROUND_GROWTH_FACTOR * num_searched)
            )
            requests = stage(search.requests(queries, neighbours_df, region_ranks))
            candidates_df = neighbours_df.union(
                search.answers(requests.rows, block_rows)
            )
            neighbours_df = stage(_select_top_k(candidates_df, count).drop("rank")).rows
            num_searched = region_ranks.stop
            requests.discard()
        return _select_top_k(neighbours_df, count).select(
            "query_id", "rank", "vec_id", "score"
        )


def _fit_regions(
    df: DataFrame, dim: int, row_count: int, rows_per_shard: int, layout: IndexLayout
) -> VantageTree:
    """Fit the region tree on a hash-based sample, which is independent of input partitioning."""
    region_budget = layout.sample_values // (dim * _SAMPLE_ROWS_PER_REGION)
    num_regions = min(
        layout.most_regions,
        region_budget,
        row_count // (rows_per_shard * _SHARDS_PER_REGION),
    )
    sample_size = num_regions * _SAMPLE_ROWS_PER_REGION
    row_hash = F.xxhash64("vec_id", "embedding", F.lit("sample"))
    oversampled_df = df.where(
        F.pmod(row_hash, F.lit(max(1, row_count))) < 2 * sample_size
    )
    _, sample = _select_valid_rows(
        oversampled_df.orderBy(row_hash).limit(sample_size).toArrow(), dim
    )
    return VantageTree.build(sample, num_regions)[0]


def _select_valid_rows[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows, dim: int
) -> tuple[Rows, np.ndarray]:
    """Return the deduplicated valid rows, sorted by id, and their vectors."""
    rows = rows.filter(rows["vec_id"].is_valid())
    ids = rows["vec_id"].to_numpy()
    vectors = as_matrix(rows["embedding"], dim)
    valid_idx = np.flatnonzero(np.isfinite(vectors).all(axis=1) & vectors.any(axis=1))
    if len(np.unique(ids)) < len(ids):
        dedup_keys = np.column_stack(
            [ids[valid_idx], _label_duplicate_vectors(vectors[valid_idx])]
        )
        valid_idx = valid_idx[np.unique(dedup_keys, axis=0, return_index=True)[1]]
    valid_idx = valid_idx[np.argsort(ids[valid_idx], kind="stable")]
    return rows.take(valid_idx), vectors[valid_idx]


def _label_duplicate_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return an integer label per vector, shared by identical vectors."""
    as_bytes = np.ascontiguousarray(vectors).view(
        f"V{vectors.shape[1] * vectors.itemsize}"
    )
    return np.unique(as_bytes.ravel(), return_inverse=True)[1]


def _count_groups_by_region(
    df: DataFrame, regions: VantageTree, group_size: int
) -> list[int]:
    """Return the number of groups each region needs, at up to about ``group_size`` rows each."""
    row_counts = dict(df.groupBy("region").count().collect())
    return [
        math.ceil(row_counts.get(region, 0) / group_size)
        for region in range(regions.leaves)
    ]


def _assign_group(group_counts: list[int]) -> Column:
    return F.pmod(
        F.hash("vec_id", "embedding"),
        F.get(collection_literal(group_counts, "array<int>"), "region"),
    )


def _explode_groups(group_counts: list[int]) -> Column:
    return F.explode(
        F.sequence(
            F.lit(0),
            F.get(collection_literal(group_counts, "array<int>"), "region") - 1,
        )
    )


def _get_num_tasks(num_groups: int) -> int:
    """Use one task per group, up to a cap, since groups are compute-heavy for their size."""
    return max(1, min(num_groups, _MAX_TASKS))


def _select_top_k(candidates_df: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates_df.withColumn("rank", rank).where(F.col("rank") <= count)


@dataclass(frozen=True)
class _NeighbourSearch:
    """The two Spark steps of a search round: route queries to regions, then search the shards."""

    index: VectorIndex
    regions: Broadcast[VantageTree]
    count: int
    relaxation: float

    def requests(
        self, queries: DataFrame, neighbours_df: DataFrame, region_ranks: slice
    ) -> DataFrame:
        """Add each query's radius (``reach``) and the ``regions`` in ``region_ranks`` within it."""
        regions_bc = self.regions
        relaxation = self.relaxation
        has_shards = np.array(self.index.parts) > 0

        def route_queries(batches: BatchIterator) -> BatchIterator:
            tree = regions_bc.value
            dim = regions_bc.value.points.shape[1]
            for batch in slice_vector_batches(batches, max(dim, tree.leaves)):
                batch, vectors = _select_valid_rows(batch, dim)
                bounds = tree.lower_bounds(vectors)
                bounds[np.arange(len(batch)), tree.leaf_of(vectors)] = -1
                regions = np.argsort(bounds, axis=1, kind="stable")[
                    :, region_ranks
                ].astype(np.int32)
                reach = batch["reach"].to_numpy()[:, np.newaxis]
                should_search = (
                    relaxation * np.take_along_axis(bounds, regions, axis=1) <= reach
                )
                should_search &= has_shards[regions]
                region_lists = build_list_array(
                    regions[should_search],
                    lengths_to_offsets(should_search.sum(axis=1)),
                )
                yield batch.append_column("regions", region_lists).filter(
                    should_search.any(axis=1)
                )

        reach_df = neighbours_df.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") == self.count, F.max("score")).alias("reach")
        )
        bounded_df = queries.join(reach_df, "vec_id", "left").fillna(
            {"reach": math.inf}
        )
        return map_batches(
            bounded_df,
            route_queries,
            f"{bounded_df.schema.toDDL()}, regions array<int>",
        )

    def answers(self, requests: DataFrame, block_rows: int) -> DataFrame:
        """Search each region's shards with each of its query blocks, within the search radius."""
        index = self.index
        count = self.count
        relaxation = self.relaxation

        def search_tile(shard_table: pa.Table, query_table: pa.Table) -> pa.Table:
            if not len(shard_table):
                return pa.table({})
            shard = _Shard.parse(shard_table["arrays"][0].as_py())
            vectors = as_matrix(
                query_table["embedding"], shard.vectors.shape[1]
            ).astype(np.float64)
            neighbours = _NeighbourLists(
                query_table["vec_id"].to_numpy(), query_table["reach"].to_numpy(), count
            )
            shard.search(vectors, neighbours, relaxation)
            return neighbours.as_table()

        queries_df = requests.withColumn("region", F.explode("regions")).drop("regions")
        block_counts = _count_groups_by_region(queries_df, index.regions, block_rows)
        queries_df = queries_df.withColumn("block", _assign_group(block_counts))
        queries_df = queries_df.withColumn("part", _explode_groups(index.parts))
        shards_df = read_stored_table(index.folder / "shards", _SHARD_SCHEMA)
        shards_df = shards_df.where(
            F.col("region").isin(np.flatnonzero(block_counts).tolist())
        )
        shards_df = shards_df.withColumn("block", _explode_groups(block_counts))
        num_tasks = _get_num_tasks(int(np.dot(block_counts, index.parts)))
        left, right = (
            df.repartition(num_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)
            for df in (shards_df, queries_df)
        )
        return left.cogroup(right).applyInArrow(search_tile, _NEIGHBOUR_SCHEMA)


class _NeighbourLists:
    """Running top-k neighbours for a block of queries. Empty slots hold NaN, which sorts last."""

    def __init__(self, query_ids: np.ndarray, reach: np.ndarray, count: int) -> None:
        self.query_ids = query_ids
        self.reach = reach.copy()
        self.count = count
        self._ids = np.zeros((len(reach), count), np.int64)
        self._scores = np.full((len(reach), count), np.nan)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top-k lists and tighten the search radius of full lists."""
        is_eligible = (scores <= self.reach[query_idx]) & (
            ids != self.query_ids[query_idx]
        )
        updated_idx = np.unique(query_idx[is_eligible])
        query_idx = np.concatenate(
            [query_idx[is_eligible], updated_idx.repeat(self.count)]
        )
        ids = np.concatenate([ids[is_eligible], self._ids[updated_idx].ravel()])
        scores = np.concatenate(
            [scores[is_eligible], self._scores[updated_idx].ravel()]
        )
        order = np.lexsort([ids, scores, query_idx])
        starts = np.searchsorted(query_idx[order], updated_idx)
        top_k = order[starts[:, np.newaxis] + np.arange(self.count)]
        self._ids[updated_idx], self._scores[updated_idx] = ids[top_k], scores[top_k]
        self.reach[updated_idx] = np.fmin(
            self.reach[updated_idx], self._scores[updated_idx, -1]
        )

    def as_table(self) -> pa.Table:
        filled = np.nonzero(~np.isnan(self._scores))
        columns = [self.query_ids[filled[0]], self._ids[filled], self._scores[filled]]
        return pa.table(columns, ["query_id", "vec_id", "score"])


@dataclass(frozen=True)
class _Shard:
    """Rows ordered by tree leaf. ``copy_no`` counts identical vectors with a smaller id."""

    tree: VantageTree
    ids: np.ndarray
    vectors: np.ndarray
    copy_no: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> _Shard:
        labels = _label_duplicate_vectors(vectors)
        label_order = np.argsort(labels, kind="stable")
        duplicate_rank = np.empty(len(ids), np.int32)
        duplicate_rank[label_order] = (
            np.arange(len(ids))
            - lengths_to_offsets(np.bincount(labels))[labels[label_order]]
        )
        tree, order = VantageTree.build(vectors, len(ids) // leaf_rows)
        return cls(tree, ids[order], vectors[order], duplicate_rank[order])

    @classmethod
    def parse(cls, data: bytes) -> _Shard:
        points, radii, *row_arrays = np.load(io.BytesIO(data)).values()
        return cls(VantageTree(points, radii), *row_arrays)

    def __bytes__(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            self.tree.points,
            self.tree.radii,
            self.ids,
            self.vectors,
            self.copy_no,
        )
        return buffer.getvalue()

    def search(
        self, queries: np.ndarray, neighbours: _NeighbourLists, relaxation: float
    ) -> None:
        """Find candidate pairs with one matrix product per leaf, then compute exact distances."""
        query_sq_norms = _squared_norm_lower_bounds(queries)
        chunk_size = max(1, _MAX_VALUES_PER_CHUNK // queries.shape[1])
        for leaf, active_queries in self.tree.visits(
            queries, neighbours.reach, relaxation
        ):
            rows = self.tree.leaf_rows(leaf, len(self.ids))
            # Keep the first k + 1 duplicates: smaller ids win ties, and only one can be the query.
            rows = rows[self.copy_no[rows] <= neighbours.count]
            leaf_vectors = self.vectors[rows].astype(np.float64)
            partial_sq_dists = _squared_norm_lower_bounds(leaf_vectors) - 2 * (
                queries[active_queries] @ leaf_vectors.T
            )
            thresholds = (
                neighbours.reach[active_queries] ** 2 - query_sq_norms[active_queries]
            )
            candidate_queries, candidate_rows = np.nonzero(
                ~(partial_sq_dists > thresholds[:, np.newaxis])
            )
            for start in range(0, len(candidate_rows), chunk_size):
                query_idx = active_queries[candidate_queries[start:][:chunk_size]]
                row_idx = candidate_rows[start:][:chunk_size]
                neighbours.offer(
                    query_idx,
                    self.ids[rows[row_idx]],
                    euclidean_distances(queries[query_idx], leaf_vectors[row_idx]),
                )


def _squared_norm_lower_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return squared norms, reduced to allow for rounding error in distances derived from them."""
    return (1 - ROUNDING_TOLERANCE) * np.einsum("ij,ij->i", vectors, vectors)
