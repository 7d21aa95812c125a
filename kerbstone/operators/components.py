"""Connected components for graphs of any diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.operators.side_tables import SideTable, materialize_side_table
from kerbstone.workspace import ship_library

EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the edges ``(a, b)``. Node IDs are longs.

    A component's ID is one of its node IDs. Each level partitions edges by the endpoint with the
    higher pseudo-random rank, contracts each component within a bounded chunk of edges into its
    lowest-ranked node, and continues with the edges between those nodes. In expectation a level
    removes at least a quarter of the nodes (Bögeholz, Brand and Todor, "In-database connected
    component analysis", ICDE 2020), so the level count is logarithmic in the largest component's size.
    """
    levels: list[DataFrame] = []
    current_edges = materialize_side_table(edges)
    while True:
        # A node appears once per chunk that contains it, so the window partitions stay small.
        merged = materialize_side_table(
            _merge_in_chunks(current_edges, len(levels), edges_per_chunk).withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        levels.append(merged.frame.select("node", "component").distinct())
        unresolved_df = merged.frame.where("root <> component")
        if unresolved_df.isEmpty():
            break
        current_edges = merged.narrowed(
            unresolved_df.selectExpr("root AS a", "component AS b").distinct()
        )

    labels_df = levels.pop()
    for level_df in reversed(levels):
        final_labels = materialize_side_table(
            labels_df.selectExpr("node AS component", "component AS final")
        )
        labels_df = final_labels.join_to(level_df, ["component"]).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df


def compute_local_components(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node reachable from each node. Each column of ``endpoints`` is an edge."""
    parent = np.arange(node_count)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parent


def _merge_in_chunks(edges: SideTable, seed: int, edges_per_chunk: int) -> DataFrame:
    """Compute connected components within each chunk of edges and return ``(node, root)``."""
    ship_library(edges.frame.sparkSession)

    def find_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()])
        ranks = np.concatenate([table["rank_a"].to_numpy(), table["rank_b"].to_numpy()])
        nodes, first_indices, endpoints = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_indices], kind="stable")
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
        return pa.record_batch(
            {
                "node": nodes,
                "root": nodes[compute_local_components(endpoints, len(nodes))],
            }
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edges_per_chunk:
                yield find_roots(chunk)
                chunk, edge_count = [], 0
        if edge_count:
            yield find_roots(chunk)

    ranked_df = edges.frame.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    ).withColumn("owner", F.expr("if(rank_a > rank_b, a, b)"))
    # With AQE, the hint replaces the repartition and splits partitions skewed by high-degree nodes.
    partitioned_df = ranked_df.repartition("owner").hint("rebalance", "owner")
    # Coalesce because underfilled chunks merge few nodes and would require more levels.
    partitioned_df = partitioned_df.coalesce(1 + 8 * edges.row_count // edges_per_chunk)
    # Sort so that chunks are deterministic across task retries.
    sorted_df = partitioned_df.sortWithinPartitions("owner", "a", "b").drop("owner")
    return sorted_df.mapInArrow(merge_partition, "node long, root long")
