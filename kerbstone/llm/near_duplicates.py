"""Group near-duplicate documents using similarity sketches, LSH banding and exact verification.

Documents whose sketches match in a band share a bucket. Buckets are never capped or expanded into
pairs. Instead they are resolved in three steps, each on fewer documents than the last:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Every bucket member is compared with the bucket's pivot, its member with the smallest id. This
   connects typical near-duplicate clusters of any size with a linear number of comparisons.
3. A bucket that still spans several connected components is resolved exactly. Members outside its
   largest component are compared with all other members, in tiles of bounded size.

Large buckets come from templates and boilerplate that many documents share. Their texts are
shingled once for all bands and pruned by prefix filtering: shingles found in no other component are
the rarest in a set, and a member with too many of them cannot match another component. The
remaining members are compared once across all their buckets, and only the hashes of their shared
shingles are shuffled to the tiles.

Only step 3 can take superlinear time, and only for documents that share nearly all of their
shingles with others yet stay just below the threshold. That work is distributed over many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kerbstone.llm import blocks
from kerbstone.llm.batches import (
    SLICE_BYTES,
    BatchIterator,
    build_binary_array,
    build_list_array,
    map_batches,
    lengths_to_offsets,
    segment_sums,
    slice_text_batches,
)
from kerbstone.llm.expressions import text_or_empty
from kerbstone.llm.sketches import (
    compute_band_keys,
    compute_intersection_sizes,
    build_shingle_sets,
    compute_similarity_sketches,
)
from kerbstone.operators.components import (
    connected_components,
    compute_local_components,
)
from kerbstone.operators.side_tables import SideTable, materialize_side_table
from kerbstone.sources.tables import empty_table
from kerbstone.workspace import checkpoint, stage

# Maximum documents per side of a tile. Star comparisons (pivot against members) gain nothing from
# large tiles, since only the pivot is replicated across tiles.
_STAR_TILE_SIZE = 100
_TILE_SIZE = 500

_EDGE_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and partitioning settings for near-duplicate detection."""

    # Minimum Jaccard similarity for two shingle sets to match.
    threshold: float = 0.8
    shingle_words: int = 5
    # Sketch values per band, and the probability that a pair exactly at the threshold shares no band.
    band_width: int = 5
    miss_probability: float = 1e-7
    # These two affect only the query plan: the shingles per side of a tile, and the bucket size
    # above which members are pruned before tiling.
    tile_shingles: int = 250_000
    crowded_members: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_width
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def group_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Each document is represented by its set of distinct word shingles, after splitting on ASCII
    whitespace and lower-casing A to Z. Two documents match if the Jaccard similarity of their full
    sets is at least the threshold. ``component_id`` is the smallest id in the connected component
    of matches, and that document is marked as ``kept``.

    A text with fewer words than a shingle counts as one shingle. A null or blank text has no
    shingles and matches nothing. A row with a null id also matches nothing, has no component, and
    is kept. Rows that share an id are treated as one document with the matches of all its texts.
    Other columns are ignored, texts are never truncated, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches = stage(_compute_sketches(texts, config)).rows
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sketches = sketches.withColumn("digest", F.when(is_eligible, F.col("digest")))

    duplicate_digests = _find_duplicate_keys(
        sketches.where(is_eligible), "digest", first="original"
    )
    rows = duplicate_digests.join_to(sketches, ["digest"])
    rows = rows.withColumn("node", F.coalesce("original", "doc_id"))
    nodes = rows.where(is_eligible & (F.col("node") == F.col("doc_id")))

    texts = texts.withColumnRenamed("doc_id", "node")
    components = _find_components(
        nodes.select("node", "n_shingles", "buckets"), texts, config
    )
    min_ids = components.frame.groupBy("component").agg(F.min("node").alias("leader"))
    labeled_nodes = components.narrowed(min_ids).join_to(
        components.frame, ["component"]
    )
    component_id = F.coalesce("leader", "node")
    return (
        components.narrowed(labeled_nodes.select("node", "leader"))
        .join_to(rows, ["node"])
        .select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        )
    )


def remove_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``group_near_duplicates``.

    If several rows share the retained id, the one with the smallest row hash is kept. All rows with
    a null id are kept.
    """
    by_id = (
        group_near_duplicates(docs, config).dropna(subset="doc_id").groupBy("doc_id")
    )
    id_status = by_id.agg(F.min("kept").alias("kept"), F.count("*").alias("copies"))
    duplicate_ids = materialize_side_table(
        id_status.where("NOT kept OR copies > 1").select("doc_id", "kept")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = duplicate_ids.join_to(rows, ["doc_id"], "anti")

    repeated_ids = duplicate_ids.narrowed(duplicate_ids.frame.where("kept"))
    if not repeated_ids.frame.isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            repeated_ids.join_to(rows, ["doc_id"], "semi")
            .groupBy("doc_id")
            .agg(min_hash_row)
        )
    return deduplicated.select("row.*")


def _compute_sketches(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Compute each text's shingle count, 128-bit shingle set digest, and LSH bucket per band."""

    def sketch_batches(batches: BatchIterator) -> BatchIterator:
        for batch in slice_text_batches(batches):
            sets = build_shingle_sets(batch["text"], config.shingle_words)
            sketches = compute_similarity_sketches(
                sets, config.bands * config.band_width
            )
            buckets = compute_band_keys(sketches, config.bands).ravel()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                    "buckets": build_list_array(
                        buckets, config.bands * np.arange(len(sets) + 1)
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return map_batches(texts, sketch_batches, schema)


def _find_duplicate_keys(
    df: DataFrame, key: str, first: str, member: str = "doc_id"
) -> SideTable:
    """Return keys with multiple distinct ``member`` values, and the minimum value as ``first``."""
    bounds = df.groupBy(key).agg(
        F.min(member).alias(first), F.max(member).alias("last")
    )
    return materialize_side_table(
        bounds.where(F.col(first) < F.col("last")).drop("last")
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> SideTable:
    """Return ``(node, component)`` for nodes with a verified match in one of their buckets."""
    exploded = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    pivots = _find_duplicate_keys(exploded, "bucket", first="pivot", member="node")
    members = materialize_side_table(
        pivots.join_to(exploded, ["bucket"], "inner").distinct()
    ).frame

    star_members = members.selectExpr(
        "pivot AS bucket", "node", "n_shingles", "node = pivot AS probes"
    )
    edges = materialize_side_table(
        _verify_candidate_edges(
            _assign_tiles(star_members.distinct(), _STAR_TILE_SIZE, config),
            texts,
            config,
        )
    ).frame
    components = materialize_side_table(connected_components(edges))

    non_pivots = components.join_to(
        members.where("node <> pivot").drop("pivot"), ["node"]
    )
    unresolved = _find_unresolved_members(
        non_pivots.withColumn("component", F.coalesce("component", "node"))
    )
    if unresolved.isEmpty():
        return components
    is_large_bucket = F.col("members") > config.crowded_members
    small_bucket_tiles = _assign_tiles(
        unresolved.where(~is_large_bucket), _TILE_SIZE, config
    )
    edges = edges.union(_verify_candidate_edges(small_bucket_tiles, texts, config))
    if not unresolved.where(is_large_bucket).isEmpty():
        edges = edges.union(
            _find_edges_in_large_buckets(
                unresolved.where(is_large_bucket), texts, config
            )
        )
    return materialize_side_table(connected_components(edges))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds the bucket size as ``members``, and ``probes``, true for nodes outside the bucket's largest
    component. Buckets with identical members in different bands are deduplicated.
    """
    members = members.select("bucket", "node", "n_shingles", "component")
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("node", "n_shingles")).alias("fingerprint"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.sum("members").alias("members"),
        F.bit_xor("fingerprint").alias("fingerprint"),
        F.max(F.struct("members", "component"))["component"].alias("largest"),
    )
    distinct_buckets = (
        bucket_stats.where("components > 1")
        .groupBy("fingerprint", "members", "largest")
        .agg(F.min("bucket").alias("bucket"))
    )
    unresolved = materialize_side_table(distinct_buckets.drop("fingerprint")).join_to(
        members, ["bucket"], "inner"
    )
    return unresolved.withColumn("probes", F.expr("component <> largest")).drop(
        "largest"
    )


def _find_edges_in_large_buckets(
    members: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Find edges in large buckets after pruning members that share too few shingles.

    At threshold t, sets of sizes m and n match only if they share at least (m + n) t / (1 + t)
    shingles.
    """
    shared_sets = stage(_find_shared_shingles(members, texts, config)).rows
    threshold = config.exact_threshold
    counts = materialize_side_table(
        shared_sets.groupBy("node", "n_shingles").agg(F.max("shared").alias("shared"))
    )
    members = counts.join_to(members, ["node", "n_shingles"], "inner")
    min_sizes = materialize_side_table(
        members.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    )
    candidates = min_sizes.join_to(members, ["bucket"], "inner").where(
        (threshold.numerator + threshold.denominator) * F.col("shared")
        >= threshold.numerator * (F.col("n_shingles") + F.col("smallest"))
    )
    unresolved = _find_unresolved_members(checkpoint(candidates))
    if unresolved.isEmpty():
        return empty_table(members.sparkSession, _EDGE_SCHEMA)
    return _verify_candidate_edges(
        _assign_tiles(_merge_overlapping_buckets(unresolved), _TILE_SIZE, config),
        shared_sets,
        config,
    )


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge each cluster of overlapping buckets into one bucket if that reduces comparisons."""
    clusters = connected_components(members.selectExpr("node AS a", "bucket AS b"))
    clusters = materialize_side_table(clusters.selectExpr("node", "component AS crowd"))
    unmerged = checkpoint(clusters.join_to(members, ["node"], "inner"))
    cluster_members = unmerged.selectExpr(
        "crowd AS bucket", "node", "n_shingles", "component"
    ).distinct()
    merged = _find_unresolved_members(cluster_members).selectExpr(
        "*", "bucket AS crowd", "true AS merged"
    )
    layouts = unmerged.withColumn("merged", F.lit(False)).unionByName(merged)
    costs = (
        layouts.where("probes")
        .groupBy("crowd", "merged")
        .agg(F.sum("members").alias("pairs"))
    )
    cheapest_layout = costs.groupBy("crowd").agg(
        F.min_by("merged", "pairs").alias("merged")
    )
    return checkpoint(
        materialize_side_table(cheapest_layout).join_to(
            layouts, ["crowd", "merged"], "semi"
        )
    )


def _find_shared_shingles(
    members: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return ``(node, n_shingles, shared, shingles)`` for shingles also found in other components.

    A match must share at least the threshold fraction of both sets, so sets below that are dropped.
    Each block looks up each distinct shingle once, so common boilerplate adds almost no cost.
    """
    threshold = config.exact_threshold

    def encode_blocks(batches: BatchIterator) -> BatchIterator:
        for block_id, batch in blocks.iter_numbered_blocks(batches, SLICE_BYTES):
            sets = build_shingle_sets(batch["text"], config.shingle_words)
            shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
            row = blocks.pack_arrays(
                shingles=shingles,
                places=shingle_ids,
                sizes=np.array([len(shingle_set) for shingle_set in sets]),
                node=batch["node"].to_numpy().view(np.uint64),
                component=batch["component"].to_numpy().view(np.uint64),
            )
            yield from blocks.with_columns(row, block=block_id).to_batches()

    def build_requests(row: pa.Table) -> pa.Table:
        components = np.repeat(
            blocks.unpack_array(row, "component"), blocks.unpack_array(row, "sizes")
        )
        owners, is_shared = _find_shingle_owners(
            blocks.unpack_array(row, "places"), components
        )
        shingles = blocks.unpack_array(row, "shingles", np.uint64)
        block_id = row["block"][0].as_py()
        return blocks.scatter(
            block_id, shingles, num_shards, holder=owners, several=is_shared
        )

    def flag_shared(requests: pa.Table) -> pa.Table:
        _, shingle_ids = np.unique(blocks.flatten_keys(requests), return_inverse=True)
        _, is_shared = _find_shingle_owners(
            shingle_ids, blocks.flatten_values(requests, "holder")
        )
        is_shared[shingle_ids[blocks.flatten_values(requests, "several", bool)]] = True
        return blocks.build_responses(requests, several=is_shared[shingle_ids])

    def filter_shared(row: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_ids = blocks.unpack_array(row, "places")
        sizes = blocks.unpack_array(row, "sizes")
        is_shared = blocks.gather(responses, "several", bool)[shingle_ids]
        counts = segment_sums(is_shared, sizes)
        hashes = blocks.unpack_array(row, "shingles", np.uint64)[shingle_ids[is_shared]]
        columns = {
            "node": blocks.unpack_array(row, "node"),
            "n_shingles": sizes,
            "shared": counts,
            "shingles": build_binary_array(
                hashes.view(np.uint8), hashes.itemsize * lengths_to_offsets(counts)
            ),
        }
        return pa.table(columns).filter(
            threshold.denominator * counts >= threshold.numerator * sizes
        )

    candidates = materialize_side_table(
        members.select("node", "component", "n_shingles").distinct()
    )
    num_shards = math.ceil(
        candidates.frame.agg(F.sum("n_shingles")).first()[0] / config.tile_shingles
    )
    block_schema = (
        "shingles binary, places binary, sizes binary, node binary, component binary"
    )
    with_texts = candidates.join_to(texts, ["node"], "inner")
    encoded = checkpoint(
        map_batches(with_texts, encode_blocks, f"{block_schema}, block long")
    )
    request_schema = f"{blocks.KEYS_SCHEMA}, holder binary, several binary"
    response_schema = f"{blocks.ROUTING_SCHEMA}, several binary"
    responses = (
        blocks.flat_map_rows(encoded, build_requests, request_schema)
        .groupBy("shard")
        .applyInArrow(flag_shared, response_schema)
    )
    output_schema = "node long, n_shingles long, shared long, shingles binary"
    return blocks.cogroup_apply(
        "block", encoded, responses, filter_shared, output_schema
    )


def _find_shingle_owners(
    shingle_ids: np.ndarray, components: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one owning component per shingle, and whether the shingle occurs in more than one."""
    owners = np.zeros(shingle_ids.max(initial=-1) + 1, np.int64)
    owners[shingle_ids] = components
    return owners, np.bincount(shingle_ids, components != owners[shingle_ids]) > 0


def _assign_tiles(
    members: DataFrame, tile_size: int, config: NearDuplicateConfig
) -> DataFrame:
    """Return ``(node, bucket, low, high, part)`` for each tile in which a member is compared.

    A bucket's probe and non-probe members are hash-partitioned separately into parts of bounded
    size. A tile compares a probe part ``low`` with itself or with a later part ``high``.
    """
    weight = F.greatest(
        F.col("n_shingles") / config.tile_shingles, F.lit(1 / tile_size)
    )
    weight = F.least(weight, F.lit(1.0)).cast("decimal(10, 9)")
    part_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(F.col("probes"), weight)))
        .cast("long")
        .alias("probing_parts"),
        F.ceil(F.sum(F.when(~F.col("probes"), weight)))
        .cast("long")
        .alias("other_parts"),
        (F.count_if("probes") > 1).alias("probes_meet"),
    )
    with_counts = materialize_side_table(part_counts).join_to(
        members, ["bucket"], "inner"
    )
    part_expr = "pmod(hash(node), if(probes, probing_parts, other_parts)) + if(probes, 0, probing_parts)"
    partner_expr = (
        "explode(sequence(0, probing_parts + if(probes, other_parts, 0) - 1))"
    )
    return (
        with_counts.selectExpr(
            "*", f"{part_expr} AS part", f"{partner_expr} AS partner"
        )
        .where("part <> partner OR probes_meet")
        .selectExpr(
            "node",
            "bucket",
            "least(part, partner) AS low",
            "greatest(part, partner) AS high",
            "part",
        )
    )


def _verify_candidate_edges(
    tiles: DataFrame, node_contents: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return edges ``(a, b)`` that connect each probe member to all its matches in its tiles.

    ``node_contents`` holds either each node's ``text`` or the output of ``_find_shared_shingles``.
    """
    tile_key = ("bucket", "low", "high")
    content_col = node_contents.columns[-1]

    def get_sets_and_sizes(
        batch: pa.RecordBatch,
    ) -> tuple[list[np.ndarray], np.ndarray]:
        if content_col == "text":
            sets = build_shingle_sets(batch["text"], config.shingle_words)
            return sets, np.array([len(shingle_set) for shingle_set in sets])
        sets = [
            np.frombuffer(hashes, np.uint64) for hashes in batch["shingles"].to_pylist()
        ]
        return sets, batch["n_shingles"].to_numpy()

    def verify_batches(batches: BatchIterator) -> BatchIterator:
        rows, sets = np.empty((0, 6), np.int64), []
        for batch in slice_text_batches(batches, column=content_col):
            batch_sets, sizes = get_sets_and_sizes(batch)
            columns = [batch[name].to_numpy() for name in (*tile_key, "part", "node")]
            rows = np.concatenate([rows, np.column_stack([*columns, sizes])])
            sets += batch_sets
            starts = [
                0,
                *np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1,
            ]
            yield _to_edge_batch(
                [
                    _find_tile_edges(rows[i:j], sets[i:j], config)
                    for i, j in pairwise(starts)
                ]
            )
            # Buffer the last tile, since it may continue in the next batch.
            rows, sets = rows[starts[-1] :], sets[starts[-1] :]
        if sets:
            yield _to_edge_batch([_find_tile_edges(rows, sets, config)])

    tiled = (
        materialize_side_table(tiles)
        .join_to(node_contents, ["node"], "inner")
        .repartition(*tile_key)
    )
    return map_batches(
        tiled.sortWithinPartitions(*tile_key, "node"), verify_batches, _EDGE_SCHEMA
    )


def _to_edge_batch(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    a, b = np.concatenate([np.empty((2, 0), np.int64), *edge_arrays], axis=1)
    return pa.record_batch({"a": a, "b": b})


def _find_tile_edges(
    rows: np.ndarray, sets: list[np.ndarray], config: NearDuplicateConfig
) -> np.ndarray:
    """Return a spanning forest of the matches between a tile's two parts (fewer edges than rows)."""
    _, low, high, part, node, sizes = rows.T
    left, right = (np.flatnonzero((part == side) & (sizes > 0)) for side in (low, high))
    if not len(left) or not len(right):
        return np.empty((2, 0), np.int64)
    intersection = compute_intersection_sizes(
        [sets[i] for i in left], [sets[i] for i in right]
    )
    union = sizes[left, np.newaxis] + sizes[right] - intersection
    threshold = config.exact_threshold
    left_idx, right_idx = np.nonzero(
        threshold.denominator * intersection >= threshold.numerator * union
    )
    root = compute_local_components(
        np.array([left[left_idx], right[right_idx]]), len(rows)
    )
    return np.array([node, node[root]])[:, node != node[root]]
