"""Build a Merkle manifest: a root digest for a dataset and an inclusion proof for each document.

Each group of documents has its own tree, and the groups' subroots are the leaves of a top-level
tree. A tree is split into aligned blocks of consecutive nodes, and a block stores each level as one
string of hex digests. A parent is then the hash of a fixed-width substring, and a node's siblings
are the substrings on either side of it under the same parent. The block roots form the next tier,
which is built recursively. As a result, ten levels cost one shuffle, no group has to fit in a task,
and the upper part of a proof is joined per block rather than per document. Texts are read once and
never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.columns import as_column, evaluate_once
from kerbstone.llm.expressions import with_computed_column
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.workspace import stage

# A proof has one step per level, holding the digests of the left and right siblings.
PROOF_TYPE = "array<struct<left string, right string>>"

_HASH_HEX_LENGTH = 64


@dataclass(frozen=True)
class ManifestScheme:
    """Configuration of the fields hashed into each leaf and the shape of the Merkle trees."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    # Children per parent node. The last parent on a level may have fewer, even just one.
    fanout: int = 2
    # Tree levels per block. Affects only the query plan, not the result.
    block_levels: int = 10

    def __post_init__(self) -> None:
        if self.fanout < 2 or not 2 <= self.block_nodes <= 1 << 16:
            raise ValueError(
                "A run must have at least 2 nodes, and a block 2 to 65,536"
            )

    @property
    def block_nodes(self) -> int:
        return self.fanout**self.block_levels

    def leaf(self, overrides: Mapping[str, str] | None = None) -> Column:
        """Return the SHA-256 of the fields, each encoded as ``<byte count>:<text>``, or ``-`` if null.

        ``overrides`` maps field names to alternative source columns.
        """
        texts = (
            _cast_to_string((overrides or {}).get(name, name)) for name in self.fields
        )
        length_prefixed = (
            F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts
        )
        return _sha256(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed))
        )


def build_manifest(
    docs: DataFrame,
    scheme: ManifestScheme = ManifestScheme(),
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Return ``doc_id``, ``extra_columns``, ``leaf``, ``subroot``, ``root`` and ``proof`` per row.

    Leaves are sorted by id within their group, and subroots by the bytes of the group name. Nulls
    sort first in both, and a null group name forms its own group. A single node is its tree's root.
    Duplicate rows each get a leaf, and ties on id are broken by leaf hash. Null and empty fields
    hash differently, and texts are never truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    group_key = F.coalesce(
        F.concat(F.lit("+"), _cast_to_string(scheme.group_by)), F.lit("")
    )
    row = F.struct("doc_id", *extra_columns).alias("row")
    leaves = docs.select(group_key.alias("tree"), scheme.leaf().alias("digest"), row)

    def prove_dataset_root(roots: DataFrame) -> DataFrame:
        return roots.withColumns(
            {"proof": F.array().cast(PROOF_TYPE), "summit": F.col("digest")}
        )

    def prove_subroots(subroots: DataFrame) -> DataFrame:
        groups = subroots.selectExpr("'' AS tree", "digest", "tree AS row")
        with_proofs = _add_proofs(
            *_assign_positions(groups, "row"), scheme, prove_dataset_root
        )
        roots_expr = "(digest AS subroot, summit AS root) AS summit"
        return with_proofs.selectExpr(
            "row AS tree", "0L AS position", "proof", roots_expr
        )

    with_proofs = _add_proofs(
        *_assign_positions(leaves, "row.doc_id"), scheme, prove_subroots
    )
    return with_proofs.selectExpr("row.*", "digest AS leaf", "summit.*", "proof")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: _sha256(F.concat(step.left, node, step.right))
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all sibling digests, ordered from leaf to root and left to right."""
    return _sha256(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step.left, step.right)), ""
        )
    )


def audit_versions(
    docs: DataFrame,
    received_columns: Mapping[str, str],
    scheme: ManifestScheme = ManifestScheme(),
) -> DataFrame:
    """Build the manifest and verify a second version of each row against the row's proof.

    ``received_columns`` maps fields to the columns holding their values in that version. Adds
    ``folded_root``, recomputed from that version's leaf, and ``verified``, true if it equals ``root``.
    """
    versions = (
        F.array(*map(_cast_to_string, names))
        for names in (received_columns.keys(), received_columns.values())
    )
    changed_leaf = F.when(
        ~F.equal_null(*versions), scheme.leaf(received_columns)
    ).alias("changed_leaf")
    manifest, computed_root = with_computed_column(
        build_manifest(docs, scheme, [changed_leaf]),
        compute_root_from_proof(F.coalesce("changed_leaf", "leaf"), F.col("proof")),
    )
    audit_columns = computed_root.alias("folded_root"), (
        computed_root == F.col("root")
    ).alias("verified")
    return manifest.select("doc_id", "leaf", "subroot", "root", "proof", *audit_columns)


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    scheme: ManifestScheme = ManifestScheme(),
) -> DataFrame:
    """Return ``doc_id`` and ``verified``, true if the manifest proves the row is under ``root``.

    Only the root is trusted, and any subset of a manifest can verify the documents it lists.
    Modified and unlisted rows fail verification. There is one output row per input row, including
    duplicates and null ids.
    """
    valid_leaves = manifest.where(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == root
    ).select("leaf")
    valid_leaves = materialize_side_table(
        valid_leaves.distinct().withColumn("verified", F.lit(True))
    )
    joined = valid_leaves.join_to(
        docs.select("doc_id", scheme.leaf().alias("leaf")), ["leaf"]
    )
    return joined.selectExpr("doc_id", "verified IS NOT NULL AS verified")


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _cast_to_string(name: str) -> Column:
    return as_column(name).cast("string")


def _assign_positions(nodes: DataFrame, sort_key: str) -> tuple[DataFrame, int]:
    """Return the nodes with ``position`` and tree ``size`` added, and the maximum tree size.

    Nodes are range-partitioned and sorted, so the cumulative sum needs only one count per partition
    and tree.
    """
    # Stage first, since range partitioning reads its input twice. The serial spreads duplicates
    # across partitions.
    staged = stage(nodes.withColumn("serial", F.monotonically_increasing_id()))
    sort_columns = ("tree", sort_key, "digest", "serial")
    sorted_nodes = staged.rows.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    id_columns = {
        "serial": F.monotonically_increasing_id(),
        "slice": F.spark_partition_id(),
    }
    partitioned = stage(sorted_nodes.withColumns(id_columns)).rows
    staged.discard()

    tree_window = Window.partitionBy("tree")
    last_position = F.sum("nodes").over(tree_window.orderBy("slice")) - 1
    offsets = materialize_side_table(
        partitioned.groupBy("tree", "slice")
        .agg(F.count("*").alias("nodes"), F.max("serial").alias("last"))
        .withColumns(
            {
                "offset": last_position - F.col("last"),
                "size": F.sum("nodes").over(tree_window),
            }
        )
    )
    with_offsets = offsets.join_to(partitioned, ["tree", "slice"], "inner")
    max_size = offsets.frame.agg(F.max("size")).first()[0] or 0
    return (
        with_offsets.selectExpr(*nodes.columns, "serial + offset AS position", "size"),
        max_size,
    )


def _add_proofs(
    nodes: DataFrame,
    max_size: int,
    scheme: ManifestScheme,
    prove_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add an inclusion ``proof`` and the top-level root data (``summit``) to positioned nodes.

    ``prove_roots`` supplies both columns for the tree roots, and they propagate down from there.
    """
    blocks = stage(_build_subtrees(nodes, scheme)).rows
    roots = blocks.selectExpr(
        "tree",
        "block AS position",
        f"(size - 1) div {scheme.block_nodes} + 1 AS size",
        "root AS digest",
    )
    if max_size > scheme.block_nodes:
        roots = _add_proofs(
            roots, math.ceil(max_size / scheme.block_nodes), scheme, prove_roots
        )
    else:
        roots = prove_roots(roots)
    upper_proofs = materialize_side_table(
        roots.selectExpr("tree", "position AS block", "proof AS upper", "summit")
    )

    def build_member_proofs(levels: Column) -> Column:
        def attach_proof(member: Column, index: Column) -> Column:
            local_proof = F.transform(
                levels,
                lambda level, height: _get_siblings(level, height, index, scheme),
            )
            return F.struct(
                member.alias("member"), F.concat(local_proof, "upper").alias("proof")
            )

        return F.transform("members", attach_proof)

    # Cast to binary for constant-time substrings; string substrings scan from the start.
    levels = F.col("levels").cast("array<binary>")
    joined = upper_proofs.join_to(blocks, ["tree", "block"], "inner")
    proofs = joined.select(
        "tree", "summit", F.inline(evaluate_once(levels, build_member_proofs))
    )
    return proofs.select("tree", "member.*", "proof", "summit")


def _build_subtrees(nodes: DataFrame, scheme: ManifestScheme) -> DataFrame:
    """Return each block's sorted ``members``, its ``root``, and the ``levels`` below the root."""
    member = F.struct("position", *nodes.drop("tree", "position", "size").columns)
    block = F.expr(f"position div {scheme.block_nodes} AS block")
    blocks = nodes.groupBy("tree", "size", block).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )

    def add_level(levels: Column, width: Column) -> Column:
        """Append the parent level, hashing even a single node if its tree has others on that level."""
        parents = evaluate_once(
            F.element_at(levels, -1).cast("binary"),
            lambda top: _hash_parent_level(top, scheme),
        )
        return F.when(
            F.col("size") > width, F.concat(levels, F.array(parents))
        ).otherwise(levels)

    base_level = F.array(F.array_join("members.digest", "")).cast("array<string>")
    blocks, levels = with_computed_column(
        blocks, F.aggregate(_node_widths(scheme), base_level, add_level)
    )
    below_root = F.slice(levels, 1, F.size(levels) - 1).alias("levels")
    root = F.element_at(levels, -1).alias("root")
    return blocks.select("tree", "size", "block", "members", below_root, root)


def _node_widths(scheme: ManifestScheme) -> Column:
    """Return the number of block members under a node, as an array indexed by node height."""
    return F.lit([scheme.fanout**height for height in range(scheme.block_levels)])


def _hash_parent_level(level: Column, scheme: ManifestScheme) -> Column:
    stride = scheme.fanout * _HASH_HEX_LENGTH
    starts = F.sequence(F.lit(1), F.length(level), F.lit(stride))
    return F.array_join(
        F.transform(starts, lambda start: _sha256(F.substring(level, start, stride))),
        "",
    )


def _get_siblings(
    level: Column, height: Column, member_idx: Column, scheme: ManifestScheme
) -> Column:
    """Return the left and right siblings of the member's ancestor at ``height``."""
    node_idx = F.call_function("div", member_idx, _node_widths(scheme)[height]).cast(
        "int"
    )
    num_left = node_idx % scheme.fanout

    def slice_digests(start: Column, count: Column) -> Column:
        return F.substring(
            level, start * _HASH_HEX_LENGTH + 1, count * _HASH_HEX_LENGTH
        ).cast("string")

    left = slice_digests(node_idx - num_left, num_left)
    right = slice_digests(node_idx + 1, scheme.fanout - 1 - num_left)
    return F.struct(left.alias("left"), right.alias("right"))
