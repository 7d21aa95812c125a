"""Test the manifest against reference Merkle trees built level by level in plain Python."""

from __future__ import annotations

import hashlib
from itertools import batched

import pytest
from pyspark.sql import functions as F

from kerbstone.llm.manifest import (
    ManifestScheme,
    audit_versions,
    build_manifest,
    verify_documents,
)
from kerbstone.llm.queries import dataset_manifest
from tests.comparing import get_physical_plan, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, table, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(hashes, fanout):
    """Return the Merkle root and the inclusion proof for each input hash."""
    proofs, positions = [[] for _ in hashes], range(len(hashes))
    while len(hashes) > 1:
        batches = list(batched(hashes, fanout))
        for proof, (batch_index, offset) in zip(
            proofs, (divmod(position, fanout) for position in positions)
        ):
            proof.append(
                (
                    "".join(batches[batch_index][:offset]),
                    "".join(batches[batch_index][offset + 1 :]),
                )
            )
        hashes, positions = [sha256_hex(*batch) for batch in batches], [
            position // fanout for position in positions
        ]
    return hashes[0], proofs


def brute_force_manifest(records, fanout=2):
    """Return ``(doc_id, leaf, subroot, root, proof)`` for each record, in leaf order."""
    langs = sorted(
        {row[2] for row in records}, key=lambda x: (x is not None, (x or "").encode())
    )
    sorted_records = sorted(
        records, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    groups = [[row for row in sorted_records if row[2] == lang] for lang in langs]
    subtrees = [tree(list(map(leaf_of, group)), fanout) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (row[0], leaf_of(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def documents(spark, records):
    conflicting_columns = dict.fromkeys(
        ("tree", "leaf", "root", "proof", "position", "size"), F.lit("clash")
    )
    return with_conflicting_columns(table(spark, records, SCHEMA)).withColumns(
        conflicting_columns
    )


def make_boundary_documents():
    """Return records whose language groups end just before, at and just after block boundaries."""
    group_sizes = {
        None: 3,
        "": 1,
        "en": 37,
        "de": 16,
        "fr": 17,
        "É": 4,
        "🚓": 5,
        "\N{FULLWIDTH TILDE}": 9,
    }
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    records = [
        (
            n * 37 % 101 - 50,
            (None, "-", "web")[n % 3],
            lang,
            n or None,
            EDGE_CASE_TEXTS[n % 11],
        )
        for n, lang in enumerate(langs)
    ]
    return [
        *records,
        records[9],
        (records[9][0], "tie", "en", 0, ""),
        (None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    "scheme", [ManifestScheme(block_levels=2), ManifestScheme(fanout=3)]
)
def test_manifest_matches_brute_force(spark, scheme, request):
    if scheme.fanout == 3:
        request.getfixturevalue("as_if_large")
    manifest_df = build_manifest(documents(spark, make_boundary_documents()), scheme)
    actual = [(*row[:4], list(map(tuple, row.proof))) for row in manifest_df.collect()]
    assert sorted(actual, key=repr) == sorted(
        brute_force_manifest(make_boundary_documents(), scheme.fanout), key=repr
    )
    assert "Python" not in get_physical_plan(manifest_df)


def test_tampered_rows_and_forged_proofs_fail_verification(spark, tmp_path):
    docs_df = documents(
        spark, [(n, "web", "en" if n else None, 4, "text") for n in range(6)]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    manifest_df = dataset_manifest(spark, str(tmp_path))
    tampered_docs_df = docs_df.withColumn(
        "text", F.expr("if(doc_id = 2, 'Text', text)")
    )
    forged_manifest_df = manifest_df.withColumn(
        "proof", F.expr("if(doc_id = 4, reverse(proof), proof)")
    )
    result_df = verify_documents(
        tampered_docs_df, forged_manifest_df, manifest_df.first().root
    )
    assert rows(result_df) == [(n, n not in (2, 4)) for n in range(6)]


def test_single_leaf_is_root_and_modified_version_fails_verification(spark):
    row = (1, None, None, 7, "")
    docs_df = documents(spark, [row]).withColumn("later", F.lit(8))
    leaf = leaf_of(row)
    modified_leaf = leaf_of((1, None, None, 8, ""))
    audit_df = audit_versions(docs_df, {"n_chars": "later"})
    assert rows(audit_df) == [(1, leaf, leaf, leaf, [], modified_leaf, False)]


def test_handles_empty_input(spark):
    assert build_manifest(documents(spark, [])).count() == 0
