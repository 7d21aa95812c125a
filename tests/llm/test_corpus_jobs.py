"""Test corpus jobs against reference SQL, and the pipeline on defects seeded for each stage."""

from __future__ import annotations

import struct
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kerbstone.llm import queries
from kerbstone.llm.__main__ import main
from kerbstone.llm.pretokens import read_tokenizer
from kerbstone.workspace import checkpoint
from tests.comparing import assert_matches_sql, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_prose, table

BENCHMARK_ITEM = generate_prose(30, "item")
CLEAN_DOCS = {n: generate_prose(100 + n, n) for n in range(30)}

# Deliberately corrupted texts. Uppercase text passes the quality rules but is labelled low quality.
UPPERCASE_DOCS = {n: generate_prose(100 + n, n).upper() for n in range(30, 60)}
SEEDED_DEFECT_DOCS = {
    60: " | ".join(generate_prose(100, 60).split()),
    61: f"{CLEAN_DOCS[1]}\nOne more line.",
    62: f"{generate_prose(300, 62)}\n{BENCHMARK_ITEM}",
    63: f"Skip to content\n{generate_prose(100, 63)}",
}


def write_corpus(spark, path, records):
    labels = [(n, int(n in CLEAN_DOCS)) for n in range(60)]
    tables = {
        "documents": documents(spark, records),
        "labels": table(spark, labels, "doc_id long, quality int"),
        "benchmark": table(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    records = [
        *(CLEAN_DOCS | UPPERCASE_DOCS | SEEDED_DEFECT_DOCS).items(),
        (2, CLEAN_DOCS[2]),
        *enumerate(EDGE_CASE_TEXTS[:-1], 70),
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*records, (None, EDGE_CASE_TEXTS[-1])],
    )


@pytest.mark.parametrize(
    "job",
    [queries.near_duplicate_groups, queries.archived_pages, queries.benchmark_leaks],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), job, sample_dir)


def test_jobs_report_expected_checksums_and_license_summaries(spark, tmp_path):
    text = generate_prose(900, 1)
    notice = "Released under the ISC License."
    data_dir = write_corpus(
        spark, tmp_path, [(1, f"Skip to content\n{text}"), (2, notice)]
    )
    quality_row = queries.quality_verdicts(spark, data_dir).where("doc_id = 1").first()
    assert (quality_row.kept, quality_row.clean_crc32) == (
        True,
        zlib.crc32(text.encode()),
    )
    licenses_df = queries.document_licenses(spark, data_dir).select(
        "doc_id", "license", "n_notices"
    )
    assert rows(licenses_df) == [(1, None, 0), (2, "ISC", 1)]

    tokenizer = Tokenizer.from_str(read_tokenizer(queries.PACKING_TOKENIZER))
    token_ids = [
        *tokenizer.encode(f"Skip to content\n{text}", add_special_tokens=False).ids,
        0,
    ]
    pieces = queries.packed_pieces(spark, data_dir).where("doc_id = 1").collect()
    assert sum(piece.length for piece in pieces) == len(token_ids) > 1024
    for piece in pieces:
        piece_ids = token_ids[piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{len(piece_ids)}I", *piece_ids)
        )


def test_each_stage_removes_its_seeded_defects(spark, corpus_dir):
    docs_df, ids_by_stage = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = checkpoint(stage(spark, docs_df, corpus_dir))
        ids_by_stage[name] = [doc_id for (doc_id,) in rows(docs_df.select("doc_id"))]
        if name == "quality_rules":
            assert docs_df.where("doc_id = 63").first().text == generate_prose(100, 63)
    assert ids_by_stage["quality_rules"] == [
        None,
        *sorted([2, *CLEAN_DOCS]),
        *UPPERCASE_DOCS,
        61,
        62,
        63,
    ]
    assert ids_by_stage["quality_classifier"] == [
        None,
        *sorted([2, *CLEAN_DOCS]),
        61,
        62,
        63,
    ]
    assert ids_by_stage["near_dedup"] == [None, *CLEAN_DOCS, 62, 63]
    assert (
        ids_by_stage["decontamination"]
        == list(dict.fromkeys(ids_by_stage["packing"]))
        == [None, *CLEAN_DOCS, 63]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0


def test_cli_writes_job_result(spark, corpus_dir, tmp_path):
    main(["token_counts", corpus_dir, str(tmp_path), "--limit", "0"])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert rows(result_df.where("NOT over_limit").select("doc_id")) == [
        (70,),
        (71,),
        (72,),
    ]
