"""Five-stage pipeline from raw documents to packed training sequences.

Each stage consumes the full output of the previous one. Outputs are written to the cluster's shared
storage and read back, so losing an executor only recomputes part of one stage. Every stage except
the last preserves its input schema. The ``sf_dir`` directory contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages process texts of any length without truncation, and return an
empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone.llm.decontamination import remove_contaminated
from kerbstone.llm.near_duplicates import remove_near_duplicates
from kerbstone.llm.quality_classifier import filter_by_quality
from kerbstone.llm.quality_rules import clean_documents
from kerbstone.llm.queries import build_packing_plan, train_quality_model
from kerbstone.llm.tables import read_corpus_table, read_documents
from kerbstone.workspace import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, and drop documents that are short, repetitive or lose too much text.

    Null and empty texts are dropped. Rows are evaluated independently, including duplicate rows
    and rows with null ids.
    """
    return clean_documents(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below 0.5. Null text is scored as an empty string.

    The model is trained on the labelled raw documents, because the labels describe those texts and
    the quality rules leave too few negative examples. If there are no labels, nothing is dropped.
    """
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Duplicate rows are reduced to one. Rows with a null id or no words never match and are kept.
    """
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80% of a benchmark item's five-word shingles.

    Items shorter than one shingle must match in full. Rows with the same id, including a null id,
    are dropped together. Null and empty texts are kept.
    """
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences. Null or empty text yields a single EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed segments (empty for empty input)."""
    docs = read_documents(spark, sf_dir)
    previous_output = None
    for _, stage_fn in STAGES:
        output = stage(stage_fn(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs, previous_output = output.rows, output
    return docs
