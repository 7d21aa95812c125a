"""Helpers for reading corpus tables and excluding documents by ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import table_path

# Files up to this size often contain a single row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is a single small file."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_small = (
        Folder(spark, table_path(data_dir, "documents")).size() <= _ROW_GROUP_BYTES
    )
    if is_small and len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Remove ``excluded_docs`` from ``docs`` with a null-safe anti join on ``doc_id``."""
    join_key = F.struct("doc_id").alias("doc")
    excluded_ids = materialize_side_table(excluded_docs.select(join_key).distinct())
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    return excluded_ids.join_to(keyed_docs, ["doc"], "anti").select("row.*")
