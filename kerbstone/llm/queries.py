"""Corpus jobs, each of which runs one operator on a full table with production settings.

A job is a function of ``(spark, data_dir)``. The directory must contain the Parquet tables the job
reads, such as ``documents``, ``pages``, ``labels``, ``benchmark`` or ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.columns import collection_literal
from kerbstone.llm.decontamination import find_leaks
from kerbstone.llm.language_model import score_documents
from kerbstone.llm.licenses import scan_licenses
from kerbstone.llm.manifest import build_manifest
from kerbstone.llm.near_duplicates import NearDuplicateConfig, group_near_duplicates
from kerbstone.llm.nearest_neighbours import VectorIndex
from kerbstone.llm.packing import tokenize_and_split, pack_pieces
from kerbstone.llm.quality_classifier import fit_quality_model, score_quality
from kerbstone.llm.quality_rules import evaluate_documents
from kerbstone.llm.rule_ensemble import RuleEnsemble
from kerbstone.llm.tables import read_corpus_table, read_documents
from kerbstone.llm.token_counts import count_tokens
from kerbstone.llm.url_filter import ALLOW, BLOCK, SiteRule, filter_urls
from kerbstone.llm.web_archive import WebArchive
from kerbstone.llm.whitening import QuantizationGrid, WhiteningModel, identity_error
from kerbstone.workspace import resolve_output_folder

SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)

# Tokenizer files, relative to the directory set in the TOKENIZER_DIR environment variable.
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds`` hash-based folds."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: str = "blocked_urls"
) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the URL blocklist."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, read_corpus_table(spark, data_dir, blocklist), SITE_RULES)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 2048,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the token limit."""
    counts = count_tokens(read_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document line by line and report its quality metrics and filter decision."""
    evaluations = evaluate_documents(read_documents(spark, data_dir))
    return evaluations.withColumns(
        {
            "clean_chars": F.length("clean_text").cast("long"),
            "clean_crc32": F.crc32("clean_text"),
        }
    ).drop("clean_text")


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train a model to predict ``labels.quality`` from raw documents, holding out one third."""
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out(3))
    return fit_quality_model(read_documents(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier with one third held out, then score every document."""
    scores = score_quality(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        is_held_out(3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def build_packing_plan(
    docs: DataFrame,
    tokenizer: str = PACKING_TOKENIZER,
    window: int = 1024,
    eos_token_id: int = 0,
) -> DataFrame:
    """Assign document chunks to sequences, reducing token IDs to a checksum before the shuffle."""
    chunks = tokenize_and_split(docs, tokenizer, window, eos_token_id).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(chunks, window, docs.count())


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PACKING_TOKENIZER,
    window: int = 1024,
) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each chunk."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer, window)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag one document per group to keep."""
    return group_near_duplicates(
        read_documents(spark, data_dir), NearDuplicateConfig(threshold)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence notice, if any, and all detected licences."""
    best_notice = F.get("notices", 0)
    fields = ("license", "terms", "dice", "first_line", "last_line")
    license_names = F.array_join(
        F.array_sort(F.array_distinct("notices.license")), ", "
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        *(best_notice[field].alias(field) for field in fields),
        F.size("notices").cast("long").alias("n_notices"),
        license_names.alias("all_licenses"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model with one fifth of the documents held out, then score every document."""
    scores = score_documents(read_documents(spark, data_dir), trains=~is_held_out(5))
    return scores.select(
        "doc_id", is_held_out(5).alias("held_out"), *scores.columns[1:]
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to an indexed WARC ``archive`` and read each one back through the index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = WebArchive.write(pages, resolve_output_folder(spark, out_dir) / "archive")
    return archive.fetch(pages).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its containment score."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(read_documents(spark, data_dir), benchmark_items)


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: int = 100,
    count: int = 10,
    relaxation: float = 2.0,
) -> DataFrame:
    """Write a vector ``index`` and find the nearest neighbours of IDs divisible by ``every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(
        embeddings, resolve_output_folder(spark, out_dir) / "index"
    )
    return index.search(
        embeddings.where(F.col("vec_id") % every == 0), count, relaxation
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 32
) -> DataFrame:
    """Whiten all embeddings and return one row per vector and component, with the whitening error.

    ``deviation`` is null if it overflows a long.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    model = WhiteningModel.fit(
        embeddings, components, QuantizationGrid(scale=64, offset=1_000_000)
    )
    whitened = model.apply(embeddings)
    exploded = whitened.select(
        "vec_id",
        F.col("deviation").try_cast("long"),
        F.posexplode("whitened").alias("no", "value"),
    )
    return exploded.select(
        "vec_id",
        (F.col("no") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(collection_literal(model.explained, "array<double>"), "no").alias(
            "explained"
        ),
        F.lit(identity_error(whitened, len(model.explained))).alias("identity_error"),
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digest and inclusion proof, along with the dataset's root hash."""
    return build_manifest(read_corpus_table(spark, data_dir, "documents"))
