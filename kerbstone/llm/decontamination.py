"""Detect short benchmark items in long documents using word-shingle containment.

An item fully contained in a long document has near-zero Jaccard similarity with it, so no single
MinHash length suits all sizes. Following Zhu et al., "LSH Ensemble" (VLDB 2016), sets are
partitioned by size, and each partition's bounds determine its signature length. Signatures use
bottom-k MinHash: the k smallest hashes of a set.

Suppose an item and a document share the m shingles required by the threshold.

* An item with q shingles has at most q - m unshared ones, so the smallest shared hash is among its
  first q - m + 1.
* For a document with at most u shingles, the probability that none of its first k hashes is shared
  is at most (1 - k/u)^m. This determines k for each pair of partitions. For the shortest items, the
  signature is the document's full set.

Pairs with overlapping signatures are candidates. Only candidate documents are shingled again, as
strings rather than hashes, to compute the exact containment.

An item shorter than the shingle width becomes a single shingle of its own width. For each such
width, all of a document's shingles of that width are added to its signature.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.columns import evaluate_once, collection_literal
from kerbstone.llm.expressions import with_computed_column, text_or_empty
from kerbstone.llm.tables import exclude_documents
from kerbstone.operators.side_tables import SideTable, materialize_side_table

# Partition p holds sets with 2^p to 2^(p+1) - 1 shingles.
_SIZE_PARTITIONS = range(31)

# Scripts without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
_WORD_CHAR_CLASSES = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = (
    f"[a-z[{_WORD_CHAR_CLASSES}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[{_WORD_CHAR_CLASSES}]"
)


@dataclass(frozen=True)
class ContainmentConfig:
    """Containment threshold, shingle width and maximum false-negative rate for leak detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def least_shared(self, item_size: int) -> int:
        """Return a lower bound on the number of shingles a leaked item shares with its document."""
        return max(1, math.floor(self.threshold * item_size))

    def item_signature_length(self, partition: int) -> int:
        max_size = _max_partition_size(partition)
        return max_size - self.least_shared(max_size) + 1

    def document_signature_length(self, partition: int, item_partition: int) -> int:
        """Return the signature length, or 0 if the documents are too small to contain the items."""
        max_size = _max_partition_size(partition)
        min_shared = self.least_shared(2**item_partition)
        if max_size < min_shared:
            return 0
        probabilistic_bound = math.ceil(
            max_size * (1 - self.miss_probability ** (1 / min_shared))
        )
        return min(probabilistic_bound, max_size - min_shared + 1)


def _max_partition_size(partition: int) -> int:
    return 2 ** (partition + 1) - 1


def find_leaks(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return one row per document and each item from ``items (item_id, text)`` that it contains.

    The output has ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and their ratio
    ``containment``, which is at least the threshold. Words are lowercased sequences of letters and
    digits, so matching ignores case, punctuation and line breaks. In scripts without spaces, each
    character is a word. An item shorter than the shingle width matches wherever its words appear
    consecutively, so filter out items, such as "Yes", that are too common to indicate a leak.

    Texts that are null or have no words never match. Tied items are all reported. Duplicate rows
    are reported once, null IDs are preserved, and texts that share an ID are each searched. Texts
    are never truncated. Other columns are ignored, and either input may be empty.
    """
    docs = docs.select(F.struct("doc_id").alias("doc"), text_or_empty().alias("text"))
    items = items.select(
        F.struct("item_id").alias("item"), text_or_empty().alias("text")
    )
    candidates = materialize_side_table(
        _find_candidate_pairs(
            docs,
            materialize_side_table(_compute_item_signatures(items, config)),
            config,
        )
    )

    candidate_docs = candidates.narrowed(
        candidates.frame.select("doc", "width").distinct()
    )
    doc_shingles = evaluate_once(
        _words(), lambda words: _shingle_texts(words, F.col("width"), config)
    )
    df, shingles = with_computed_column(
        candidate_docs.join_to(docs, ["doc"], "inner"), doc_shingles
    )
    df = df.select("doc", "width", shingles.alias("in_doc"))
    pairs = candidates.join_to(df, ["doc", "width"], "inner")

    candidate_items = candidates.narrowed(candidates.frame.select("item").distinct())
    df, words = with_computed_column(
        candidate_items.join_to(items, ["item"], "semi").distinct(), _words()
    )
    width = _shingle_width(words, config)
    item_shingles = _shingle_texts(words, width, config)
    item_sets = df.select("item", width.alias("width"), item_shingles.alias("in_item"))
    pairs = materialize_side_table(item_sets).join_to(pairs, ["item", "width"], "inner")
    pairs, shared_count = with_computed_column(
        pairs, F.size(F.array_intersect("in_doc", "in_item"))
    )
    leaks = pairs.select(
        "doc.doc_id",
        "item.item_id",
        F.size("in_item").cast("long").alias("item_shingles"),
        shared_count.cast("long").alias("shared_shingles"),
        F.try_divide(shared_count, F.size("in_item")).alias("containment"),
    )
    return leaks.where(F.col("containment") >= config.threshold).distinct()


def remove_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` whose ID is reported by ``find_leaks``, keeping all columns."""
    return exclude_documents(docs, find_leaks(docs, items, config))


def _compute_item_signatures(items: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Return one ``(item, width, item_partition, hash)`` row per hash in each item's signature."""
    lengths = [
        config.item_signature_length(partition) for partition in _SIZE_PARTITIONS
    ]
    signatures = _compute_signatures(items, "item", lengths, (), config)
    return signatures.selectExpr("item", "width", "partition AS item_partition", "hash")


def _find_candidate_pairs(
    docs: DataFrame, item_signatures: SideTable, config: ContainmentConfig
) -> DataFrame:
    """Return ``(doc, item, width)`` where signatures overlap within their partitions' length limit."""
    item_groups = (
        item_signatures.frame.select("width", "item_partition").distinct().collect()
    )
    full_width_partitions = {
        partition for width, partition in item_groups if width == config.shingle_words
    }
    short_widths = sorted({width for width, _ in item_groups} - {config.shingle_words})
    lengths = [
        [
            config.document_signature_length(doc_partition, item_partition)
            * (item_partition in full_width_partitions)
            for item_partition in _SIZE_PARTITIONS
        ]
        for doc_partition in _SIZE_PARTITIONS
    ]
    doc_signatures = _compute_signatures(
        docs, "doc", list(map(max, lengths)), short_widths, config
    ).drop("width")
    length = collection_literal(lengths, "array<array<int>>")[F.col("partition")][
        F.col("item_partition")
    ]
    matches = item_signatures.join_to(
        doc_signatures, ["hash"], "inner", costly=True
    ).where(F.col("rank") < length)
    return matches.select("doc", "item", "width").distinct()


def _compute_signatures(
    texts: DataFrame,
    key: str,
    lengths: list[int],
    short_widths: Sequence[int],
    config: ContainmentConfig,
) -> DataFrame:
    """Return ``(key, width, partition, rank, hash)`` rows for each text's bottom-k hashes.

    k is ``lengths[partition]``. All shingle hashes for ``short_widths`` are prepended, with
    negative ranks.
    """

    def hash_shingles(words: Column) -> Column:
        full_hashes = _shingle_hashes(words, config.shingle_words)
        short_hashes = F.array(
            *(_shingle_hashes(words, width) for width in short_widths)
        ).cast("array<array<long>>")
        return F.struct(
            _shingle_width(words, config).alias("width"),
            F.sort_array(full_hashes).alias("full"),
            F.flatten(short_hashes).alias("narrow"),
        )

    hashed_df, hash_sets = with_computed_column(
        texts, evaluate_once(_words(), hash_shingles)
    )
    partition = F.length(F.bin(F.size(hash_sets["full"]))) - 1
    bottom_k = F.slice(
        hash_sets["full"], 1, collection_literal(lengths, "array<int>")[partition]
    )
    signatures = hashed_df.select(
        key,
        hash_sets["width"].alias("width"),
        partition.alias("partition"),
        F.size(hash_sets["narrow"]).alias("before"),
        F.concat(hash_sets["narrow"], bottom_k).alias("signature"),
    )
    exploded_df = signatures.select(
        "*", F.posexplode("signature").alias("place", "hash")
    )
    return exploded_df.selectExpr(
        key, "width", "partition", "place - before AS rank", "hash"
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)


def _shingle_width(words: Column, config: ContainmentConfig) -> Column:
    return F.least(F.size(words), F.lit(config.shingle_words))


def _shingle_hashes(words: Column, width: int) -> Column:
    def hash_at(start: Column) -> Column:
        return F.xxhash64(*(F.get(words, start + offset) for offset in range(width)))

    return _build_shingles(words, width, hash_at)


def _shingle_texts(words: Column, width: Column, config: ContainmentConfig) -> Column:
    def text_at(start: Column) -> Column:
        offsets = range(config.shingle_words)
        return F.concat_ws(
            " ", *(F.when(width > n, F.get(words, start + n)) for n in offsets)
        )

    return _build_shingles(words, width, text_at)


def _build_shingles(
    words: Column, width: Column | int, shingle_at: Callable[[Column], Column]
) -> Column:
    """Return the distinct ``width``-word shingles. A shorter, non-empty text yields one shingle."""
    last_start = F.greatest(F.size(words) - width, F.lit(0))
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
    return F.array_distinct(F.transform(starts, shingle_at))
