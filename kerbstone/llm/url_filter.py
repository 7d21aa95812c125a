"""Allow or block pages using site rules and an arbitrarily large URL blocklist.

The blocklist is broadcast as a size-bounded blocked Bloom filter (Putze, Sanders and Singler,
"Cache-, hash- and space-efficient Bloom filters", 2007). Pages the filter rules out, which is nearly
all of a crawl, are never shuffled. The remaining candidates are verified with an exact hash join.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.expressions import with_computed_column
from kerbstone.llm.urls import canonical_url, extract_host, extract_path
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"

# A block is one cache line of eight 64-bit words, and a key sets one bit in each word.
_BLOOM_WORD_COLUMNS = tuple(f"bloom_word_{i}" for i in range(8))
_BLOOM_BLOCK_BYTES = 64


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter over strings, stored as one row per non-empty block.

    Lookups may return false positives but never false negatives.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, key_col: str, bits_per_key: int, max_bytes: int
    ) -> BlockedBloomFilter:
        """Build a filter over all keys. Hitting ``max_bytes`` only raises the false positive rate."""
        target_blocks = math.ceil(
            keys_df.count() * bits_per_key / (8 * _BLOOM_BLOCK_BYTES)
        )
        block_count = max(1, min(target_blocks, max_bytes // _BLOOM_BLOCK_BYTES))
        word_aggs = [
            F.bit_or(mask).alias(word)
            for word, mask in zip(_BLOOM_WORD_COLUMNS, _bloom_bit_masks(key_col))
        ]
        blocks_df = keys_df.groupBy(
            _bloom_block_index(key_col, block_count).alias("bloom_block")
        ).agg(*word_aggs)
        return cls(checkpoint(blocks_df), block_count)

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether ``key_col`` might be in the filter."""
        join_condition = _bloom_block_index(key_col, self.block_count) == F.col(
            "bloom_block"
        )
        bit_checks = [
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_BLOOM_WORD_COLUMNS, _bloom_bit_masks(key_col))
        ]
        might_contain = functools.reduce(
            operator.and_, bit_checks, F.col(key_col).isNotNull()
        )
        joined_df = df.join(F.broadcast(self.blocks), join_condition, "left")
        return joined_df.select(
            *df.columns, might_contain.eqNullSafe(True).alias(output_col)
        )


def _bloom_block_index(key_col: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(block_count))


def _bloom_bit_masks(key_col: str) -> list[Column]:
    """Return a single-bit mask for each word of a block, selected by six bits of a second hash."""
    return [
        F.expr(
            f"shiftleft(1L, int(shiftrightunsigned(xxhash64(1, {key_col}), {6 * i}) & 63))"
        )
        for i in range(len(_BLOOM_WORD_COLUMNS))
    ]


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    bits_per_url: int = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Check each row of ``pages (page_id, url)`` against ``blocklist (url)`` and the site rules.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and
    ``listed``. The longest matching rule takes precedence, with ties resolved in favour of blocking.
    If no rule matches, a page is blocked if and only if its canonical URL matches a blocklist entry.

    A page URL that is null or lacks ``://`` has an empty host and path, never matches the blocklist,
    and is allowed; such URLs in the blocklist are ignored. Each input row yields one output row,
    including duplicates and null ids. Duplicate blocklist entries have no effect. Other columns are
    ignored, and either input may be empty. URLs are compared in full, regardless of length.
    """
    blocked_urls_df = _with_canonical_url(blocklist.select("url")).select(
        "canonical_url"
    )
    blocked_urls_df = checkpoint(blocked_urls_df.dropna().distinct())
    bloom_filter = BlockedBloomFilter.of(
        blocked_urls_df, "canonical_url", bits_per_url, max_filter_bytes
    )

    urls_df = _with_canonical_url(pages.select("page_id", "url"))
    probed_df = bloom_filter.probe(urls_df, "canonical_url", "possible_hit")
    candidates_df = probed_df.where("possible_hit")
    # Both join sides are deduplicated, so each URL appears once however often it was crawled.
    confirmed_df = (
        candidates_df.select("canonical_url")
        .distinct()
        .hint("shuffle_hash")
        .join(blocked_urls_df, "canonical_url")
        .withColumn("listed", F.lit(True))
    )
    checked_df = materialize_side_table(confirmed_df).join_to(
        candidates_df, ["canonical_url"]
    )
    flagged_df = checked_df.unionByName(
        probed_df.where("NOT possible_hit"), allowMissingColumns=True
    ).select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "canonical_url",
        F.col("listed").isNotNull().alias("listed"),
    )
    matched_rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return flagged_df.select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        F.coalesce(matched_rule["verdict"], blocklist_verdict).alias("verdict"),
        "canonical_url",
        "listed",
    )


def _with_canonical_url(df: DataFrame) -> DataFrame:
    computed_df, canonical_col = with_computed_column(df, canonical_url(F.col("url")))
    return computed_df.select(*df.columns, canonical_col.alias("canonical_url"))


def _longest_matching_rule(
    rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    """Return the ``(name, verdict)`` struct of the longest matching rule, or null if none match."""
    struct_type = "struct<name: string, verdict: string>"
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        F.when(
            rule.fits(host, path),
            F.struct(F.lit(rule.name), F.lit(rule.verdict)).cast(struct_type),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(*matches, F.lit(None).cast(struct_type))
