"""A Bloom filter over join keys that identifies non-matching rows before the shuffle.

It is register-blocked (Lang et al., "Performance-optimal filtering", 2019): all bits of a key lie
in one 64-bit word, so it is built with one ``bit_or`` aggregate and probed with one broadcast join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.columns import as_column
from kerbstone.workspace import checkpoint

FILTER_BYTES_SETTING = "spark.kerbstone.keyFilterBytes"
DEFAULT_FILTER_BYTES = 128 << 20

# The false positive rate is 1 in 2,000 at the target size and 2 in 5 at the minimum size.
_TARGET_BITS_PER_KEY = 32
_MIN_BITS_PER_KEY = 2

# Pack multiple words into each broadcast row to amortize the per-row overhead.
_WORDS_PER_ROW = 16
_BITS_PER_ROW = 64 * _WORDS_PER_ROW


@dataclass(frozen=True)
class _BitLayout:
    """Maps a key's 64-bit hash to its row, word and bitmask in the filter."""

    row_count: int
    bits_set: int

    def row(self, key_hash: Column) -> Column:
        return F.pmod(F.xxhash64(key_hash), F.lit(self.row_count))

    def word(self, key_hash: Column) -> Column:
        return F.shiftrightunsigned(key_hash, 60).cast("int")

    def mask(self, key_hash: Column) -> Column:
        one = F.lit(1).cast("long")
        positions = (
            F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(self.bits_set)
        )
        bits = (
            F.call_function("shiftleft", one, position.cast("int"))
            for position in positions
        )
        return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    _words: DataFrame
    _layout: _BitLayout

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], key_count: int
    ) -> BloomFilter | None:
        """Build a filter from a DataFrame with at most ``key_count`` distinct keys.

        The size is capped at ``spark.kerbstone.keyFilterBytes``. Returns None if that is too small
        to filter effectively.
        """
        max_bytes = df.sparkSession.conf.get(
            FILTER_BYTES_SETTING, str(DEFAULT_FILTER_BYTES)
        )
        key_count = max(key_count, 1)
        target_row_count = math.ceil(key_count * _TARGET_BITS_PER_KEY / _BITS_PER_ROW)
        row_count = min(target_row_count, 8 * int(max_bytes) // _BITS_PER_ROW)
        bits_per_key = row_count * _BITS_PER_ROW / key_count
        if bits_per_key < _MIN_BITS_PER_KEY:
            return None
        layout = _BitLayout(row_count, min(7, round(1.4 * math.log2(bits_per_key))))
        key_hash = F.xxhash64(*map(as_column, keys))
        positions_df = df.select(
            layout.row(key_hash), layout.word(key_hash), layout.mask(key_hash)
        )
        words_sql = ", ".join(
            f"bit_or(if(word = {word}, mask, 0))" for word in range(_WORDS_PER_ROW)
        )
        grouped = positions_df.toDF("_filter_row", "word", "mask").groupBy(
            "_filter_row"
        )
        return cls(
            checkpoint(grouped.agg(F.expr(f"array({words_sql}) AS _filter_words"))),
            layout,
        )

    def possible(self, df: DataFrame, keys: Sequence[Column]) -> DataFrame:
        """Return the rows whose ``keys`` may be in the filter. Null keys never match.

        The key types must match those used to build the filter.
        """
        return self._probe(df, keys, "semi")

    def ruled_out(self, df: DataFrame, keys: Sequence[Column]) -> DataFrame:
        """Return the rows that definitely do not match: the complement of ``possible``."""
        return self._probe(df, keys, "anti")

    def marked(
        self, df: DataFrame, keys: Sequence[Column], flag_column: str
    ) -> DataFrame:
        """Add a boolean ``flag_column`` indicating whether each row's keys may be in the filter."""
        probed_df = self._probe(df, keys, "left").withColumn(
            flag_column, F.isnotnull("_filter_row")
        )
        return probed_df.drop(*self._words.columns)

    def _probe(self, df: DataFrame, keys: Sequence[Column], how: str) -> DataFrame:
        key_hash = F.col("_filter_hash")
        all_keys_not_null = reduce(
            lambda acc, condition: acc & condition, map(F.isnotnull, keys)
        )
        word = F.get("_filter_words", self._layout.word(key_hash))
        join_conditions = [
            self._layout.row(key_hash) == F.col("_filter_row"),
            F.bitwise_not(word).bitwiseAND(self._layout.mask(key_hash)) == 0,
        ]
        df = df.withColumn("_filter_hash", F.when(all_keys_not_null, F.xxhash64(*keys)))
        return df.join(F.broadcast(self._words), join_conditions, how).drop(
            "_filter_hash"
        )
