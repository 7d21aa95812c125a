"""A persistent index of row fingerprints for deduplicating new rows without scanning old ones.

Fingerprints are hash-partitioned into buckets of bounded size, one directory each, and a lookup
reads only the buckets that the requested fingerprints hash to. The index grows by appending
immutable segments. Smaller preceding segments are compacted into each new one, so both the segment
count and the write amplification are logarithmic in the size of the index.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import empty_table

ROWS_PER_BUCKET = 1_000_000

# Bucket counts are powers of two up to this limit, so the same hash slots work for every segment.
_NUM_HASH_SLOTS = 1 << 20

_SCHEMA = "fingerprint BINARY"


class Segment(NamedTuple):
    """A directory of hash buckets. ``path`` is relative to the index root."""

    path: str
    size: int
    buckets: int


@dataclass(frozen=True)
class FingerprintIndex:
    """An index made up of ``segments``. Persist that list in the commit of the rows it covers."""

    root: Folder
    segments: Sequence[Segment] = ()

    @classmethod
    def open(cls, root: Folder, saved_segments: Sequence[Sequence]) -> FingerprintIndex:
        """Restore an index from ``segments`` that were saved as JSON."""
        return cls(root, [Segment(*segment) for segment in saved_segments])

    def extended(self, fingerprints: DataFrame, path: str) -> FingerprintIndex:
        """Return a new index that adds ``fingerprints`` as a segment written to a new ``path``.

        This index is not modified, so a job that fails before committing has no effect.
        """
        segments = list(self.segments)
        dfs = [fingerprints]
        row_count = fingerprints.count()
        while segments and segments[-1].size <= 2 * row_count:
            segment = segments.pop()
            dfs.append(self._read([segment.path]))
            row_count += segment.size
        num_buckets = min(
            _NUM_HASH_SLOTS, 1 << (row_count // ROWS_PER_BUCKET).bit_length()
        )
        bucketed_df = reduce(DataFrame.union, dfs).withColumn(
            "bucket", _hash_slot() % num_buckets
        )
        # A null row per bucket ensures every bucket directory exists, so lookups need no listing.
        padding_df = self.root.spark.range(num_buckets, numPartitions=1).selectExpr(
            "NULL", "int(id)"
        )
        writer = (
            bucketed_df.union(padding_df)
            .repartition("bucket")
            .write.partitionBy("bucket")
        )
        writer.parquet((self.root / path).path, compression="none")
        return FingerprintIndex(
            self.root, [*segments, Segment(path, row_count, num_buckets)]
        )

    def known(self, fingerprints: DataFrame) -> DataFrame:
        """Return the ``fingerprint`` values in ``fingerprints`` that are already indexed."""
        lookup_keys = materialize_side_table(fingerprints)
        slots = (
            lookup_keys.frame.select(_hash_slot()).distinct().toArrow()[0].to_pylist()
        )
        paths = [
            f"{segment.path}/bucket={bucket}"
            for segment in self.segments
            for bucket in {slot % segment.buckets for slot in slots}
        ]
        return lookup_keys.join_to(self._read(paths), ["fingerprint"], "semi")

    def _read(self, paths: Sequence[str]) -> DataFrame:
        spark = self.root.spark
        if not paths:
            return empty_table(spark, _SCHEMA)
        full_paths = [(self.root / path).path for path in paths]
        return spark.read.schema(_SCHEMA).parquet(*full_paths, recursiveFileLookup=True)


def _hash_slot() -> Column:
    return F.pmod(F.xxhash64("fingerprint"), F.lit(_NUM_HASH_SLOTS)).cast("int")
