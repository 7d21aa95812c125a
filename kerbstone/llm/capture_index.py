"""A two-level index from URL keys to web archive records.

Each capture is a line ``key {json}``, where the key is the URL with its host reversed. Lines are
sorted and compressed in blocks. A sparse block index (the directory) stores each block's first key
and location, so a lookup is a binary search and one or two range reads, regardless of archive size.

The sorted lines are split across part files, each with its own directory as a footer. This keeps
every directory small enough for one task. Only the table of per-part key ranges is broadcast.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import batched, chain, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.batches import map_rows
from kerbstone.llm.warc_records import GzipMemberWriter, read_gzip_members
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.sources.folders import Folder
from kerbstone.sources.tables import read_stored_table
from kerbstone.sources.versions import VersionedOutput

# File and byte range of a gzip member.
LOCATION_TYPE = "struct<file string, offset long, length long>"

LINES_PER_BLOCK = 1000
BLOCKS_PER_PART = 2000

# Size limit for the broadcast parts table; enough for about a trillion captures.
MAX_PARTS_BYTES = 128 << 20

_PARTS_SCHEMA = f"first_key string, last_key string, directory {LOCATION_TYPE}"
_RANGE_LOOKUP_SCHEMA = f"place {LOCATION_TYPE}, low string, high string"


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in a folder."""

    folder: Folder

    def is_complete(self) -> bool:
        """Return whether the parts table was committed, which is the final step of a write."""
        return VersionedOutput(self.folder / "parts").latest() is not None

    @classmethod
    def write(
        cls,
        captures: DataFrame,
        folder: Folder,
        lines_per_block: int = LINES_PER_BLOCK,
        blocks_per_part: int = BLOCKS_PER_PART,
    ) -> CaptureIndex:
        """Index a materialized table by ``key``, which must be non-null and free of whitespace.

        Range partitioning is on the full line, so one key's captures may span blocks and parts.
        """
        folder.create()
        uri = folder.uri()

        def write_part(rows: Iterator[dict]) -> Iterator[dict]:
            blocks = batched((row["line"] for row in rows), lines_per_block)
            directory = []
            for first_block in blocks:
                with closing(GzipMemberWriter(uri, ".cdxj.gz")) as writer:
                    for block in chain([first_block], blocks):
                        directory.append(
                            [
                                _extract_key(block[0]),
                                writer.add("\n".join(block).encode()),
                            ]
                        )
                    location = writer.add(json.dumps(directory).encode())
                first_key = _extract_key(first_block[0])
                last_key = _extract_key(block[-1])
                yield {
                    "first_key": first_key,
                    "last_key": last_key,
                    "directory": location,
                }

        payload = F.to_json(
            F.struct(*(name for name in captures.columns if name != "key"))
        )
        lines = captures.select(F.concat_ws(" ", "key", payload).alias("line"))
        num_parts = max(
            1, math.ceil(captures.count() / (lines_per_block * blocks_per_part))
        )
        sorted_lines = lines.repartitionByRange(num_parts, "line").sortWithinPartitions(
            "line"
        )
        with VersionedOutput(folder / "parts").publish() as version:
            map_rows(sorted_lines, write_part, _PARTS_SCHEMA).write.parquet(
                version.folder.path
            )
        return cls(folder)

    def between(
        self, queries: DataFrame, low: Column, high: Column, schema: str
    ) -> DataFrame:
        """Return captures, parsed with ``schema``, whose key is in any query's ``[low, high]``.

        Both bounds are inclusive. A capture matching several queries is returned once. Raises if
        the index is incomplete.
        """
        spark, uri = self.folder.spark, self.folder.uri()
        parts_table = materialize_side_table(
            read_stored_table(
                VersionedOutput(self.folder / "parts").current().folder, _PARTS_SCHEMA
            )
        )
        if parts_table.byte_count > MAX_PARTS_BYTES:
            raise ValueError(
                "The index has too many parts; write it with more blocks per part"
            )
        parts = spark.sparkContext.broadcast(sorted(parts_table.frame.collect()))

        def find_parts(ranges: Iterator[dict]) -> Iterator[dict]:
            for key_range in ranges:
                start = bisect_left(
                    parts.value, key_range["low"], key=lambda part: part[1]
                )
                stop = bisect_right(
                    parts.value, key_range["high"], key=lambda part: part[0]
                )
                for part in parts.value[start:stop]:
                    yield key_range | {"place": part.directory.asDict()}

        def find_blocks(ranges: Iterator[dict]) -> Iterator[dict]:
            for content, part_ranges in _read_grouped_by_location(uri, ranges):
                first_keys, locations = zip(*json.loads(content))
                for key_range in part_ranges:
                    # Start one block early, since the preceding block may end with matching keys.
                    start = max(0, bisect_left(first_keys, key_range["low"]) - 1)
                    for location in locations[
                        start : bisect_right(first_keys, key_range["high"])
                    ]:
                        yield key_range | {"place": location}

        def find_lines(ranges: Iterator[dict]) -> Iterator[dict]:
            for content, block_ranges in _read_grouped_by_location(uri, ranges):
                keys, payloads = zip(
                    *(line.split(" ", 1) for line in content.decode().split("\n"))
                )
                matched_indices = set()
                for key_range in block_ranges:
                    start = bisect_left(keys, key_range["low"])
                    stop = bisect_right(keys, key_range["high"])
                    matched_indices.update(range(start, stop))
                yield from (
                    {"fields": payloads[index]} for index in sorted(matched_indices)
                )

        ranges = (
            queries.select(low.alias("low"), high.alias("high")).dropna().distinct()
        )
        by_part = map_rows(ranges, find_parts, _RANGE_LOOKUP_SCHEMA).hint(
            "rebalance", "place"
        )
        by_block = map_rows(
            by_part.sortWithinPartitions("place"), find_blocks, _RANGE_LOOKUP_SCHEMA
        )
        by_block = by_block.repartition("place").sortWithinPartitions("place")
        lines = map_rows(by_block, find_lines, "fields string")
        return lines.select(F.inline(F.array(F.from_json("fields", schema))))


def _extract_key(line: str) -> str:
    return line.partition(" ")[0]


def _read_grouped_by_location(
    uri: str, rows: Iterator[dict]
) -> Iterator[tuple[bytes, Iterator[dict]]]:
    """Group consecutive rows by ``place`` and yield each gzip member's content with its rows."""
    for location, group in groupby(rows, lambda row: row["place"]):
        [content] = read_gzip_members(uri, [location])
        yield content, group
