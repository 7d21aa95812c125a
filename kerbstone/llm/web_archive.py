"""Store pages as WARC files with a capture index, and fetch them by URL or by site.

An archive is a folder containing ``records`` (standard WARC files) and ``index``. Tasks access it
through Arrow file systems: a shared mount, HDFS or an object store. A failed task may leave an
orphaned file in either subfolder; the index is the source of truth for which files are included.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, tee

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.batches import map_rows
from kerbstone.llm.capture_index import (
    BLOCKS_PER_PART,
    LINES_PER_BLOCK,
    LOCATION_TYPE,
    CaptureIndex,
)
from kerbstone.llm.expressions import text_or_empty
from kerbstone.llm.urls import reversed_host_key
from kerbstone.llm.warc_records import GzipMemberWriter, WarcRecord, read_gzip_members
from kerbstone.operators.side_tables import materialize_side_table
from kerbstone.sources.folders import Folder
from kerbstone.workspace import stage

# Smaller payloads are not worth the overhead of deduplicating with a revisit record.
MIN_REVISIT_BYTES = 1000

# File size recommended by the WARC standard.
TARGET_FILE_BYTES = 1 << 30

# Records that start in the same chunk of a file are fetched by the same task.
_CHUNK_BYTES = 1 << 20

_CAPTURE_SCHEMA = f"record {LOCATION_TYPE}, original {LOCATION_TYPE}"
_PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


@dataclass(frozen=True)
class WebArchive:
    """An indexed WARC archive stored in a folder."""

    folder: Folder

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: Folder,
        captured_at: datetime | None = None,
        target_file_bytes: int = TARGET_FILE_BYTES,
        lines_per_block: int = LINES_PER_BLOCK,
        blocks_per_part: int = BLOCKS_PER_PART,
    ) -> WebArchive:
        """Write one record for each row of ``pages (page_id, url, html)`` to a new archive.

        The payload is the UTF-8 encoded HTML. Identical payloads of at least ``MIN_REVISIT_BYTES``
        are deduplicated: the page with the largest id is stored as a response and the others as
        revisits of it. All other pages are responses. Records are timestamped with ``captured_at``,
        which defaults to the current time.

        Null HTML becomes an empty payload. A null or empty URL is stored as ``about:blank``; in
        other URLs, spaces, control characters and non-ASCII characters are percent-encoded.
        Duplicate rows each get a record, and all rows tied for the largest id are responses. A page
        with a null id is always a response. Other columns are ignored, and empty input produces an
        empty archive. Pages are never truncated. An interrupted write can be retried in the same
        folder.
        """
        if CaptureIndex(folder / "index").is_complete():
            raise FileExistsError(f"{folder.path} already holds an archive")
        (folder / "records").create()
        records_uri = (folder / "records").uri()
        warc_date = (
            (captured_at or datetime.now())
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_records(rows: Iterator[dict]) -> Iterator[dict]:
            for first_row in rows:
                with closing(GzipMemberWriter(records_uri, ".warc.gz")) as writer:
                    for row in chain([first_row], rows):
                        page_fields = (
                            row["page_id"],
                            row["url"],
                            row.pop("payload"),
                            row["refers_to"],
                        )
                        record = WarcRecord.of_page(
                            *page_fields, warc_date, bool(row["shared_digest"])
                        )
                        yield row | {"record": writer.add(bytes(record))}
                        if writer.size >= target_file_bytes:
                            break

        schema = (
            f"url string, refers_to long, shared_digest binary, record {LOCATION_TYPE}"
        )
        staged = stage(map_rows(_mark_revisits(pages), write_records, schema))
        originals_df = (
            staged.rows.where("shared_digest IS NOT NULL AND refers_to IS NULL")
            .groupBy("shared_digest")
            .agg(F.min("record").alias("original"))
        )
        captures_df = (
            materialize_side_table(originals_df)
            .join_to(staged.rows, ["shared_digest"])
            .select(
                reversed_host_key(F.col("url")).alias("key"),
                "record",
                F.when(F.col("refers_to").isNotNull(), F.col("original")).alias(
                    "original"
                ),
            )
        )
        CaptureIndex.write(
            captures_df, folder / "index", lines_per_block, blocks_per_part
        )
        staged.discard()
        return cls(folder)

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch, exactly once, each capture whose canonical URL matches a ``url`` in ``urls``.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``, which
        for a revisit is read from the original response. Every payload is verified against its
        record's digest. A null URL or one without a host matches the captures that have no host.
        """
        key = reversed_host_key(text_or_empty("url")).alias("key")
        index = CaptureIndex(self.folder / "index")
        return self._read(
            index.between(urls.select(key), F.col("key"), F.col("key"), _CAPTURE_SCHEMA)
        )

    def fetch_sites(self, sites: DataFrame) -> DataFrame:
        """Like ``fetch``, but return all captures for each ``host`` and its subdomains."""
        site = F.substring_index(
            reversed_host_key(F.concat(F.lit("://"), "host")), ")", 1
        )
        # In a key, the host is followed by ")" for an exact match or by "," for a subdomain.
        prefixes_df = sites.select(site.alias("site")).withColumn(
            "mark", F.explode(F.lit([")", ","]))
        )
        upper_bound = F.concat("site", F.char(F.ascii("mark") + 1))
        index = CaptureIndex(self.folder / "index")
        captures_df = index.between(
            prefixes_df.where("site <> ''"),
            F.concat("site", "mark"),
            upper_bound,
            _CAPTURE_SCHEMA,
        )
        return self._read(captures_df)

    def _read(self, captures_df: DataFrame) -> DataFrame:
        records_uri = (self.folder / "records").uri()

        def read_pages(rows: Iterator[dict]) -> Iterator[dict]:
            rows, lookahead = tee(rows)
            for row, content in zip(
                rows,
                read_gzip_members(records_uri, (row["record"] for row in lookahead)),
            ):
                original = None
                if row["original"]:
                    [original] = map(
                        WarcRecord.parse,
                        read_gzip_members(records_uri, [row["original"]]),
                    )
                yield WarcRecord.parse(content).as_page(original)

        # Set the partition count explicitly: these rows are far smaller than the records they point to.
        num_partitions = int(
            captures_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        chunk_index = F.expr(f"record.offset div {_CHUNK_BYTES}")
        partitioned_df = captures_df.repartition(
            num_partitions, "record.file", chunk_index
        )
        return map_rows(
            partitioned_df.sortWithinPartitions("record"), read_pages, _PAGE_SCHEMA
        )


def _mark_revisits(pages: DataFrame) -> DataFrame:
    """Return each page's ``payload``, with ``refers_to`` and ``shared_digest`` for duplicates.

    The aggregation groups on digests, not payloads. It uses SHA-256 because SHA-1 has known
    collisions.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    can_deduplicate = F.col("page_id").isNotNull() & (
        F.octet_length(payload) >= MIN_REVISIT_BYTES
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        payload.alias("payload"),
        F.when(can_deduplicate, F.unhex(F.sha2(payload, 256))).alias("digest"),
    )
    duplicates_df = (
        pages.groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("response_id"))
        .where("first_id < response_id")
    )
    return (
        materialize_side_table(duplicates_df)
        .join_to(pages, ["digest"])
        .selectExpr(
            "page_id",
            "url",
            "payload",
            "nullif(response_id, page_id) AS refers_to",
            "if(response_id IS NULL, NULL, digest) AS shared_digest",
        )
    )
