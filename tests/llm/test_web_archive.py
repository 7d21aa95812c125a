"""Tests for WARC format compliance and capture index lookups."""

from __future__ import annotations

import gzip
import io
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from kerbstone.llm.queries import archived_pages
from kerbstone.llm.warc_records import WarcRecord
from kerbstone.llm.web_archive import WebArchive
from kerbstone.sources.folders import Folder
from tests.comparing import assert_matches_sql, rows
from tests.llm.made_up import generate_prose, table, with_conflicting_columns

SHARED, SMALL = "é" * 500, "é" * 499 + "e"

# All pages are synthetic. One payload mimics a WARC record, and its URL mimics a header field.
PAGES = [
    (None, "http://example.org/no-id", SHARED),
    (0, "http://example.org/0", SHARED),
    (1, "https://blog.example.org/1", SHARED),
    (2, "http://example.org.example.com/2", SHARED),
    (2, "http://example.org.example.com/2", SHARED),
    (3, "http://example.com/3", SMALL),
    (3, "http://example.com/3", SMALL),
    (4, "http://example.com/4", SMALL),
    (5, None, None),
    (6, "", ""),
    (7, "http://example.com/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (8, "http://myexample.org/東京", generate_prose(200_000, 1)),
    *((n, "http://example.net/hot", f"capture {n}") for n in range(10, 50)),
]


def pages(spark, input_rows):
    return with_conflicting_columns(
        table(spark, input_rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("an archive")))
    date = datetime(2020, 1, 2, tzinfo=UTC)
    return WebArchive.write(pages(spark, PAGES), folder, date, 2000, 3, 4)


def test_all_pages_round_trip(spark, archive):
    fetched_df = archive.fetch(pages(spark, PAGES)).select(
        "page_id", "record_type", "refers_to", "payload"
    )
    assert rows(fetched_df) == [
        (
            n,
            *(("revisit", 2) if n in (0, 1) else ("response", None)),
            (html or "").encode(),
        )
        for n, _, html in PAGES
    ]


def test_output_files_are_standard_warc(archive):
    files = list(Path(archive.folder.path, "records").glob("*.warc.gz"))
    headers = []
    for stream in (io.BytesIO(gzip.decompress(file.read_bytes())) for file in files):
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            lines = iter(stream.readline, b"\r\n")
            headers.append(
                dict(line.decode("ascii").rstrip().split(": ", 1) for line in lines)
            )
            assert stream.read(int(headers[-1]["Content-Length"])).startswith(
                b"HTTP/1.1 200"
            )
            assert stream.read(4) == b"\r\n\r\n"
    assert len(files) > 3
    assert len(headers) == len(PAGES)
    assert {header["WARC-Date"] for header in headers} == {"2020-01-02T00:00:00Z"}
    assert all(
        re.fullmatch("sha1:[A-Z2-7]{32}", header["WARC-Payload-Digest"])
        for header in headers
    )
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    assert len(headers_by_id) == len(headers) - 1
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert [
        headers_by_id[header["WARC-Refers-To"]]["Page-ID"] for header in revisits
    ] == ["2", "2"]
    assert all(int(header["Content-Length"]) < 100 for header in revisits)


@pytest.mark.parametrize(
    ("urls", "ids"),
    [
        (["https://WWW.example.net/hot/#top"], range(10, 50)),
        (
            [
                "http://example.com/4",
                "http://a.aaa/",
                "http://example.com/35",
                "http://z.zzz/",
            ],
            [4],
        ),
        ([None], [5, 6]),
    ],
)
def test_url_lookup_finds_captures_across_index_blocks_and_parts(
    spark, archive, urls, ids
):
    fetched_df = archive.fetch(table(spark, [(url,) for url in urls], "url string"))
    assert rows(fetched_df.select("page_id")) == [(n,) for n in ids]


def test_site_lookup_includes_subdomains_and_excludes_lookalike_hosts(spark, archive):
    sites = table(
        spark, [("Example.org",), ("blog.example.org",), (None,), ("",)], "host string"
    )
    assert rows(archive.fetch_sites(sites).select("page_id")) == [(None,), (0,), (1,)]


def test_rejects_truncated_and_corrupt_records():
    content = bytes(
        WarcRecord.of_page(
            1, "http://example.org/", b"payload", None, "2020-01-02T00:00:00Z"
        )
    )
    with pytest.raises(ValueError, match="whole"):
        WarcRecord.parse(content[:-5])
    with pytest.raises(ValueError, match="damaged"):
        WarcRecord.parse(content.replace(b"\npayload", b"\npaylood")).as_page(None)


def test_empty_archive_is_not_overwritten(spark, folder):
    assert (
        WebArchive.write(pages(spark, []), folder)
        .fetch(pages(spark, PAGES[:2]))
        .count()
        == 0
    )
    with pytest.raises(FileExistsError):
        WebArchive.write(pages(spark, PAGES[:2]), folder)


def test_interrupted_write_is_unreadable_and_retry_matches_sql(spark, tmp_path, folder):
    Path(folder.path, "archive", "index", "parts", "v1-stopped", "_temporary").mkdir(
        parents=True
    )
    input_rows = [
        (n, f"http://example.org/{n % 7}", str(n % 4) * (998 + n % 3))
        for n in range(40)
    ]
    with pytest.raises(FileNotFoundError):
        WebArchive(folder / "archive").fetch(pages(spark, input_rows))
    pages(spark, input_rows).write.parquet(f"{tmp_path}/pages.parquet")
    fetched_df = archived_pages(spark, str(tmp_path), folder.path)
    assert_matches_sql(fetched_df, archived_pages, tmp_path)
