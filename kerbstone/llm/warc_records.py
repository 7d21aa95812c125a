"""Serialize and parse WARC 1.1 records (ISO 28500), and read and write multi-member gzip files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote

from pyarrow import fs

RESPONSE, REVISIT = "response", "revisit"

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Extension header fields that link records to their source rows.
_PAGE_ID = "Page-ID"
_REFERS_TO_PAGE_ID = "Refers-To-Page-ID"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record: header fields and a content block containing an HTTP response."""

    fields: Mapping[str, str]
    block: bytes

    @classmethod
    def of_page(
        cls,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        refers_to: int | None,
        date: str,
        is_shared: bool = False,
    ) -> WarcRecord:
        """Build a response record, or a revisit record without a payload if ``refers_to`` is set.

        Record ids are random, except that a response with ``is_shared`` set gets a deterministic id
        that its revisits can derive. Duplicates of that row therefore have the same record id.
        """
        is_revisited = is_shared and refers_to is None
        block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
            payload if refers_to is None else b""
        )
        digest = _compute_labelled_digest(payload)
        fields = {
            "WARC-Type": RESPONSE if refers_to is None else REVISIT,
            "WARC-Record-ID": (
                _deterministic_record_id(page_id, digest)
                if is_revisited
                else _random_record_id()
            ),
            "WARC-Date": date,
            "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http;msgtype=response",
        }
        if page_id is not None:
            fields[_PAGE_ID] = str(page_id)
        if refers_to is not None:
            fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
            fields["WARC-Refers-To"] = _deterministic_record_id(refers_to, digest)
            fields[_REFERS_TO_PAGE_ID] = str(refers_to)
        return cls(fields | {"Content-Length": str(len(block))}, block)

    @classmethod
    def parse(cls, content: bytes) -> WarcRecord:
        """Parse exactly one record. Raises ``ValueError`` if it is truncated or malformed."""
        header, _, body = content.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        content_length = int(fields.get("Content-Length", 0))
        if not version.startswith("WARC/1.") or body[content_length:] != _BLANK_LINE:
            raise ValueError("The bytes are not one whole WARC record")
        return cls(fields, body[:content_length])

    def __bytes__(self) -> bytes:
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in self.fields.items()),
        ]
        return "\r\n".join(lines).encode() + _BLANK_LINE + self.block + _BLANK_LINE

    def as_page(self, original: WarcRecord | None) -> dict[str, object]:
        """Convert the record to a page row. A revisit requires ``original`` to supply its payload."""
        payload = (original or self).block.partition(_BLANK_LINE)[2]
        if _compute_labelled_digest(payload) != self.fields["WARC-Payload-Digest"]:
            raise ValueError(
                f"The payload of {self.fields['WARC-Record-ID']} is damaged"
            )
        page_id, refers_to = (
            self.fields.get(name) for name in (_PAGE_ID, _REFERS_TO_PAGE_ID)
        )
        return {
            "page_id": page_id and int(page_id),
            "url": self.fields["WARC-Target-URI"],
            "record_type": self.fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload": payload,
        }


def _compute_labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _random_record_id() -> str:
    return f"<{uuid.uuid4().urn}>"


def _deterministic_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


class GzipMemberWriter:
    """Writes a new file of gzip members, each independently readable by offset and length.

    Each task attempt writes to a unique file name, so a failed or speculative attempt never
    modifies a file referenced by the index, and no rename is needed on an object store.
    """

    def __init__(self, folder_uri: str, suffix: str) -> None:
        file_system, folder = fs.FileSystem.from_uri(folder_uri)
        self.name = uuid.uuid4().hex + suffix
        self.size = 0
        self._stream = file_system.open_output_stream(
            f"{folder}/{self.name}", compression=None
        )

    def add(self, content: bytes) -> dict[str, object]:
        """Append a gzip member and return its ``file``, ``offset`` and ``length``."""
        length = self._stream.write(gzip.compress(content, compresslevel=3, mtime=0))
        self.size += length
        return {"file": self.name, "offset": self.size - length, "length": length}

    def close(self) -> None:
        self._stream.close()


def read_gzip_members(
    folder_uri: str, locations: Iterable[Mapping[str, object]]
) -> Iterator[bytes]:
    """Yield the decompressed content at each location, using range reads.

    Consecutive locations in the same file reuse one file handle.
    """
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    for file_name, file_locations in groupby(
        locations, lambda location: location["file"]
    ):
        with file_system.open_input_file(f"{folder}/{file_name}") as file:
            for location in file_locations:
                yield gzip.decompress(
                    file.read_at(location["length"], location["offset"])
                )
