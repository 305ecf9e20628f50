"""Build, serialize and parse WARC 1.1 (ISO 28500) records, stored as one gzip member each."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension header field that holds the page's id in its source table.
PAGE_ID = "Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_INVALID_URI_CHARS = re.compile(r"[^!-~]|[<>]")
_COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class Record:
    """A WARC record: ordered header fields, whose names may repeat, and a content block."""

    fields: list[tuple[str, str]]
    block: bytes

    def named(self) -> dict[str, str]:
        """Return the header fields keyed by lowercase name."""
        return {name.lower(): value for name, value in self.fields}

    def split(self) -> tuple[bytes, bytes]:
        """Split the content block into HTTP headers (empty if absent) and payload."""
        header_end = self.block.startswith(b"HTTP/") and _HTTP_HEADER_END.search(
            self.block
        )
        return (
            (self.block[: header_end.end()], self.block[header_end.end() :])
            if header_end
            else (b"", self.block)
        )

    def changed(
        self, fields: Mapping[str, str | None], block: bytes | None = None
    ) -> Record:
        """Return a copy with updated fields and optionally a new block. ``None`` removes a field."""
        updated_names = {name.lower() for name in fields}
        unchanged_fields = [
            field for field in self.fields if field[0].lower() not in updated_names
        ]
        updated_fields = [field for field in fields.items() if field[1] is not None]
        return Record(
            unchanged_fields + updated_fields, self.block if block is None else block
        )

    def to_gzip(self, warcinfo_id: str | None = None) -> bytes:
        """Serialize to a gzip member, updating the content length, block digest and warcinfo id."""
        updated_fields = {
            "WARC-Warcinfo-ID": warcinfo_id,
            "WARC-Block-Digest": f"sha1:{digest(self.block)}",
            "Content-Length": str(len(self.block)),
        }
        header = "\r\n".join(
            ["WARC/1.1", *map(": ".join, self.changed(updated_fields).fields)]
        ).encode()
        content = b"".join([header, _BLANK_LINE, self.block, _BLANK_LINE])
        return gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)


def digest(content: bytes) -> str:
    """Return the SHA-1 digest encoded as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_record_id(archive: str, ordinal: int | str) -> str:
    """Generate a deterministic record id from the archive path and ordinal."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{ordinal}').urn}>"


def build_warcinfo_record(record_id: str, date: str, file_name: str) -> Record:
    """Build the warcinfo record written at the start of an archive."""
    fields = [
        ("WARC-Type", "warcinfo"),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
        ("WARC-Filename", file_name),
        ("Content-Type", "application/warc-fields"),
    ]
    return Record(fields, b"software: touchline\r\nformat: WARC File Format 1.1\r\n")


def build_response_record(
    record_id: str, date: str, page_id: int | None, url: str | None, html: bytes
) -> Record:
    """Build an HTTP 200 response record for a page. A missing URL defaults to ``about:blank``."""
    target_uri = _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )
    fields = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
        ("WARC-Target-URI", target_uri),
        ("WARC-Payload-Digest", f"sha1:{digest(html)}"),
        ("Content-Type", "application/http; msgtype=response"),
        *([] if page_id is None else [(PAGE_ID, str(page_id))]),
    ]
    header_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return Record(fields, header_template % len(html) + _BLANK_LINE + html)


def to_revisit_record(
    record: Record, payload_digest: str, original: Mapping[str, str]
) -> Record:
    """Convert a capture to a revisit record that omits the payload and references ``original``."""
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return record.changed(fields, record.split()[0])


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed archive. Raise ``ValueError`` on a malformed record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        fields: list[tuple[str, str]] = []
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and fields:
                fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
            else:
                name, _, value = line.partition(":")
                fields.append((name, value.strip()))
        content_lengths = [
            int(value) for name, value in fields if name.lower() == "content-length"
        ]
        block = stream.read(content_lengths[0]) if content_lengths else b""
        if not content_lengths or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("A WARC record does not end where its length says")
        yield Record(fields, block)
