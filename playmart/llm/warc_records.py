"""Serialization and parsing of WARC 1.1 response and revisit records for web pages."""

from __future__ import annotations

import base64
import re
from typing import NamedTuple
from urllib.parse import quote

# Version line, revisit profile and separators defined by the WARC standard.
VERSION = "WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
CRLF = "\r\n"
BLANK_LINE = b"\r\n\r\n"

UNKNOWN_URL = "about:invalid"
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)

_UNSAFE_HEADER_CHARS_RE = re.compile(r"[\x00-\x20\x7f]")
_PAGE_ID_RE = re.compile(r"<urn:playmart:page:(-?\d+):")


class Record(NamedTuple):
    """A page's WARC record. A revisit has only the size and digest of the ``refers_to`` payload."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def record_id(page_id: int | None, payload_digest: str) -> str:
    """Build a deterministic record id that task retries and revisit writers can reproduce."""
    return (
        f"urn:playmart:page:{'none' if page_id is None else page_id}:{payload_digest}"
    )


def serialize_record(record: Record, warc_date: str) -> bytes:
    block = (
        HTTP_HEADER_TEMPLATE % record.payload_bytes
        + BLANK_LINE
        + (record.payload or b"")
    )
    url = _UNSAFE_HEADER_CHARS_RE.sub(
        lambda match: quote(match[0]), record.url or UNKNOWN_URL
    )
    digest = base64.b32encode(bytes.fromhex(record.payload_digest)).decode()
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record_id(record.page_id, record.payload_digest)}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == "revisit":
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = (
            f"<{record_id(record.refers_to, record.payload_digest)}>"
        )
    header = CRLF.join(
        [VERSION, *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_record(frame: bytes, offset: int) -> tuple[Record, int]:
    """Parse the record at ``offset`` in a decompressed frame and return it with the next offset."""
    if not frame.startswith(VERSION.encode(), offset):
        raise ValueError(f"no record starts at offset {offset}")
    header_end = frame.index(BLANK_LINE, offset)
    lines = frame[offset:header_end].decode().split(CRLF)[1:]
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(BLANK_LINE)
    block_end = block_start + int(fields["Content-Length"])
    http_header, _, payload = frame[block_start:block_end].partition(BLANK_LINE)
    url = fields["WARC-Target-URI"]
    record = Record(
        page_id=_parse_page_id(fields["WARC-Record-ID"]),
        url=None if url == UNKNOWN_URL else url,
        record_type=fields["WARC-Type"],
        refers_to=_parse_page_id(fields.get("WARC-Refers-To", "")),
        payload_bytes=int(http_header.rpartition(b"Content-Length: ")[2]),
        payload_digest=base64.b32decode(
            fields["WARC-Payload-Digest"].partition(":")[2]
        ).hex(),
        payload=payload if fields["WARC-Type"] == "response" else None,
    )
    return record, block_end + len(BLANK_LINE)


def _parse_page_id(identifier: str) -> int | None:
    match = _PAGE_ID_RE.match(identifier)
    return int(match[1]) if match else None
