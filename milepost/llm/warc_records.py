"""Encode and decode WARC 1.1 records (ISO 28500) as independently readable gzip members."""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from hashlib import sha1
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x20\x7F]")


class Record(NamedTuple):
    """A response or revisit record.

    A revisit omits the ``payload`` but stores its size, its digest and the original page's id.
    """

    page_id: int | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None

    @classmethod
    def of(cls, page_id: int | None, payload: bytes, refers_to: int | None) -> Record:
        if refers_to is None:
            return cls(
                page_id, "response", None, len(payload), digest(payload), payload
            )
        return cls(page_id, "revisit", refers_to, len(payload), digest(payload), None)


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def encode(record: Record, url: str | None, date: str, level: int) -> bytes:
    """Encode the record as a gzip member at the given compression ``level``."""
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _encode_header("HTTP/1.1 200 OK", http_fields) + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": UNSAFE_HEADER_PATTERN.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.refers_to is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(record.refers_to, record.payload_digest)
        fields["Refers-To-Page-ID"] = record.refers_to
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    return (
        compressor.compress(_encode_header("WARC/1.1", fields) + block + BLANK_LINE)
        + compressor.flush()
    )


def decode(member: bytes | memoryview) -> Record:
    """Decode the record in a gzip member. A response's payload size and digest are recomputed."""
    header, _, body = zlib.decompress(member, GZIP_WBITS).partition(BLANK_LINE)
    fields = _fields(header)
    length = int(fields["Content-Length"])
    if not header.startswith(b"WARC/") or body[length:] != BLANK_LINE:
        raise ValueError("not one whole WARC record")
    http_header, _, payload = body[:length].partition(BLANK_LINE)
    page_id = int(fields["Page-ID"]) if "Page-ID" in fields else None
    if fields["WARC-Type"] == "response":
        return Record.of(page_id, payload, None)
    size_and_digest = (
        int(_fields(http_header)["Content-Length"]),
        fields["WARC-Payload-Digest"].partition(":")[2],
    )
    return Record(
        page_id, "revisit", int(fields["Refers-To-Page-ID"]), *size_and_digest, None
    )


def _record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{payload_digest}').urn}>"


def _encode_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
