"""Serialize and parse WARC 1.1 records, each gzipped separately to support range reads."""

import base64
import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class PageMetadata(NamedTuple):
    """The id and URL of the page stored in a record."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded to prevent header injection, or `about:blank` if missing."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"


class WarcRecord(NamedTuple):
    """A parsed WARC record. Revisit records have a payload size and digest but no payload."""

    page_id: int | None
    url: str | None
    record_type: str | None
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    page: PageMetadata,
    payload: bytes,
    digest: str,
    original: PageMetadata | None,
    warc_date: str,
    compression_level: int,
) -> bytes:
    """Build a gzipped response record, or a revisit if given an `original` with the same payload."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    uri = page.uri
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page.page_id, uri, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
    }
    if original is None:
        block += payload
    else:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original.page_id, original.uri, digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original.page_id,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = b"".join(
        [b"WARC/1.1", header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def parse_record(stored: bytes) -> WarcRecord:
    """Parse one record, gzipped or not, and verify its payload against any declared SHA-1 digest."""
    data = (
        zlib.decompress(stored, _GZIP_WBITS)
        if stored.startswith(GZIP_MAGIC)
        else stored
    )
    header_bytes, _, body = data.partition(_BLANK_LINE)
    headers = _fields(header_bytes)
    length = _number(headers.get("content-length"))
    if not header_bytes.startswith(b"WARC/") or length is None or length > len(body):
        raise ValueError("This is not a complete WARC record")
    payload, http_headers = body[:length], {}
    if headers.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, payload = payload.partition(_BLANK_LINE)
        http_headers = _fields(http_header_bytes)
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    declared_digest = (
        declared_digest.upper()
        if algorithm.lower() == "sha1" and len(declared_digest) == 32
        else None
    )
    record_type = headers.get("warc-type")
    common_fields = (
        _number(headers.get("page-id")),
        headers.get("warc-target-uri"),
        record_type,
    )
    if record_type == "revisit":
        size = _number(http_headers.get("content-length"))
        return WarcRecord(
            *common_fields,
            _number(headers.get("refers-to-page-id")),
            size,
            declared_digest,
            None,
        )
    digest = payload_digest(payload)
    if declared_digest not in (None, digest):
        raise ValueError(f"The payload of {headers.get('warc-record-id')} is damaged")
    return WarcRecord(*common_fields, None, len(payload), digest, payload)


def _record_id(page_id: int | None, uri: str, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {digest}').urn}>"


def _fields(header_bytes: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _number(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
