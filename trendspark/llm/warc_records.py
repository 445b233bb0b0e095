"""Build, parse and gzip individual Web ARChive (WARC, ISO 28500) records."""

import hashlib
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_DOUBLE_CRLF = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COPY_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains invalid WARC data."""


def make_gzip_compressor(level: int):
    """Create a deterministic compressor that produces a single gzip member."""
    return zlib.compressobj(level, zlib.DEFLATED, _GZIP_WBITS)


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record (HTTP header without the payload) if ``refers_to`` is set."""
    digest = "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
        + _DOUBLE_CRLF
    )
    is_revisit = refers_to is not None
    block = http_header if is_revisit else http_header + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f\x7f]",
            lambda match: quote(match.group()),
            url or "about:blank",
        ),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def rewrite_as_members(
    source: BinaryIO, target: BinaryIO, level: int
) -> Iterator[dict]:
    """Write each record of a decompressed stream as a separate gzip member and yield its index entry.

    Content blocks are streamed unchanged in chunks, so a record does not need to fit in memory.
    """
    offset = 0
    while header := _read_next_header(source):
        fields = _fields(header)
        compressor = make_gzip_compressor(level)
        if not fields.get("content-length", "").isdigit():
            raise CorruptArchiveError("A record has no length")
        remaining = int(fields["content-length"])
        length = target.write(compressor.compress(header))
        while chunk := source.read(min(remaining, _COPY_BYTES)):
            length += target.write(compressor.compress(chunk))
            remaining -= len(chunk)
        if remaining or source.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF:
            raise CorruptArchiveError("A record does not end where its length says")
        length += target.write(compressor.compress(_DOUBLE_CRLF) + compressor.flush())
        yield {
            "offset": offset,
            "length": length,
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
        }
        offset += length


def read_member(member: bytes) -> dict:
    """Parse the record in a gzip member. Revisit records report the size and digest of the original payload."""
    header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_DOUBLE_CRLF)
    fields = _fields(header)
    http_header = b""
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_DOUBLE_CRLF)
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(_fields(http_header).get("content-length"))
        digest = _parse_declared_sha1(fields)
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def _read_next_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its trailing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        continue
    header = bytearray(line)
    while header and not header.endswith(_DOUBLE_CRLF):
        if not header.startswith(b"WARC/") or not (
            line := stream.readline(_MAX_HEADER_BYTES - len(header))
        ):
            raise CorruptArchiveError("A record has no whole header")
        header += line
    return bytes(header)


def _fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, skipping the first line."""
    unfolded = (
        header.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode("utf-8", "replace")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_declared_sha1(fields: dict[str, str]) -> str | None:
    algorithm, _, value = fields.get("warc-payload-digest", "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return b32decode(value, casefold=True).hex() if len(value) == 32 else value.lower()


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
