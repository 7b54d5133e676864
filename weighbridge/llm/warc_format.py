"""Encode and parse WARC 1.1 (ISO 28500) in the usual crawler layout: one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

MAX_RECORD_BYTES = 512 * 1024**2

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_BYTES_PER_READ = 32 * 1024


class WarcError(ValueError):
    """Raised when a record is truncated, malformed or fails digest verification."""


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the block's digest and length to its headers."""
    digest = hashlib.sha256(block).hexdigest()
    headers = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return zlib.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        wbits=_GZIP_WBITS,
    )


def read_records(
    file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict[str, Any]]:
    """Yield each record of an archive with its `offset`, holding only one in memory at a time.

    A corrupt record yields only `offset` and `error`, and reading resumes at the next gzip member.
    """
    offset, buffer, is_resyncing = 0, b"", False
    while buffer := buffer or file.read(_BYTES_PER_READ):
        try:
            content, buffer = _inflate_member(file, buffer, max_record_bytes)
        except (WarcError, zlib.error) as error:
            if not is_resyncing:
                yield {"offset": offset, "error": str(error)}
            offset, buffer, is_resyncing = _seek_member(file, offset + 1), b"", True
            continue
        try:
            record = _parse_record(content)
        except WarcError as error:
            record = {"error": str(error)}
        yield {"offset": offset, **record}
        offset = file.tell() - len(buffer)
        is_resyncing = False


def _inflate_member(
    file: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes, bytes]:
    """Decompress the gzip member starting in `buffer`; return its content and any unused bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    remaining_bytes = max_bytes
    while buffer:
        chunks.append(decompressor.decompress(buffer, remaining_bytes + 1))
        remaining_bytes -= len(chunks[-1])
        if remaining_bytes < 0:
            raise WarcError(f"The record is larger than {max_bytes} bytes.")
        if decompressor.eof:
            return b"".join(chunks), decompressor.unused_data
        buffer = file.read(_BYTES_PER_READ)
    raise WarcError("The archive ends inside a record.")


def _seek_member(file: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic number, or to EOF if there is none, and return the offset."""
    while True:
        file.seek(offset)
        chunk = file.read(_BYTES_PER_READ)
        index = chunk.find(_GZIP_MAGIC)
        if index >= 0 or len(chunk) < len(_GZIP_MAGIC):
            return file.seek(offset + (index if index >= 0 else len(chunk)))
        offset += len(chunk) - len(_GZIP_MAGIC) + 1


def _parse_record(content: bytes) -> dict[str, Any]:
    version, headers, body = _split_message(content)
    length = _parse_int(headers.get("content-length"))
    if not version.startswith("WARC/") or length is None:
        raise WarcError("The record has no WARC version line or no Content-Length.")
    if body[length:] != _BLANK_LINE:
        raise WarcError("The record does not end where its Content-Length says.")
    block = body[:length]
    _verify_digest(block, headers, "warc-block-digest")

    status_line, http_headers, payload = "", {}, block
    if headers.get("content-type", "").startswith("application/http"):
        status_line, http_headers, payload = _split_message(block)
    status_match = re.match(r"HTTP/\S+ ([0-9]{3})", status_line)
    # For revisit and segmented records, the payload digest covers data stored in other records.
    is_revisit = headers.get("warc-type") == "revisit"
    if not is_revisit and "warc-segment-number" not in headers:
        _verify_digest(payload, headers, "warc-payload-digest")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "http_status": status_match and int(status_match[1]),
        "content_type": (http_headers or headers).get("content-type"),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": (
            _parse_int(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, headers (keyed by lowercase name) and body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in pairs},
        body,
    )


def _parse_int(text: str | None) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None


def _verify_digest(
    content: bytes, headers: Mapping[str, str], header_name: str
) -> None:
    """Verify `content` against a hex or base32 digest header, if the header is present."""
    if header_name not in headers:
        return
    algorithm, _, expected = (
        headers[header_name].lower().replace("-", "").partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise WarcError(f"The {header_name} has the unknown algorithm {algorithm!r}.")
    digest = hashlib.new(algorithm, content).digest()
    if expected == digest.hex():
        return
    if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip("="):
        raise WarcError(f"The {header_name} does not match.")
