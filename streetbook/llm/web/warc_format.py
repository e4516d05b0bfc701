"""Stream WARC records (ISO 28500) to and from an open file, one chunk at a time."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, BinaryIO

_LINE_END = b"\r\n"
_MAX_HEADER_BYTES = 16 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3


class MalformedArchiveError(ValueError):
    """Raised when the data is not a sequence of complete WARC records."""


def write_record(
    archive: BinaryIO, fields: Mapping[str, str], block: Iterable[bytes]
) -> None:
    """Append a record as a separate gzip member, streaming ``block`` without concatenating it."""
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    [remaining_bytes] = (
        int(value) for name, value in fields.items() if name.lower() == "content-length"
    )
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    archive.write(compressor.compress(f"WARC/1.1\r\n{header}\r\n".encode()))
    for part in block:
        archive.write(compressor.compress(part))
        remaining_bytes -= len(part)
    if remaining_bytes:
        raise MalformedArchiveError("a record does not have the length that it states")
    archive.write(compressor.compress(2 * _LINE_END) + compressor.flush())


def read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield payload chunks from an uncompressed stream, at least one per record."""
    record_no = 0
    while version := archive.readline(64):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise MalformedArchiveError(
                f"record {record_no} does not start with a WARC version"
            )
        fields = _parse_fields(_read_header(archive, _MAX_HEADER_BYTES))
        if not fields.get("content-length", "").isdecimal():
            raise MalformedArchiveError(f"record {record_no} has no length")
        for chunk in _read_block_chunks(archive, fields, chunk_bytes):
            yield {
                "record_no": record_no,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                **chunk,
            }
        record_no += 1


def _read_block_chunks(
    archive: BinaryIO, fields: dict[str, str], chunk_bytes: int
) -> Iterator[dict[str, Any]]:
    size = int(fields["content-length"])
    http_head = None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_head = _read_header(archive, min(size, _MAX_HEADER_BYTES))
        size -= len(http_head)

    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = archive.read(end - start)
        if len(data) < end - start:
            raise MalformedArchiveError("the archive ends within a record")
        digest.update(data)
        yield {
            "chunk_no": chunk_no,
            "data": data,
            "bytes_so_far": end,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
            "is_last": end == size,
            "fields": fields,
            "http_head": http_head,
        }


def _read_header(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, stopping early at ``max_bytes``."""
    header = bytearray()
    while len(header) < max_bytes:
        line = archive.readline(max_bytes - len(header))
        if not line:
            raise MalformedArchiveError("the archive ends within a header")
        header += line
        if line in (_LINE_END, b"\n"):
            break
    if len(header) == _MAX_HEADER_BYTES:
        raise MalformedArchiveError("a header does not end")
    return bytes(header)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in pairs
        if colon
    }
