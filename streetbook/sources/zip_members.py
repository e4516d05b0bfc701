"""Stream the members of a zip archive and its nested archives within a task.

Each entry is decompressed once, which also verifies its checksum. Nothing is written to disk.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import IO, NamedTuple

from streetbook.sources.streams import read_blocks

MEMBER_SCHEMA = (
    "inner_archive string, member_path string, block_no int, content binary, "
    "size_bytes bigint, sha256 string, error string"
)

# Raised by zipfile and its codecs on corrupt, encrypted or unsupported input. Other errors, such
# as running out of memory, do not indicate a bad archive and must fail the task.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class Member(NamedTuple):
    """A row of ``MEMBER_SCHEMA``."""

    inner_archive: str | None
    member_path: str | None = None
    block_no: int | None = None
    content: bytes | None = None
    size_bytes: int | None = None
    sha256: str | None = None
    error: str | None = None


@dataclass(frozen=True)
class Unzipper:
    """Extracts a single archive using the options of :func:`archives.expand_archives`."""

    member_pattern: str
    inner_pattern: str | None
    first_inner_only: bool
    record_end: bytes | None
    block_size: int

    def members(
        self, content: bytes | None, inner_archive: str | None = None
    ) -> Iterator[Member]:
        """Yield the blocks of all members, followed by a trailer row with the ``error``, if any."""
        try:
            if content is not None:
                yield from self._entries(
                    zipfile.ZipFile(io.BytesIO(content)), inner_archive
                )
        except _CORRUPT_ARCHIVE_ERRORS as exc:
            yield Member(inner_archive, error=str(exc) or type(exc).__name__)
        else:
            yield Member(inner_archive)

    def _entries(
        self, archive: zipfile.ZipFile, inner_archive: str | None
    ) -> Iterator[Member]:
        last_entry_by_path = {entry.filename: entry for entry in archive.infolist()}
        inner_paths = (
            self._inner_archives(last_entry_by_path) if inner_archive is None else set()
        )
        for entry in archive.infolist():
            path = entry.filename
            with archive.open(entry) as stream:
                if last_entry_by_path[path] is entry and path in inner_paths:
                    # Buffer the nested zip because its central directory is at the end. It is at
                    # most slightly larger than the outer archive.
                    content = stream.read()
                    yield from self._blocks(io.BytesIO(content), inner_archive, path)
                    yield from self.members(content, path)
                elif last_entry_by_path[path] is entry:
                    yield from self._blocks(stream, inner_archive, path)
                while stream.read(self.block_size):
                    pass

    def _inner_archives(self, paths: dict[str, zipfile.ZipInfo]) -> set[str]:
        matches = sorted(
            path for path in paths if _is_matching_file(self.inner_pattern, path)
        )
        return set(matches[:1] if self.first_inner_only else matches)

    def _blocks(
        self, stream: IO[bytes], inner_archive: str | None, path: str
    ) -> Iterator[Member]:
        if not _is_matching_file(self.member_pattern, path):
            yield Member(inner_archive, path, 0)
            return
        digest, size = hashlib.sha256(), 0
        blocks = chain(read_blocks(stream, self.record_end, self.block_size), [None])
        for block_no, (block, next_block) in enumerate(pairwise(blocks)):
            digest.update(block)
            size += len(block)
            size_and_hash = (size, digest.hexdigest()) if next_block is None else ()
            yield Member(inner_archive, path, block_no, block, *size_and_hash)


def _is_matching_file(pattern: str | None, path: str) -> bool:
    return bool(
        pattern and not path.endswith("/") and re.fullmatch(pattern, path, re.DOTALL)
    )
