"""Tokenize and hash a batch of texts without allocating a Python object per word."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streetbook.llm.text.arrays import span_hashes, window_hashes

SPACE = ord(" ")


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes(SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


def _ascii_except(characters: str) -> str:
    return "".join(chr(code) for code in range(128) if chr(code) not in characters)


# Tokenization modes, defined as byte translation tables that map separators to spaces. All except
# CASE_SENSITIVE also lowercase A-Z. Non-ASCII characters are always treated as word characters.
CASE_SENSITIVE = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASED = _build_translation_table(string.whitespace, lower_case=True)
ALPHANUMERIC = _build_translation_table(
    _ascii_except(string.ascii_letters + string.digits), lower_case=True
)
ALPHABETIC = _build_translation_table(
    _ascii_except(string.ascii_letters), lower_case=True
)


class TokenizedTexts:
    """A batch of non-null ``texts`` split into words, indexed consecutively across the batch.

    ``raw`` holds the UTF-8 texts, each preceded by a newline, and ``data`` holds the same bytes
    mapped through ``translation_table``. ``starts`` and ``ends`` are word offsets into both. Text
    ``i`` begins at word ``bounds[i]`` and at byte ``byte_bounds[i]``, its leading newline.
    """

    def __init__(self, texts: pa.StringArray, translation_table: bytes) -> None:
        _, offsets, content = pc.binary_join_element_wise("", texts, "\n").buffers()
        self.byte_bounds = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(
            np.int64
        )
        raw = content[: self.byte_bounds[-1]].to_pybytes() + b"\n" * 8
        self.raw = np.frombuffer(raw, np.uint8)
        self.data = np.frombuffer(raw.translate(translation_table), np.uint8)
        in_word = self.data != SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each ``size``-word n-gram within a single text."""
        hashes = window_hashes(self.hashes, size)
        ngram_starts = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[size - 1 :]
        )
        return ngram_starts, hashes[ngram_starts]

    def spelled(self, ngram_starts: np.ndarray, size: int) -> pa.StringArray:
        """Return the ``size``-word n-grams at ``ngram_starts`` as space-separated strings."""
        words_and_gaps = pa.StringArray.from_buffers(
            len(self._edges) - 1,
            pa.py_buffer(self._edges.astype(np.int32)),
            pa.py_buffer(self.data),
        )
        columns = (
            words_and_gaps.take(2 * (ngram_starts + offset)) for offset in range(size)
        )
        return pc.binary_join_element_wise(*columns, " ")
