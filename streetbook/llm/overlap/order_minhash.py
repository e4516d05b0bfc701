"""Order MinHash sketches and exact edit similarity checks for word sequences.

A sketch consists of the few shingles with the smallest hashes, in the order they appear in the
text. Repeated shingles are numbered by occurrence so that each can be sampled. Two texts therefore
share a sketch only if they share shingles with the same multiplicity and order, which ties the
collision probability to their edit distance (Marçais et al., Bioinformatics 2019).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from streetbook.llm.text.arrays import (
    combine_hashes,
    expand_groups,
    hash_integers,
    window_hashes,
)
from streetbook.llm.text.words import TokenizedTexts

_MAX_CELLS_PER_BATCH = 1 << 22
_NARROW_BAND_MARGIN = 14


@dataclass(frozen=True)
class OrderMinHash:
    """Compute ``n_sketches`` sketches per text, each made up of ``n_minima`` shingles.

    Each shingle has ``shingle_words`` words. With the defaults, two long texts share a sketch about
    90% of the time if 20% of their words differ at random positions, and almost always if 10% do.
    In a short text a few edits can change every shingle, so texts of up to ``short_words`` words
    get another ``n_sketches`` sketches built from word bigrams.
    """

    shingle_words: int = 5
    n_minima: int = 2
    n_sketches: int = 64
    short_words: int = 64

    def sketches(self, words: TokenizedTexts) -> np.ndarray:
        """Return a row of 64-bit sketch hashes for each text with at least one word.

        The second half of the row holds the bigram sketches, or repeats the first for long texts.
        """
        seeds = hash_integers(np.arange(2 * self.n_sketches)).reshape(2, -1)
        sketches = np.tile(self._sketches_of(*self._shingles(words), seeds[0]), 2)
        is_short = words.counts[words.counts > 0] <= self.short_words
        sketches[is_short, self.n_sketches :] = self._sketches_of(
            *self._pairs(words), seeds[1]
        )
        return sketches

    def _sketches_of(
        self, shingles: np.ndarray, text_indices: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        occurrence_hashes = combine_hashes(
            shingles, count_prior_occurrences(combine_hashes(shingles, text_indices))
        )
        base_hashes = (occurrence_hashes >> 32).astype(np.uint32)
        permutations = seeds.astype(np.uint32)[:, None] | 1

        offsets = np.append(
            np.flatnonzero(np.diff(text_indices, prepend=-1)), len(text_indices)
        )
        min_positions = np.empty(
            (len(offsets) - 1, self.n_sketches, self.n_minima), np.int64
        )
        for positions, start, end in zip(min_positions, offsets, offsets[1:]):
            batch_size = max(_MAX_CELLS_PER_BATCH // (end - start), 1)
            for batch_start in range(0, self.n_sketches, batch_size):
                ranks = (
                    permutations[batch_start : batch_start + batch_size]
                    * base_hashes[start:end]
                )
                for k in range(self.n_minima):
                    min_indices = ranks.argmin(axis=1)
                    positions[batch_start : batch_start + batch_size, k] = (
                        start + min_indices
                    )
                    ranks[np.arange(len(ranks)), min_indices] = np.iinfo(np.uint32).max

        sketches = seeds
        for positions in np.moveaxis(np.sort(min_positions, axis=2), 2, 0):
            sketches = combine_hashes(sketches, shingles[positions])
        return sketches

    def _shingles(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes in order, along with their text indices.

        A text shorter than ``shingle_words`` is treated as a single shingle.
        """
        shingles = np.zeros(len(words), np.uint64)
        has_shingle = np.zeros(len(words), bool)
        starts, hashes = words.windows(self.shingle_words)
        shingles[starts], has_shingle[starts] = hashes, True
        for text_index in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            start, end = words.bounds[text_index : text_index + 2]
            shingles[start] = window_hashes(words.hashes[start:end], end - start)[0]
            has_shingle[start] = True
        return shingles[has_shingle], words.owners[has_shingle]

    def _pairs(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return bigram hashes and text indices for short texts, padding each text at both ends."""
        is_short = (words.counts > 0) & (words.counts <= self.short_words)
        text_indices, positions = expand_groups((words.counts + 1) * is_short)
        right_indices = words.bounds[text_indices] + positions
        left = words.hashes.take(right_indices - 1, mode="clip") * (positions > 0)
        right = words.hashes.take(right_indices, mode="clip") * (
            positions < words.counts[text_indices]
        )
        return combine_hashes(left, right), text_indices


def count_prior_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each key."""
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    is_repeat = np.append(False, keys[order][1:] == keys[order][:-1])[: len(keys)]
    counts = np.empty(len(keys), np.int64)
    counts[order] = positions - np.maximum.accumulate(np.where(is_repeat, 0, positions))
    return counts


def max_edit_distance(n_words: int | np.ndarray, threshold: float) -> np.ndarray:
    """Return the maximum edit distance ``threshold`` allows if the longer text has ``n_words``."""
    return np.int64((1 - threshold) * n_words + 1e-9)


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether ``1 - edit distance / longer length`` is at least ``threshold``."""
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    max_edits = int(max_edit_distance(len(longer), threshold))
    max_margin = (max_edits - (len(longer) - len(shorter))) // 2
    if max_margin < 0:
        return False
    # Strip the common prefix and suffix, which do not affect the edit distance.
    for _ in range(2):
        prefix_len = np.append(longer[: len(shorter)] != shorter, True).argmax()
        longer, shorter = longer[prefix_len:][::-1], shorter[prefix_len:][::-1]
    if len(longer) <= max_edits:
        return True
    if len(longer) - _count_common_words(longer, shorter) > max_edits:
        return False
    # Most near duplicates align close to the diagonal, so try a narrow band first.
    margins = sorted({min(max_margin, _NARROW_BAND_MARGIN), max_margin})
    return any(
        _aligns_in_band(longer, shorter, margin, max_edits) for margin in margins
    )


def _count_common_words(left: np.ndarray, right: np.ndarray) -> int:
    left, right = np.sort(left), np.sort(right)
    prior_occurrences = np.arange(len(left)) - np.searchsorted(left, left)
    right_counts = np.searchsorted(right, left, "right") - np.searchsorted(right, left)
    return np.count_nonzero(prior_occurrences < right_counts)


def _aligns_in_band(
    longer: np.ndarray, shorter: np.ndarray, margin: int, max_edits: int
) -> bool:
    """Return whether the banded edit distance is at most ``max_edits``.

    The band covers the diagonals between the start and end cells, plus ``margin`` on each side.
    Each column is stored as two bit vectors marking the positive and negative distance deltas
    between adjacent cells (Myers, 1999; Hyyrö, 2003).
    """
    distance = len(longer) - len(shorter)
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (margin + distance)
    vert_neg = (1 << margin) - 1
    vert_pos = band_mask ^ vert_neg
    padding = np.full(margin, -1)
    rows = np.lib.stride_tricks.sliding_window_view(
        np.hstack([padding, longer, padding]), width
    )

    batch_size = min(max(_MAX_CELLS_PER_BATCH // width, 1), len(shorter))
    for start in range(0, len(shorter), batch_size):
        is_equal = (
            rows[start : start + batch_size]
            == shorter[start : start + batch_size, None]
        )
        packed = np.packbits(is_equal, axis=1, bitorder="little")
        for column in np.frombuffer(packed.tobytes(), f"S{packed.shape[1]}").tolist():
            matches = int.from_bytes(column, "little")
            diag_zero = (
                (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
            ) & band_mask
            if not diag_zero & last_diagonal:
                distance += 1
                if distance > max_edits:
                    return False
            horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
            vert_pos = vert_pos & diag_zero | band_mask ^ (diag_zero >> 1 | horiz_pos)
            vert_neg = diag_zero >> 1 & horiz_pos
    return True
