"""Hashing and grouping utilities for flat NumPy arrays that concatenate items from many texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a collision-free 64-bit hash of each integer."""
    hashes = values.astype(np.uint64)
    hashes += _HASH_INCREMENT
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered (hash, integer) pair."""
    return hash_integers(
        hashes * _HASH_INCREMENT + values.astype(np.uint64, copy=False)
    )


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``size`` hashes."""
    n_windows = max(len(hashes) - size + 1, 0)
    windows = hashes[:n_windows].copy()
    for offset in range(1, size):
        windows *= _HASH_INCREMENT
        windows += hashes[offset : offset + n_windows]
    return windows


def read_uint64_at(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian integer.

    ``data`` must end with seven bytes of padding.
    """
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each byte span."""
    lengths = ends - starts
    hashes = hash_integers(read_uint64_at(data, starts, lengths))
    long_spans = np.flatnonzero(lengths > 8)
    spans, chunk_indices = expand_groups((lengths[long_spans] - 1) // 8)
    spans = long_spans[spans]
    byte_offsets = 8 * (chunk_indices + 1)
    chunks = read_uint64_at(
        data, starts[spans] + byte_offsets, lengths[spans] - byte_offsets
    )
    np.add.at(hashes, spans, combine_hashes(hash_integers(chunks), byte_offsets))
    return combine_hashes(hashes, lengths)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group ``sizes`` to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group ``sizes`` into each item's group index and position within its group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key, and the index of one occurrence of each distinct key.

    Hash-based encoding is faster than the sort-based ``np.unique`` when most keys are duplicates.
    """
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(keys))
    return codes, unique_indices


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable ascending sort indices of unsigned ``hashes``, and the sorted hashes.

    Sorting values is several times faster than ``np.argsort``, so each index is packed into the
    low bits of its hash. A second sort corrects any misordered hashes differing only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    positions = packed.view(np.int64)
    sorted_hashes = hashes[positions]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = np.argsort(sorted_hashes, kind="stable")
        return positions[order], sorted_hashes[order]
    return positions, sorted_hashes


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all ``columns``, plus the end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def scatter_run_values(
    values: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Scatter each run's value to the original, pre-sort positions of its items."""
    result = np.empty(len(positions), values.dtype)
    result[positions] = np.repeat(values, np.diff(offsets))
    return result


def count_within_groups(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the number of times each hash occurs within its group."""
    _, inverse, counts = np.unique(
        combine_hashes(hashes, groups), return_inverse=True, return_counts=True
    )
    return counts[inverse]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking positions in any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def count_flags_by_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true ``flags`` in each segment delimited by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
