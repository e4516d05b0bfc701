"""Find similar texts within a single task using prefix filtering.

Each token is a (word, occurrence number) pair. With tokens sorted by ascending word frequency, two
similar texts must share a token in their prefixes (Xiao et al., WWW 2008). A candidate pair is
aligned only if it passes the prefix and overlap filters and is not already connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from streetbook.llm.overlap.order_minhash import (
    max_edit_distance,
    are_similar,
    count_prior_occurrences,
)
from streetbook.llm.text.arrays import (
    sizes_to_offsets,
    combine_hashes,
    expand_groups,
    hash_integers,
    factorize,
)


def find_spanning_edges(
    texts: list[np.ndarray],
    labels: np.ndarray,
    should_compare: Callable[[int, np.ndarray], np.ndarray],
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges connecting all similar pairs allowed by ``should_compare``.

    Texts with equal ``labels`` are already connected. Texts in the largest component are indexed
    but never used as queries.
    """
    index = _PrefixIndex(texts, threshold)
    components = np.unique(labels, return_inverse=True)[1]
    in_largest = components == np.bincount(components).argmax()
    for query in np.flatnonzero(~in_largest):
        candidates = index.sharing_prefix(query)
        candidates = candidates[
            (in_largest[candidates] | (candidates > query))
            & (components[candidates] != components[query])
        ]
        if not len(candidates):
            continue
        for candidate in index.sharing_enough(
            query, candidates[should_compare(query, candidates)]
        ):
            is_disconnected = components[candidate] != components[query]
            if is_disconnected and are_similar(
                texts[query], texts[candidate], threshold
            ):
                components[components == components[query]] = components[candidate]
                yield query, candidate


class _PrefixIndex:
    """Sorted token ranks for each text, plus an inverted index from prefix tokens to texts."""

    def __init__(self, texts: list[np.ndarray], threshold: float) -> None:
        self._lengths = np.array([len(text) for text in texts])
        self._bounds = sizes_to_offsets(self._lengths)
        self._edits = max_edit_distance(self._lengths, threshold)
        text_ids, positions = expand_groups(self._lengths)

        word_ids, _ = factorize(np.concatenate(texts))
        occurrences = count_prior_occurrences(text_ids * len(word_ids) + word_ids)
        token_ids, unique_indices = factorize(
            combine_hashes(hash_integers(word_ids), occurrences)
        )
        token_ranks = np.argsort(
            np.argsort(np.bincount(word_ids)[word_ids[unique_indices]])
        )
        self._ranks = np.sort(text_ids << 32 | token_ranks[token_ids]) & 0xFFFFFFFF
        self._is_marked = np.zeros(len(unique_indices), bool)

        in_prefix = positions <= self._edits[text_ids]
        self._postings = text_ids[in_prefix][np.argsort(self._ranks[in_prefix])]
        self._posting_bounds = sizes_to_offsets(np.bincount(self._ranks[in_prefix]))

    def sharing_prefix(self, query: int) -> np.ndarray:
        """Return the indices of texts that share a prefix token with ``query``."""
        prefix = self._ranks[self._bounds[query] :][: self._edits[query] + 1]
        return np.unique(
            self._postings[_expand_group_ranges(self._posting_bounds, prefix)[1]]
        )

    def sharing_enough(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` with enough token overlap with ``query``, best match first."""
        query_ranks = self._ranks[self._bounds[query] : self._bounds[query + 1]]
        group_ids, positions = _expand_group_ranges(self._bounds, candidates)
        self._is_marked[query_ranks] = True
        n_common = np.bincount(
            group_ids[self._is_marked[self._ranks[positions]]],
            minlength=len(candidates),
        )
        self._is_marked[query_ranks] = False
        longer_ids = np.where(
            self._lengths[candidates] > self._lengths[query], candidates, query
        )
        overlap_deficit = self._lengths[longer_ids] - self._edits[longer_ids] - n_common
        return candidates[
            np.argsort(overlap_deficit)[: np.count_nonzero(overlap_deficit <= 0)]
        ]


def _expand_group_ranges(
    offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index into ``groups`` and the flat array position of each item in those groups."""
    group_indices, local_offsets = expand_groups(offsets[groups + 1] - offsets[groups])
    return group_indices, offsets[groups][group_indices] + local_offsets
