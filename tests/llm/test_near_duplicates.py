"""Test clustering against all-pairs comparison and alignment against exact edit distance."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streetbook.llm.overlap.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from streetbook.llm.overlap.order_minhash import OrderMinHash, are_similar
from streetbook.llm.text.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.corpora import (
    bare_words,
    create_documents_df,
    collect_sorted,
    make_edge_case_texts,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_df


def edit_distance(first: list, second: list) -> int:
    row = offsets = np.arange(len(second) + 1)
    second_hashes = np.array([hash(item) for item in second])
    for n, item in enumerate(first, 1):
        row = np.append(
            n, np.minimum(row[1:] + 1, row[:-1] + (second_hashes != hash(item)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def is_near_duplicate(first: list, second: list) -> bool:
    return 5 * edit_distance(first, second) <= max(len(first), len(second))


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        position, (n_old, n_new) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        edited[position : position + n_old] = words(rng, n_new, "bb")
    return edited


def sketches(texts: list[list[str]]) -> np.ndarray:
    return OrderMinHash().sketches(
        TokenizedTexts(pa.array(map(" ".join, texts)), ALPHANUMERIC)
    )


def label_connected_components(edges: list[tuple[int, int]], n_texts: int) -> list[int]:
    labels = list(range(n_texts))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def collect_class_ids(spark, texts: list[list[str]], **options) -> list[int]:
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, map(" ".join, texts)), **options
    )
    return [row["class_id"] for row in collect_sorted(clusters_df)]


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=90)] * 2)
def test_similarity_threshold_matches_exact_edit_distance(first, second):
    length = max(len(first), len(second))
    distance = edit_distance(first, second)
    pair = np.array(first, np.uint32), np.array(second, np.uint32)
    assert are_similar(*pair, 1 - distance / length)
    assert not distance or not are_similar(*pair, 1 - (distance - 1) / length)


def test_alignment_handles_large_shifts():
    text = np.arange(1000, dtype=np.uint32)
    assert are_similar(text, np.roll(text, 100), 0.8)
    assert not are_similar(text, np.roll(text, 101), 0.8)


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = random.Random(1)
    blocks = [words(rng, 200) for _ in range(10)]
    forward, backward, few_repeats, many_repeats = sketches(
        [sum(blocks, []), sum(blocks[::-1], []), blocks[0] * 2, blocks[0] * 20]
    )
    assert (forward == backward).mean() < 0.25
    assert (few_repeats == many_repeats).mean() < 0.1


@pytest.mark.parametrize(("n_edits", "recall"), [(30, 1), (60, 0.9)])
def test_sketch_recall_up_to_threshold(n_edits, recall):
    rng = random.Random(2)
    originals = [words(rng, 300) for _ in range(300)]
    copies = [apply_random_edits(rng, original, n_edits) for original in originals]
    assert (sketches(originals) == sketches(copies)).any(axis=1).mean() >= recall


@pytest.mark.parametrize("n_words", [5, 10, 20, 50])
def test_short_text_recall_at_threshold(n_words):
    rng = random.Random(6)
    originals = [words(rng, n_words) for _ in range(300)]
    copies = [apply_random_edits(rng, original, n_words // 5) for original in originals]
    assert (sketches(originals) == sketches(copies)).any(axis=1).all()


def test_clusters_short_texts_with_edited_shingles(spark):
    rng = random.Random(7)
    originals = [words(rng, n_words) for n_words in (5, 10, 25, 60, 10)]
    copies = [
        ["x" if n % 5 == 2 else word for n, word in enumerate(text)]
        for text in originals
    ]
    copies[-1] = [*originals[-1][:4], "x", *originals[-1][5:]]
    assert collect_class_ids(spark, originals + copies) == [0, 1, 2, 3, 4] * 2


@pytest.mark.parametrize("block_words", [1_000_000, 800])
def test_finds_all_matches_despite_bucket_collisions(
    spark, many_partitions, block_words
):
    rng = random.Random(3)
    passage = words(rng, 70)
    # The suffixes differ too much for unrelated texts to match, and their edited copies
    # change too much to be found by their shingles.
    suffixes = [words(rng, rng.randint(24, 40), "bb") for _ in range(50)]
    edited_suffixes = [
        [word if n % 3 else "x" for n, word in enumerate(suffix)]
        for suffix in suffixes[:20]
    ]
    texts = [passage + suffix for suffix in suffixes + edited_suffixes]
    texts.append(words(rng, 100))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], rng.choice([5, 12, 25])))
    texts += [passage[35:] + passage[:35], passage[:30], passage[:4]]
    rng.shuffle(texts)

    signatures = sketches(texts)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_near_duplicate(texts[a], texts[b])
    ]
    edges = [(a, b) for a, b in similar_pairs if (signatures[a] == signatures[b]).any()]
    assert len(edges) >= 0.95 * len(similar_pairs) > 40
    assert collect_class_ids(
        spark, texts, block_words=block_words
    ) == label_connected_components(edges, len(texts))


def test_large_clusters_of_exact_and_near_duplicates_are_not_split(spark):
    rng = random.Random(4)
    first, second = words(rng, 120), words(rng, 120)
    texts = [apply_random_edits(rng, (first, second)[n % 2], 4) for n in range(1500)]
    texts += [first] * 1500 + [words(rng, 40) for _ in range(100)]
    assert collect_class_ids(spark, texts) == [0, 1] * 750 + [0] * 1500 + list(
        range(3000, 3100)
    )


def test_handles_edge_case_texts_and_ids(spark):
    texts = make_edge_case_texts()
    long_copy = " ".join(
        apply_random_edits(random.Random(5), bare_words(texts[-1]), 300)
    )
    rows = [*enumerate(texts), (10, long_copy), (11, "X!"), (11, "X!"), (None, "x")]
    rows += [
        (None, "alone"),
        (12, "one id"),
        (12, "two texts"),
        (12, "two texts"),
        (None, None),
    ]
    documents_df = create_df(spark, "doc_id bigint, text string", rows)
    documents_df = with_conflicting_columns(documents_df, "row", "node", "row_key")

    class_ids = [0, 0, *range(2, 10), 9, 4, 4, 4, None, 12, 12, 12, 0]
    assert_same_rows(
        cluster_near_duplicates(documents_df),
        [(row[0], c) for row, c in zip(rows, class_ids)],
    )
    expected_rows = [
        (*row, "mine", "mine", "mine") for row in [rows[0], *rows[2:10], *rows[14:17]]
    ]
    assert_same_rows(drop_near_duplicates(documents_df), expected_rows)
