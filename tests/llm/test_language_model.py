"""Test n-gram scores and interpolation weights against an in-memory reference model."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streetbook.llm.language.language_model import score_with_ngrams
from streetbook.llm.text.arrays import (
    hash_integers,
    find_run_offsets,
    sort_hashes,
    scatter_run_values,
)
from tests.llm.corpora import (
    ascii_lower,
    create_documents_df,
    collect_sorted,
    make_edge_case_texts,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import create_df

START, END = 0, 1


class ReferenceNgramModel:
    """Reference n-gram model backed by in-memory counters."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        grams = (gram for text in texts for gram in self.grams(text))
        self.ngrams = Counter(
            gram[offset:] for gram in grams for offset in range(order)
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = [ngram[0] for ngram in self.ngrams if len(ngram) == 1]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (
            [START] * (self.order - 1) + split_on_whitespace(ascii_lower(text)) + [END]
        )
        return list(zip(*(tokens[n:] for n in range(self.order))))

    def estimates(
        self, gram: tuple, vocab_size: int
    ) -> tuple[tuple[int, int], list[float]]:
        """Return the n-gram's weight bucket and its last token's probability at each order."""
        suffixes = [gram[-n:] for n in range(1, self.order + 1)]
        seen_contexts = [
            context for suffix in suffixes[1:] if self.contexts[context := suffix[:-1]]
        ]
        bucket = (
            (len(seen_contexts[-1]), self.contexts[seen_contexts[-1]].bit_length() - 1)
            if seen_contexts
            else (0, 0)
        )
        probabilities = [
            self.ngrams[suffix] / max(self.contexts[suffix[:-1]], 1)
            for suffix in suffixes
        ]
        return bucket, [1 / (vocab_size + 1), *probabilities]

    def probability(self, gram: tuple, weights: np.ndarray) -> float:
        bucket, estimates = self.estimates(gram, len(self.vocabulary))
        return weights[bucket] @ estimates


def generate_markov_texts(n_texts: int) -> list[str]:
    """Generate synthetic texts in which each word is usually determined by the previous two."""
    rng, texts = random.Random(1), []
    for _ in range(n_texts):
        word_ids = [0, rng.randrange(12)]
        while rng.random() > 0.03:
            likely_next_id = (word_ids[-1] * 5 + word_ids[-2] * 7 + 1) % 12
            word_ids.append(
                likely_next_id if rng.random() < 0.7 else int(rng.paretovariate(0.6))
            )
        texts.append(" ".join(rng.choice("wW") + str(word_id) for word_id in word_ids))
    return texts


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_across_blocks_and_shards(spark, order, many_partitions):
    texts = (
        generate_markov_texts(60) + make_edge_case_texts()[: None if order == 3 else -1]
    )
    is_train = F.col("doc_id") % 4 != 0
    result = score_with_ngrams(
        create_documents_df(spark, texts), is_train, order, block_bytes=1000
    )
    model = ReferenceNgramModel([text for n, text in enumerate(texts) if n % 4], order)
    n_tokens = model.contexts[()]
    vocab_size = len(model.vocabulary)

    for text, row in zip(texts, collect_sorted(result.scores), strict=True):
        counts = [model.ngrams[gram[-1:]] for gram in model.grams(text)]
        base_score = sum(
            math.log10((c + 0.5) / (n_tokens + 0.5 * (vocab_size + 1))) for c in counts
        )
        score = sum(
            math.log10(model.probability(g, result.weights)) for g in model.grams(text)
        )
        expected_stats = [
            row["doc_id"] % 4 == 0,
            len(counts),
            sum(map(bool, counts)),
            n_tokens,
        ]
        assert list(row.values())[1:] == [
            *expected_stats,
            pytest.approx(base_score),
            pytest.approx(score),
        ]


def test_interpolation_weights_match_leave_one_out_em(spark):
    texts = generate_markov_texts(100)
    result = score_with_ngrams(create_documents_df(spark, texts), F.col("doc_id") < 80)
    model = ReferenceNgramModel(texts[:80], 3)
    estimates_by_bucket = defaultdict(list)
    for held_out_index in range(80):
        fold_model = ReferenceNgramModel(
            texts[:held_out_index] + texts[held_out_index + 1 : 80], 3
        )
        for gram in fold_model.grams(texts[held_out_index]):
            bucket, estimates = fold_model.estimates(gram, len(model.vocabulary))
            estimates_by_bucket[bucket].append(estimates)

    expected_log_likelihood = actual_log_likelihood = 0
    for bucket, estimates in estimates_by_bucket.items():
        weights = np.full(4, 0.25)
        for _ in range(300):
            weights = (estimates * weights / (estimates @ weights)[:, None]).mean(
                axis=0
            )
        expected_log_likelihood += np.log(estimates @ weights).sum()
        actual_log_likelihood += np.log(estimates @ result.weights[bucket]).sum()
    assert len(estimates_by_bucket) > 8 and actual_log_likelihood == pytest.approx(
        expected_log_likelihood, rel=0.005
    )

    for context in [(START, START), ("w0", "w3"), ("new", "w1"), ("w1", "new")]:
        grams = [(*context, token) for token in [*model.vocabulary, "unknown"]]
        assert sum(
            model.probability(gram, result.weights) for gram in grams
        ) == pytest.approx(1)
    score, base_score = (
        result.scores.filter("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert score > 0.75 * base_score


@pytest.mark.parametrize("size", [0, 1, 1024, 5000])
@pytest.mark.parametrize("n_endings", [1, 50])
def test_packed_sort_distinguishes_hashes_differing_only_in_low_bits(size, n_endings):
    rng = np.random.default_rng(size)
    hashes = hash_integers(rng.integers(40, size=size)) ^ rng.integers(
        0, n_endings, size, np.uint64
    )
    sort_indices, sorted_hashes = sort_hashes(hashes)
    assert sort_indices.tolist() == np.argsort(hashes, kind="stable").tolist()

    run_offsets = find_run_offsets(sorted_hashes)
    counts = Counter(hashes.tolist())
    actual_counts = scatter_run_values(np.diff(run_offsets), run_offsets, sort_indices)
    assert actual_counts.tolist() == [counts[value] for value in hashes.tolist()]


def test_handles_null_ids_duplicates_and_conflicting_columns(spark):
    docs_df = create_df(
        spark, "doc_id bigint, text string", [(1, "a b"), (1, "a b"), (None, "A c")]
    )
    result = score_with_ngrams(
        with_conflicting_columns(docs_df, "trains", "block", "score"),
        F.col("doc_id") > 0,
    )
    first_row, duplicate_row, null_id_row = collect_sorted(result.scores)
    assert first_row == duplicate_row and first_row["train_tokens"] == 6
    assert list(null_id_row.values())[:4] == [None, True, 3, 2]


def test_handles_empty_training_set_and_rejects_unsupported_order(spark):
    [row] = score_with_ngrams(
        create_documents_df(spark, ["a b"]), F.lit(False)
    ).scores.collect()
    assert tuple(row) == (0, True, 3, 0, 0, 0.0, 0.0)
    with pytest.raises(ValueError, match="order"):
        score_with_ngrams(create_documents_df(spark, []), F.lit(True), order=4)
