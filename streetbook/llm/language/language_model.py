"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order. The weights are bucketed by the length of the longest observed context and the log2
of its count. They are fitted by expectation-maximisation (EM) on leave-one-out counts: each
training document in turn is removed from the counts and predicted from the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetbook.llm.language.ngram_counts import (
    TokenBlock,
    count_ngrams,
    map_blocks,
    build_token_blocks,
)
from streetbook.llm.tables import working_space
from streetbook.llm.text.batches import sanitize_text
from streetbook.operators.relational import union_parts

MAX_ORDER = 3

_COUNT_BUCKETS = 48
# EM only needs the ratios between a held-out token's estimates. Quantising them to this many powers
# of two (the last level represents zero) gives a histogram whose size is independent of the corpus.
_RATIO_LEVELS = 16
_EM_STEPS = 60


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores and fitted interpolation weights.

    ``weights`` is indexed by longest observed context, log2 of its count, and order (from 0).
    """

    scores: DataFrame
    weights: np.ndarray


@dataclass(frozen=True)
class _TrainingTotals:
    """Document, token and distinct token counts of the training set."""

    n_documents: int
    n_tokens: int | np.ndarray
    n_distinct: int


def score_with_ngrams(
    documents: DataFrame,
    is_training: Column,
    order: int = MAX_ORDER,
    block_bytes: int = 5 << 20,
) -> ScoredCorpus:
    """Train an n-gram model of ``order`` on rows matching ``is_training`` and score every ``text``.

    Texts are split on ASCII whitespace, with A-Z lower-cased, and terminated by an end token. A
    null or empty text has only the end token. Words and n-grams are compared by 64-bit hash. All
    out-of-vocabulary words share one probability, so the model sums to one over the vocabulary
    plus a single unknown token.

    The scores have one row per input row: ``doc_id``, ``held_out`` (``is_training`` is false or
    null), ``n_tokens``, ``n_known``, the corpus-wide ``train_tokens``, the log10 probability
    ``score``, and ``base_score``, a unigram baseline with add-0.5 smoothing. Duplicate rows are
    counted each time, ids may be null or duplicated, and other columns are ignored. With no
    training rows, every token is unknown and has probability one. Empty input gives empty output.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    documents = documents.select(
        "doc_id",
        sanitize_text("text").alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("trains"),
    )
    with working_space(documents.sparkSession) as persist_result:
        blocks = build_token_blocks(documents, block_bytes)
        n_tokens, *train_sizes = _sum_columns(
            blocks, "n_tokens", "train_documents", "train_tokens"
        )
        counts_by_order = [
            count_ngrams(blocks, n, n_tokens) for n in range(1, order + 1)
        ]
        totals = _TrainingTotals(
            *train_sizes, *_sum_columns(counts_by_order[0], "n_distinct")
        )
        counts = union_parts(counts_by_order)

        build_histogram = partial(_build_held_out_histogram, totals)
        histograms = map_blocks(
            blocks, counts, build_histogram, "cell bigint, n bigint"
        )
        weights = _fit_interpolation_weights(
            histograms.groupBy("cell").agg(F.sum("n").alias("n")).toArrow(), order
        )

        schema = (
            f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, held_out boolean, "
            "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
        )
        scores = persist_result(
            map_blocks(blocks, counts, partial(_score_block, totals, weights), schema)
        )
    return ScoredCorpus(scores, weights.reshape(order, _COUNT_BUCKETS, order + 1))


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _estimate_token_probabilities(
    totals: _TrainingTotals, block: TokenBlock, counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's weight bucket and its probability under each order (from 0).

    The probability is zero where the context was never observed.
    """
    context_counts = [totals.n_tokens]
    context_counts += [
        block.previous(lower_order, totals.n_documents) for lower_order in counts[:-1]
    ]
    estimates = np.full(
        (len(counts) + 1, len(block.tokens)), 1 / (totals.n_distinct + 1)
    )
    buckets = np.zeros(len(block.tokens), np.int64)
    for context_len, (count, context_count) in enumerate(zip(counts, context_counts)):
        estimates[context_len + 1] = count / np.maximum(context_count, 1)
        if context_len:
            log2_count = np.minimum(np.frexp(context_count)[1], _COUNT_BUCKETS) - 1
            buckets = np.where(
                context_count > 0, context_len * _COUNT_BUCKETS + log2_count, buckets
            )
    return buckets, estimates


def _histogram_shape(order: int) -> tuple[int, ...]:
    return (order * _COUNT_BUCKETS, *[_RATIO_LEVELS] * (order + 1))


def _build_held_out_histogram(
    totals: _TrainingTotals, block: TokenBlock, counts: list[np.ndarray]
) -> pa.Table:
    """Build a histogram of leave-one-document-out estimates for the block's training tokens."""
    loo_counts = [
        np.maximum(count - block.own_counts(order), 0)
        for order, count in enumerate(counts, 1)
    ]
    loo_n_tokens = totals.n_tokens - block.lengths[block.owners]
    loo_totals = _TrainingTotals(
        totals.n_documents - 1, loo_n_tokens, totals.n_distinct
    )
    buckets, ratios = _estimate_token_probabilities(loo_totals, block, loo_counts)
    ratios /= ratios.max(axis=0)
    levels = np.rint(
        -np.log2(np.maximum(ratios, 2.0 ** (1 - _RATIO_LEVELS)), dtype=np.float32)
    )
    cells = np.ravel_multi_index(
        (buckets, *levels.astype(np.int8)), _histogram_shape(len(counts))
    )
    cells, cell_counts = np.unique(
        cells[block.trains[block.owners]], return_counts=True
    )
    return pa.table({"cell": cells, "n": cell_counts})


def _fit_interpolation_weights(histogram: pa.Table, order: int) -> np.ndarray:
    """Fit the weights for each bucket and order with EM.

    A prior worth one token keeps every usable weight positive.
    """
    histogram = histogram.sort_by("cell")
    shape = _histogram_shape(order)
    buckets, *levels = np.unravel_index(histogram["cell"].to_numpy(), shape)
    levels = np.stack(levels)
    cell_counts = histogram["n"].to_numpy()
    ratios = np.where(levels < _RATIO_LEVELS - 1, 0.5**levels, 0)

    # With no training tokens, even the unigram estimate is undefined.
    highest_order = np.arange(shape[0]) // _COUNT_BUCKETS + (len(cell_counts) > 0)
    is_usable = np.arange(order + 1)[:, None] <= highest_order
    weights = prior = is_usable / is_usable.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = weights[:, buckets] * ratios
        joint *= cell_counts / joint.sum(axis=0)
        expected_counts = prior + np.stack(
            [np.bincount(buckets, mass, shape[0]) for mass in joint]
        )
        weights = expected_counts / expected_counts.sum(axis=0)
    return weights.T


def _score_block(
    totals: _TrainingTotals,
    weights: np.ndarray,
    block: TokenBlock,
    counts: list[np.ndarray],
) -> pa.Table:
    buckets, estimates = _estimate_token_probabilities(totals, block, counts)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    baseline_probs = (counts[0] + 0.5) / (
        totals.n_tokens + 0.5 * (totals.n_distinct + 1)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.trains,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, block.firsts, dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), totals.n_tokens),
            "base_score": np.add.reduceat(np.log10(baseline_probs), block.firsts),
            "score": np.add.reduceat(np.log10(interpolated_probs), block.firsts),
        }
    )
