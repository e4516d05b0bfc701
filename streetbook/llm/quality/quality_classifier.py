"""Score text quality with a linear model trained without ground-truth labels.

The label model in :mod:`weak_labels` assigns each text a probability of being good. These soft
labels train a logistic regression on hashed words and word shapes, which needs no labelling
functions at inference time and also scores texts on which they abstain. One model is fitted per
shard of the training data, and the weights are averaged (Zhang, Duchi and Wainwright, JMLR 2013).
"""

from __future__ import annotations

import logging
import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetbook.llm.quality.text_statistics import text_counts
from streetbook.llm.quality.weak_labels import (
    LabellingFunctions,
    LabelModel,
    fit_label_model,
    prose_labellers,
    apply_labelling_functions,
)
from streetbook.llm.text.arrays import (
    combine_hashes,
    count_within_groups,
    hash_integers,
)
from streetbook.llm.text.batches import (
    apply_arrow_udf,
    build_list_array,
    sanitize_text,
    with_struct_fields,
)
from streetbook.llm.text.words import LOWER_CASED, TokenizedTexts

logger = logging.getLogger(__name__)

_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_SPARSE_VECTOR_SCHEMA = "columns array<int>, values array<float>"
_ROWS_PER_SHARD = 2500
_GRADIENT_STEPS = 150
_L2_PENALTY = 1e-4
# Added to the word count when computing frequencies, so that short texts give weaker evidence.
_PADDING_WORDS = 20

# Character classes for word shape features; all other bytes fall into a default class.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "#*$%&|<>@^~=+_\\",
)
_BYTE_TO_CHARACTER_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(b) in chars
        )
        for b in range(256)
    ]
)


@dataclass(frozen=True)
class QualityScorer:
    """Hashed feature weights (intercept last) and the label model used to train them."""

    weights: np.ndarray
    label_model: LabelModel


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        margins = np.bincount(
            self.rows, self.values * weights[self.columns], self.n_rows
        )
        return (1 + np.tanh((margins + weights[-1]) / 2)) / 2


def train_quality_scorer(
    documents: DataFrame,
    labelling_functions: LabellingFunctions = prose_labellers,
    max_training_rows: int = 50_000,
) -> QualityScorer:
    """Fit the label model on every ``text``, then train the scorer on its soft labels.

    Inputs larger than ``max_training_rows`` are sampled down to about that size by a hash of
    ``doc_id`` and ``text``, and the scorer's training rows are deduplicated. The model size is
    fixed at 2 MiB. A scorer trained on empty input gives 0.5 to every text that contains words.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("lot"), "text")
    votes = apply_labelling_functions(F.col("counts"), labelling_functions)
    counts_df = texts.select(text_counts("text").alias("counts"))
    label_model = fit_label_model(
        counts_df.select(votes.alias("votes")).select("votes.*")
    )
    logger.info("estimated accuracies of the labellers: %s", label_model.accuracies)

    n_rows = max(label_model.n_documents, 1)
    n_shards = math.ceil(min(n_rows, max_training_rows) / _ROWS_PER_SHARD)
    sample_df = texts.filter(F.pmod("lot", F.lit(n_rows)) < max_training_rows)
    features = apply_arrow_udf(
        _build_sparse_vectors, _SPARSE_VECTOR_SCHEMA, sanitize_text("text")
    )
    examples = sample_df.select(
        "lot", text_counts("text").alias("counts"), features.alias("features")
    )
    examples = examples.select(
        "lot", label_model.posterior(votes).alias("label"), "features.*"
    )
    shard = F.pmod(F.xxhash64("lot"), F.lit(n_shards))
    shard_weights_df = (
        examples.dropDuplicates(["lot"])
        .withColumn("shard", shard)
        .repartition(4 * n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(_fit_shard, "feature bigint, weight double")
    )
    weight_sums = (
        shard_weights_df.groupBy("feature")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(_N_FEATURES + 1)
    weights[weight_sums["feature"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_shards
    )
    return QualityScorer(weights, label_model)


def score_quality(
    documents: DataFrame, scorer: QualityScorer, min_score: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good, and a ``kept`` flag.

    ``kept`` is true when ``score >= min_score``. Null texts and texts without words score 0. All
    rows are preserved, including duplicates, and existing columns with these names are overwritten.
    Empty input produces empty output.
    """
    weights = scorer.weights

    def score_batch(texts: pa.StringArray) -> dict:
        words = TokenizedTexts(texts, LOWER_CASED)
        scores = _extract_hashed_features(words).probabilities(weights) * (
            words.counts > 0
        )
        return {"score": scores, "kept": scores >= min_score}

    return with_struct_fields(
        documents,
        apply_arrow_udf(
            score_batch, "score double, kept boolean", sanitize_text("text")
        ),
    )


def _extract_hashed_features(words: TokenizedTexts) -> _SparseFeatures:
    """Build hashed features for words, word shapes and repetition patterns.

    Values are square roots of relative frequencies, so each of the three feature groups has an L2
    norm of at most one, regardless of text length.
    """
    first_class, last_class = (
        _BYTE_TO_CHARACTER_CLASS[words.raw[pos]]
        for pos in (words.starts, words.ends - 1)
    )
    shapes = first_class * 8 + last_class
    word_keys = combine_hashes(words.hashes, words.owners)
    repeats_previous = word_keys == np.roll(word_keys, 1)
    bigrams = combine_hashes(np.roll(word_keys, 1), word_keys)
    text_starts = words.bounds[:-1][words.counts > 0]
    repeats_previous[text_starts], bigrams[text_starts] = False, word_keys[text_starts]
    repeat_codes = (
        64
        + 4 * repeats_previous
        + np.minimum(count_within_groups(words.owners, bigrams), 3)
    )

    hashes = np.stack(
        [words.hashes, hash_integers(shapes), hash_integers(repeat_codes)]
    )
    flat_indices = words.owners << _FEATURE_BITS | (
        hashes >> (64 - _FEATURE_BITS)
    ).view(np.int64)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows = flat_indices >> _FEATURE_BITS
    columns = flat_indices & (_N_FEATURES - 1)
    frequencies = counts / (words.counts[rows] + _PADDING_WORDS)
    return _SparseFeatures(len(words.counts), rows, columns, np.sqrt(frequencies))


def _build_sparse_vectors(texts: pa.StringArray) -> dict:
    features = _extract_hashed_features(TokenizedTexts(texts, LOWER_CASED))
    offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
    return {
        "columns": build_list_array(offsets, features.columns.astype(np.int32)),
        "values": build_list_array(offsets, features.values.astype(np.float32)),
    }


def _fit_shard(examples: pa.Table) -> pa.Table:
    """Minimise cross-entropy against the soft labels using Nesterov's accelerated gradient."""
    examples = examples.sort_by("lot")
    columns, values = (
        examples[name].combine_chunks() for name in ("columns", "values")
    )
    active_features, local_indices = np.unique(
        columns.flatten().to_numpy(), return_inverse=True
    )
    rows = columns.value_parent_indices().to_numpy()
    labels = examples["label"].to_numpy()
    features = _SparseFeatures(
        len(labels), rows, local_indices, values.flatten().to_numpy().astype(float)
    )

    weights = lookahead = np.zeros(len(active_features) + 1)
    for step in range(_GRADIENT_STEPS):
        errors = (features.probabilities(lookahead) - labels) / len(labels)
        gradient = np.bincount(features.columns, features.values * errors[rows])
        # A row's squared norm is at most 4 including the intercept, so a step size of 1 is safe.
        prev_weights = weights
        weights = (
            lookahead - np.append(gradient, errors.sum()) - _L2_PENALTY * lookahead
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return pa.table(
        {"feature": np.append(active_features, _N_FEATURES), "weight": weights}
    )
