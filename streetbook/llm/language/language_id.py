"""Language identification for monolingual and multilingual texts.

Each language is modelled as a distribution over hashed byte n-grams of words. A text is split into
segments of a few words, each assumed to be monolingual. Expectation-maximisation (EM) estimates
mixture weights from the segment likelihoods, and a language is selected only if it improves the
log-likelihood by more than a penalty (following Lui, Lau and Baldwin, TACL 2014). A uniform
background distribution accounts for text that matches none of the trained languages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetbook.llm.text.arrays import (
    sizes_to_offsets,
    read_uint64_at,
    expand_groups,
    hash_integers,
    factorize,
)
from streetbook.llm.text.batches import (
    apply_arrow_udf,
    iter_slices,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from streetbook.llm.text.words import ALPHABETIC, TokenizedTexts

UNDETERMINED = "und"
PENALTY = 4.0

_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING_WEIGHT = 0.02
_SEGMENT_BYTES = 48
_MAX_SEGMENT_EVIDENCE = 50.0
_EM_STEPS = 15


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probability ratios against the uniform distribution, per language and n-gram bucket."""

    languages: tuple[str, ...]
    log_odds: np.ndarray


def train_language_profiles(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Train language profiles from the n-gram counts of ``text``, grouped by ``lang``.

    Rows with no language or no words are ignored, and duplicate rows count each time. Counts are
    pre-aggregated before the shuffle, so a dominant language does not cause skew. Profiles take
    256 KiB per language; exceeding ``max_languages`` raises ``ValueError`` before counting n-grams.
    """
    labelled_df = labelled_df.filter(F.col("lang").isNotNull())
    n_languages = labelled_df.select("lang").distinct().limit(max_languages + 1).count()
    if n_languages > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    texts_df = labelled_df.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    partial_counts_df = texts_df.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, n double"
    )
    totals = (
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), _N_BUCKETS), np.float32)
    language_indices = pc.index_in(totals["lang"], languages).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    odds = (1 - _SMOOTHING_WEIGHT) * counts / counts.mean(
        axis=1, keepdims=True
    ) + _SMOOTHING_WEIGHT
    return LanguageProfiles(tuple(languages.to_pylist()), np.log(odds))


def identify_languages(
    documents_df: DataFrame, profiles: LanguageProfiles, penalty: float = PENALTY
) -> DataFrame:
    """Add ``lang_pred`` (the primary language), ``score`` and ``shares`` from the full ``text``.

    ``shares`` maps each selected language to its proportion of the text, and ``score`` is the
    primary language's share. If only one language is selected, its share is its posterior
    probability. ``penalty`` is the log-likelihood gain required to add a language, on top of the
    Bayesian information criterion. Ties are broken by language sort order.

    Null texts and texts without letters get ``und`` with score 0 and empty shares, as do all texts
    if ``profiles`` is empty. All rows are kept, and existing columns with these three names are
    overwritten. Duplicate rows get identical predictions, and empty input returns an empty result.
    """
    return with_struct_fields(documents_df, _predict_language(profiles, penalty))


def filter_languages(
    documents_df: DataFrame,
    profiles: LanguageProfiles,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.5,
    penalty: float = PENALTY,
) -> DataFrame:
    """Keep rows whose primary language is in ``wanted`` and scores at least ``min_score``.

    ``wanted`` defaults to all trained languages. Null texts and texts without letters are dropped.
    The input schema is preserved.
    """
    temp_col = unique_column_name(documents_df, "language")
    allowed_languages = list(profiles.languages if wanted is None else wanted)
    is_match = F.col(temp_col)["lang_pred"].isin(allowed_languages) & (
        F.col(temp_col)["score"] >= min_score
    )
    return (
        documents_df.withColumn(temp_col, _predict_language(profiles, penalty))
        .filter(is_match)
        .drop(temp_col)
    )


def infer_mixtures(
    log_likelihoods: np.ndarray, segment_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return mixture weights and single-language log-likelihoods, per text and language.

    ``log_likelihoods`` has one row per segment, and ``segment_counts`` holds each text's number of
    segments, which must be positive. Greedy forward selection starts from the best single language
    and adds others in order of their weight in the full mixture, until the log-likelihood gain no
    longer exceeds the penalty. Unselected languages have zero weight.
    """
    relative_ll = log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    relative_ll = np.maximum(relative_ll, -_MAX_SEGMENT_EVIDENCE)
    monolingual_ll = np.add.reduceat(relative_ll, sizes_to_offsets(segment_counts)[:-1])
    best_ll = monolingual_ll.max(axis=1)
    one_hot = np.eye(monolingual_ll.shape[1], dtype=bool)
    selected = one_hot[monolingual_ll.argmax(axis=1)]
    weights = selected / np.exp(monolingual_ll - best_ll[:, None]).sum(
        axis=1, keepdims=True
    )

    def fit_mixture(
        text_indices: np.ndarray, language_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        segment_mask = np.repeat(
            np.isin(np.arange(len(segment_counts)), text_indices), segment_counts
        )
        return _estimate_mixture_weights(
            np.exp(relative_ll[segment_mask]),
            segment_counts[text_indices],
            language_mask,
        )

    # A mixture's relative log-likelihood is at most zero, so most texts can skip the search.
    min_gain = penalty + 0.5 * np.log(segment_counts)
    active = np.flatnonzero(best_ll + min_gain < 0)
    full_weights = np.zeros_like(monolingual_ll)
    full_weights[active] = fit_mixture(active, np.ones_like(selected[active]))[0]
    while len(active):
        next_language = np.where(selected[active], -1, full_weights[active]).argmax(
            axis=1
        )
        candidate_mask = selected[active] | one_hot[next_language]
        candidate_weights, candidate_ll = fit_mixture(active, candidate_mask)
        is_improved = candidate_ll > best_ll[active] + min_gain[active]
        updated = active[is_improved]
        selected[updated], weights[updated] = (
            candidate_mask[is_improved],
            candidate_weights[is_improved],
        )
        best_ll[updated] = candidate_ll[is_improved]
        active = updated[
            (best_ll[updated] + min_gain[updated] < 0) & ~selected[updated].all(axis=1)
        ]
    return weights, monolingual_ll


def _estimate_mixture_weights(
    likelihoods: np.ndarray, segment_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in ``language_mask``; return weights and log-likelihood per text."""
    offsets = sizes_to_offsets(segment_counts)[:-1]
    weights = language_mask / language_mask.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(weights, segment_counts, axis=0)
        weights = (
            np.add.reduceat(joint / joint.sum(axis=1, keepdims=True), offsets)
            / segment_counts[:, None]
        )
    marginal = (likelihoods * np.repeat(weights, segment_counts, axis=0)).sum(axis=1)
    return weights, np.add.reduceat(np.log(marginal), offsets)


def _predict_language(profiles: LanguageProfiles, penalty: float) -> Column:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    n_languages = len(profiles.languages)

    def predict_batch(texts: pa.StringArray) -> dict:
        shares = np.zeros((len(texts), n_languages))
        label_indices = np.full(len(texts), n_languages)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if n_languages and has_letters.any():
            segment_stats = _compute_segment_log_likelihoods(
                TokenizedTexts(texts.filter(has_letters), ALPHABETIC), profiles
            )
            weights, monolingual_ll = (
                values[:, :-1] for values in infer_mixtures(*segment_stats, penalty)
            )
            shares[has_letters] = np.minimum(weights, 1)
            label_indices[has_letters] = np.where(
                weights.any(axis=1, keepdims=True), weights, monolingual_ll
            ).argmax(axis=1)
        map_offsets = pa.array(
            sizes_to_offsets(np.count_nonzero(shares, axis=1)), pa.int32()
        )
        nonzero = np.nonzero(shares)
        return {
            "lang_pred": labels.take(label_indices),
            "score": shares.max(axis=1, initial=0),
            "shares": pa.MapArray.from_arrays(
                map_offsets, labels.take(nonzero[1]), shares[nonzero]
            ),
        }

    schema = "lang_pred string, score double, shares map<string, double>"
    return apply_arrow_udf(predict_batch, schema, sanitize_text("text"))


def _compute_segment_log_likelihoods(
    words: TokenizedTexts, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return a segment-by-language log-likelihood matrix and the segment count per text.

    The last matrix column is the uniform background distribution.
    """
    text_starts = words.byte_bounds[words.owners]
    segment_starts = words.starts - (words.starts - text_starts) % _SEGMENT_BYTES
    first_word_indices = np.flatnonzero(np.diff(segment_starts, prepend=-1))

    word_ids, buckets, n_positions = _hash_ngrams_to_buckets(words)
    word_offsets = sizes_to_offsets(n_positions)[:-1]
    log_likelihoods = np.zeros((len(first_word_indices), len(profiles.languages) + 1))
    for language_index, log_odds in enumerate(profiles.log_odds):
        word_ll = np.add.reduceat(
            log_odds[buckets].sum(axis=0, dtype=float), word_offsets
        )
        log_likelihoods[:, language_index] = np.add.reduceat(
            word_ll[word_ids], first_word_indices
        )
    # Each byte appears in sum(_NGRAM_ORDERS) n-grams, so rescale to avoid overcounting it.
    return log_likelihoods / sum(_NGRAM_ORDERS), np.bincount(
        words.owners[first_word_indices]
    )


def _hash_ngrams_to_buckets(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the n-grams of each distinct word, padded with a space on both sides.

    Returns each word's index among the distinct words, the buckets by n-gram order and position,
    and the number of positions per distinct word.
    """
    word_ids, unique_indices = factorize(words.hashes)
    starts = words.starts[unique_indices] - 1
    ends = words.ends[unique_indices] + 1
    n_positions = ends - starts - 1
    word_indices, offsets = expand_groups(n_positions)
    positions = starts[word_indices] + offsets
    packed_bytes = read_uint64_at(words.data, positions, ends[word_indices] - positions)
    hashes = np.stack(
        [
            hash_integers(packed_bytes & np.uint64(256**order - 1))
            for order in _NGRAM_ORDERS
        ]
    )
    return word_ids, (hashes >> (64 - _BUCKET_BITS)).view(np.int64), n_positions


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_N_BUCKETS))
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                word_ids, buckets, n_positions = _hash_ngrams_to_buckets(
                    TokenizedTexts(texts, ALPHABETIC)
                )
                weights = np.tile(
                    np.repeat(np.bincount(word_ids), n_positions), len(_NGRAM_ORDERS)
                )
                counts[language.as_py()] += np.bincount(
                    buckets.ravel(), weights, _N_BUCKETS
                )
    for language, totals in counts.items():
        nonzero = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": totals[nonzero],
            }
        )
