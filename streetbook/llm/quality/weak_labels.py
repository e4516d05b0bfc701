"""Heuristic labelling functions for text quality, and a label model that estimates their accuracy.

No ground-truth labels are needed: expectation-maximisation (EM) estimates accuracy from the
agreement between overlapping labelling functions (Dawid and Skene, 1979). EM needs only the number
of documents per vote pattern, so it runs on counts that Spark aggregates over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetbook.llm.quality.text_statistics import compute_text_metrics

POOR, ABSTAIN, GOOD = -1, 0, 1

# Caps the vote pattern table collected to the driver at 3 ** 12 rows.
MAX_LABELLING_FUNCTIONS = 12

_EM_STEPS = 100
# Pseudo-counts for each labelling function, indexed by class and vote (poor, good). They assume
# better-than-chance accuracy, which prevents label switching and stabilises fits on small corpora.
_PRIOR_VOTES = np.array([[2.0, 0.25], [0.25, 2.0]])

LabellingFunctions = Callable[[Mapping[str, Column]], Mapping[str, Column]]


def vote(is_poor: Column, is_good: Column) -> Column:
    """Return ``POOR`` if ``is_poor``, else ``GOOD`` if ``is_good``, else ``ABSTAIN``."""
    return F.when(is_poor, POOR).when(is_good, GOOD).otherwise(ABSTAIN)


def prose_labellers(text: Mapping[str, Column]) -> dict[str, Column]:
    """Return votes on whether a text is prose, given its :func:`compute_text_metrics` output.

    Ratio-based labelling functions abstain on texts too short for meaningful ratios, except that a
    high symbol ratio is always voted poor.
    """
    is_long_enough = text["n_words"] >= 20

    def vote_by_range(
        metric: str, typical: tuple[float, float], plausible: tuple[float, float]
    ) -> Column:
        value = text[metric]
        return vote(
            is_long_enough & ~value.between(*plausible),
            is_long_enough & value.between(*typical),
        )

    return {
        "has_words": vote(text["n_words"] == 0, text["n_words"] >= 50),
        "symbols": vote(
            text["symbol_share"] > 0.05, is_long_enough & (text["symbol_share"] < 0.005)
        ),
        "punctuation": vote_by_range("punctuation_share", (0.01, 0.07), (0.002, 0.11)),
        "capitals": vote_by_range("capital_share", (0.005, 0.06), (0.001, 0.15)),
        "word_length": vote_by_range("mean_word_length", (3.8, 6.5), (3.0, 7.0)),
        "short_words": vote_by_range("short_word_share", (0.2, 0.5), (0.1, 0.7)),
        "sentences": vote_by_range("sentences_per_word", (0.03, 0.15), (0.01, 0.3)),
        "vocabulary": vote_by_range("distinct_word_share", (0.55, 1.0), (0.2, 1.0)),
        "top_word": vote_by_range("top_word_share", (0.0, 0.12), (0.0, 0.22)),
        "repetition": vote_by_range("repeat_word_share", (0.0, 0.1), (0.0, 0.5)),
    }


def apply_labelling_functions(
    counts: Column, labelling_functions: LabellingFunctions
) -> Column:
    """Return a struct with one vote per labelling function, given a struct of text counts."""
    return F.struct(
        *(
            vote_col.alias(name)
            for name, vote_col in labelling_functions(
                compute_text_metrics(counts)
            ).items()
        )
    )


@dataclass(frozen=True)
class LabelModel:
    """Estimated labelling function accuracies and class priors (poor, good).

    ``vote_probabilities`` is indexed by labelling function, class and vote, conditional on not
    abstaining. Abstentions are treated as uninformative because the functions tend to abstain
    together, on short texts of either class.
    """

    accuracies: dict[str, float]
    class_shares: np.ndarray
    vote_probabilities: np.ndarray
    n_documents: int

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good, given its ``votes`` struct."""
        log_likelihood_ratios = np.log(
            self.vote_probabilities[:, 1] / self.vote_probabilities[:, 0]
        )
        log_odds = F.lit(float(np.log(self.class_shares[1] / self.class_shares[0])))
        for name, (poor_weight, good_weight) in zip(
            self.accuracies, log_likelihood_ratios.tolist()
        ):
            log_odds += F.get(
                F.lit([poor_weight, 0.0, good_weight]), votes[name] - POOR
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(votes: DataFrame) -> LabelModel:
    """Fit the model on all ``votes``, with one column of -1, 0 or 1 per labelling function."""
    if len(votes.columns) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there are more than {MAX_LABELLING_FUNCTIONS} labellers")
    pattern_table = votes.groupBy(*votes.columns).count().toArrow()
    *patterns, pattern_counts = (column.to_numpy() for column in pattern_table.columns)
    order = np.lexsort(patterns)
    patterns = np.stack(patterns, axis=1)[order]
    pattern_counts = pattern_counts[order]
    one_hot = patterns[:, :, None] == np.array([POOR, GOOD])

    # Each defect type triggers only a few functions, so any POOR vote initialises EM towards poor.
    initial_poor_prob = 1 - 0.3 ** (patterns == POOR).sum(axis=1)
    posteriors = np.stack([initial_poor_prob, 1 - initial_poor_prob], axis=1)
    for _ in range(_EM_STEPS):
        expected_counts = posteriors * pattern_counts[:, None]
        class_priors = (expected_counts.sum(axis=0) + 1) / (pattern_counts.sum() + 2)
        confusion_counts = (
            np.einsum("plv,pc->lcv", one_hot, expected_counts) + _PRIOR_VOTES
        )
        probabilities = confusion_counts / confusion_counts.sum(axis=2, keepdims=True)
        joint = class_priors * np.exp(
            np.einsum("plv,lcv->pc", one_hot, np.log(probabilities))
        )
        posteriors = joint / joint.sum(axis=1, keepdims=True)
    accuracy_values = np.trace(
        confusion_counts, axis1=1, axis2=2
    ) / confusion_counts.sum(axis=(1, 2))
    accuracies = dict(zip(votes.columns, accuracy_values.tolist()))
    return LabelModel(
        accuracies, class_priors, probabilities, int(pattern_counts.sum())
    )
