"""Test that street type predictions match naive Bayes without shuffling every feature-type pair."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from streetbook.plans.learning.street_types import (
    SMOOTHING_STREETS,
    TypeModel,
    predicted_types,
    extract_street_features,
)
from tests.support import create_df, measure_shuffle

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_shared_features_are_not_shuffled_once_per_type(spark, tmp_path):
    rows = [
        {"log_nu": str(n), "tlo_tx": f"t{n % 10}", "log_no": "a b c d"}
        for n in range(1000)
    ]
    streets_df = create_df(spark, "streets", rows)
    predictions_df, n_shuffled = measure_shuffle(
        lambda: predicted_types(streets_df, str(tmp_path))
    )
    assert predictions_df.dropna().count() == len(rows)
    assert n_shuffled < 8 * len(rows)


def test_common_and_rare_feature_scores_combine_across_type_blocks(spark, tmp_path):
    rng = random.Random(1)
    labels = [f"t{int(rng.triangular(0, 30, 0))}" for _ in range(300)]
    tokens = [rng.sample("abcdefghijklmnopqrstuvwxyz", 3) for _ in labels]
    rows = [
        {"log_nu": str(n), "log_no": " ".join(name)} for n, name in enumerate(tokens)
    ]
    labelled = [(str(n), label) for n, label in enumerate(labels)]
    labelled = create_df(spark, "log_nu string, known_type string", labelled)
    features_df = extract_street_features(create_df(spark, "streets", rows))
    model = TypeModel.train(labelled, features_df, str(tmp_path))
    predictions = model.predict(labelled, features_df, broadcast_rows=30).collect()

    counts = Counter(
        (feature, label)
        for name, label in zip(tokens, labels)
        for feature in [*name, 0, 1]
    )
    priors = {label: n / len(labels) for label, n in Counter(labels).items()}
    assert len(predictions) == len(labels)
    for row in predictions:
        features = [*tokens[int(row.log_nu)], 0, 1]
        scores = {
            label: prior
            * math.prod(
                1 + counts[f, label] / (SMOOTHING_STREETS * prior) for f in features
            )
            for label, prior in priors.items()
        }
        assert scores[row.predicted_type] == pytest.approx(max(scores.values()))
        assert row.confidence == pytest.approx(
            max(scores.values()) / sum(scores.values())
        )
