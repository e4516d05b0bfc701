"""Test text metrics, learned rules, the weak-label model and the scorer trained on its labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streetbook.llm.quality.decision_lists import learn_decision_list
from streetbook.llm.quality.quality_classifier import (
    score_quality,
    train_quality_scorer,
)
from streetbook.llm.quality.quality_rules import (
    apply_quality_rules,
    filter_by_quality_rules,
    learn_quality_rules,
)
from streetbook.llm.quality.weak_labels import fit_label_model
from tests.llm.corpora import (
    SCHEMAS,
    create_documents_df,
    collect_sorted,
    make_edge_case_texts,
    generate_prose,
    split_on_whitespace,
    with_conflicting_columns,
    words,
)
from tests.support import create_df

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text: str | None) -> tuple:
    tokens = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def generate_mixed_quality_corpus(n_texts: int, seed: int) -> list[str]:
    """Generate prose, deliberately corrupting every fourth text in one of three ways."""
    rng = random.Random(seed)
    corruptions = [" | ".join, "### ".join, lambda tokens: "!! ".join(tokens).upper()]
    sizes = [rng.randint(30, 200) for _ in range(n_texts)]
    return [
        generate_prose(rng, size) if n % 4 else corruptions[n % 3](words(rng, size))
        for n, size in enumerate(sizes)
    ]


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    parts = [*"aé#| \n\t\xa0", " a b ", "\n\n", "a a a a "]
    texts = make_edge_case_texts() + [
        "".join(rng.choices(parts, k=n)) for n in range(150)
    ]
    # Exactly 20% of the words repeat in the first text; one word fewer exceeds the threshold.
    texts += ["a b c d e " * 2 + " ".join(map(str, range(n))) for n in (40, 39)]
    empty_rules = learn_quality_rules(
        create_documents_df(spark, []), create_df(spark, SCHEMAS["labels"], [])
    )

    results = collect_sorted(
        apply_quality_rules(create_documents_df(spark, texts), empty_rules)
    )
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in results] == list(
        map(plain_counts, texts)
    )
    assert all(row["kept"] != row["base_failed"] for row in results)
    assert [row["kept"] for row in results[-2:]] == [True, False]


def test_decision_list_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(2)
    features = {name: rng.random(6000) for name in ("a", "b", "c", "noise")}
    true_labels = (features["a"] > 0.8) | (
        (features["b"] <= 0.3) & (features["c"] > 0.6)
    )
    rules = learn_decision_list(features, true_labels ^ (rng.random(6000) < 0.03)).rules

    covered = np.any([rule.holds(features) for rule in rules], axis=0)
    assert (covered == true_labels).mean() > 0.99
    assert sum(len(rule.conditions) for rule in rules) <= 5
    assert str(rules[0]).startswith(("a > 0.8", "a > 0.799"))


def test_learns_no_rules_from_ties_or_single_class():
    features = {"a": np.ones(30), "b": np.arange(30.0) // 2}
    assert learn_decision_list(features, np.arange(30) % 2 == 0).rules == ()
    assert learn_decision_list(features, np.zeros(30, bool)).rules == ()
    assert learn_decision_list(features, np.ones(30, bool)).rules == ()


def test_rules_reject_unseen_low_quality_texts_despite_dirty_labels_and_conflicting_columns(
    spark,
):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, generate_mixed_quality_corpus(400, 3)),
        "counts",
        "quality",
        "poor",
        "kept",
    )
    labels = [(n, int(n % 4 > 0), None) for n in range(200)] * 2
    labels += [
        (None, 0, 0),
        (201, None, 0),
        (1, 0, 0),
        *((n, 0, 0) for n in range(1000, 3000)),
    ]
    rules = learn_quality_rules(
        documents_df.union(documents_df),
        create_df(spark, SCHEMAS["labels"], labels),
        150,
    )

    results = collect_sorted(apply_quality_rules(documents_df, rules))
    assert [row["kept"] for row in results] == [n % 4 > 0 for n in range(400)]
    assert {row["rule"] for row in results} == {None, *map(str, rules.rules)}
    assert collect_sorted(filter_by_quality_rules(documents_df, rules)) == [
        r for r in collect_sorted(documents_df) if r["doc_id"] % 4
    ]


def test_em_recovers_labeller_accuracies_and_outperforms_majority_vote(spark):
    rng = np.random.default_rng(4)
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.65, "d": 0.6, "e": 0.55}
    votes = {
        name: true_labels
        * rng.choice([1, -1, 0], 20_000, p=[0.8 * accuracy, 0.8 * (1 - accuracy), 0.2])
        for name, accuracy in accuracies.items()
    }
    votes_df = spark.createDataFrame(pa.table({**votes, "truth": true_labels}))
    model = fit_label_model(votes_df.drop("truth"))

    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.class_shares == pytest.approx([0.3, 0.7], abs=0.02)
    is_correct = (model.posterior(F.struct(*votes)) > 0.5) == (F.col("truth") > 0)
    majority_is_correct = (sum(votes.values()) >= 0) == (true_labels > 0)
    assert votes_df.filter(is_correct).count() > 1.04 * majority_is_correct.sum()


@pytest.mark.parametrize("max_training_rows", [50_000, 150])
def test_scorer_classifies_unseen_texts_without_ground_truth(spark, max_training_rows):
    training_df = create_documents_df(spark, generate_mixed_quality_corpus(400, 5))
    scorer = train_quality_scorer(training_df, max_training_rows=max_training_rows)
    scored_rows = collect_sorted(
        score_quality(
            create_documents_df(spark, generate_mixed_quality_corpus(200, 6)), scorer
        )
    )
    assert scorer.label_model.n_documents == 400
    assert [row["kept"] for row in scored_rows] == [n % 4 > 0 for n in range(200)]


def test_scoring_handles_edge_case_texts_duplicates_and_conflicting_columns(spark):
    documents_df = create_documents_df(
        spark, generate_mixed_quality_corpus(100, 7) + make_edge_case_texts()
    )
    documents_df = with_conflicting_columns(
        documents_df.union(documents_df), "lot", "counts", "label", "score"
    )
    scored_rows = collect_sorted(
        score_quality(documents_df, train_quality_scorer(documents_df))
    )
    assert scored_rows[0::2] == scored_rows[1::2] and scored_rows[-1]["kept"]
    assert all(
        0 <= row["score"] <= bool(split_on_whitespace(row["text"]))
        for row in scored_rows
    )
    untrained_scorer = train_quality_scorer(documents_df.limit(0))
    assert (
        score_quality(create_documents_df(spark, ["a"]), untrained_scorer).first().score
        == 0.5
    )
