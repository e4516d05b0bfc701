"""Test language identification and mixture estimation on unseen texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from streetbook.llm.language.language_id import (
    identify_languages,
    infer_mixtures,
    filter_languages,
    train_language_profiles,
)
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    collect_sorted,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [
        (language, generate_prose(rng, 300, language))
        for language in [*SYLLABLES, *["aa"] * 9]
    ]
    invalid_rows = [(None, "qqq www"), ("dd", None), ("ee", "123")]
    return train_language_profiles(
        create_df(spark, LABELLED_SCHEMA, rows + invalid_rows)
    )


def test_identifies_languages_and_their_proportions(spark, profiles):
    rng = random.Random(2)
    mixtures = [{"aa": 3}, {"bb": 400}, {"cc": 40}, {"aa": 500, "bb": 100}]
    mixtures.append(dict.fromkeys(SYLLABLES, 300))
    doc_segments = [
        {language: generate_prose(rng, n, language) for language, n in mixture.items()}
        for mixture in mixtures
    ]
    texts = [" ".join(segments.values()) for segments in doc_segments]

    assert profiles.languages == ("aa", "bb", "cc")
    for segments, row in zip(
        doc_segments,
        collect_sorted(identify_languages(create_documents_df(spark, texts), profiles)),
    ):
        expected = {
            k: len(text.encode()) / len(row["text"].encode())
            for k, text in segments.items()
        }
        assert dict(row["shares"]) == pytest.approx(expected, abs=0.03)
        assert row["lang_pred"] == max(expected, key=expected.get)
        assert row["score"] == dict(row["shares"])[row["lang_pred"]]


def test_additional_language_requires_likelihood_gain_above_penalty():
    log_likelihoods = np.array([[0.0, -20, -20]] * 9 + [[-12, 0, -20]])
    low_penalty_shares, _ = infer_mixtures(log_likelihoods, np.array([10]), penalty=4)
    high_penalty_shares, _ = infer_mixtures(log_likelihoods, np.array([10]), penalty=9)
    assert low_penalty_shares[0] == pytest.approx([0.9, 0.1, 0], abs=1e-3)
    assert high_penalty_shares[0] == pytest.approx([1, 0, 0])


def test_em_matches_grid_search_optimum():
    log_likelihoods = np.random.default_rng(3).normal(0, 4, (60, 2)) + [1.5, 0]
    [[share, _]], _ = infer_mixtures(log_likelihoods, np.array([60]), penalty=0)
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(
        np.exp(log_likelihoods) @ np.stack([grid, 1 - grid])
    ).sum(axis=0)
    assert share == pytest.approx(grid[grid_log_likelihoods.argmax()], abs=0.005)


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark, profiles):
    docs_df = create_documents_df(spark, [*make_edge_case_texts(), "€ 🏠 …"])
    conflicting_df = with_conflicting_columns(
        docs_df.union(docs_df), "score", "fields", "lang"
    )
    predictions = collect_sorted(identify_languages(conflicting_df, profiles))
    assert predictions[0::2] == predictions[1::2]
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (profiles.languages if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter
        assert row["fields"] == row["lang"] == "mine"
    assert predictions[-3]["lang_pred"] == "aa"


def test_rejects_unknown_unwanted_and_evenly_mixed_languages(spark, profiles):
    rng = random.Random(4)
    texts = [
        generate_prose(rng, 30),
        generate_prose(rng, 30, "bb"),
        "χθες βράδυ φάγαμε ψωμί " * 9,
        None,
        "42",
    ]
    texts.append(" ".join(generate_prose(rng, 100, language) for language in SYLLABLES))
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "language", "score"
    )
    assert (
        collect_sorted(filter_languages(docs_df, profiles))
        == collect_sorted(docs_df)[:2]
    )
    assert (
        collect_sorted(filter_languages(docs_df, profiles, wanted=["bb"]))
        == collect_sorted(docs_df)[1:2]
    )


def test_handles_ties_empty_tables_and_language_limit(spark, profiles):
    same_text_df = create_df(spark, LABELLED_SCHEMA, [("y", "kata"), ("x", "kata")])
    tied_row = identify_languages(
        create_documents_df(spark, ["kata"]), train_language_profiles(same_text_df)
    ).first()
    assert (tied_row.lang_pred, tied_row.score) == ("x", pytest.approx(0.5, abs=0.01))
    empty_profiles = train_language_profiles(same_text_df.limit(0))
    assert identify_languages(
        create_documents_df(spark, ["kata"]), empty_profiles
    ).first()[2:] == ("und", 0, {})
    assert identify_languages(create_documents_df(spark, []), profiles).collect() == []
    with pytest.raises(ValueError, match="more than 1"):
        train_language_profiles(same_text_df, max_languages=1)
