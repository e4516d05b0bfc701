"""Test benchmark contamination detection against a brute-force reference, and its removal."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from streetbook.llm.overlap import decontamination
from streetbook.llm.overlap.decontamination import decontaminate, find_contamination
from streetbook.llm.text.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.corpora import (
    SCHEMAS,
    bare_words,
    create_documents_df,
    collect_sorted,
    make_edge_case_texts,
    with_conflicting_columns,
    words,
)
from tests.support import create_df


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, int, list[str]]:
    item_ids_by_window: dict[tuple, set] = {}
    for item_id, item in items:
        item = bare_words(item)
        for start in range(max(len(item) - 9, 1) if item else 0):
            item_ids_by_window.setdefault(tuple(item[start : start + 10]), set()).add(
                item_id
            )
    doc_words = bare_words(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, item_ids_by_window)):
        for start in range(len(doc_words) - size + 1):
            if (window := tuple(doc_words[start : start + size])) in item_ids_by_window:
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids_by_window[window]
    return (
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 8000])
def test_single_and_multi_pass_match_brute_force(spark, max_index_bytes):
    rng = random.Random(1)
    passages = [words(rng, rng.randint(3, 25), "bb") for _ in range(30)]
    items = [(n, " ".join(passage)) for n, passage in enumerate(passages)]
    items += [
        (100, items[9][1]),
        items[9],
        (None, "same line"),
        (7, None),
        (8, "?!"),
        (9, "X"),
    ]
    texts = make_edge_case_texts()
    for _ in range(120):
        sampled_passages = rng.sample(passages, rng.randint(0, 3))
        excerpts = [passage[rng.randint(0, 3) :] for passage in sampled_passages]
        doc_words = [
            word
            for excerpt in excerpts
            for word in excerpt + words(rng, rng.randint(0, 2))
        ]
        texts.append(rng.choice([" ", ", ", "\n"]).join(doc_words).title())
    # An item split across a document boundary must not match either document.
    texts += [" ".join(passages[0][:2]), " ".join(passages[0][2:9])]

    benchmark_df = create_df(spark, SCHEMAS["benchmark"], items)
    results = collect_sorted(
        find_contamination(
            create_documents_df(spark, texts), benchmark_df, 10, max_index_bytes
        )
    )
    actual = [(row["n_words"], row["n_hit"], row["items"]) for row in results]
    assert actual == [brute_force_contamination(text, items) for text in texts]
    for row in results:
        spans = (
            row["text"].encode()[span["start"] : span["end"]] for span in row["spans"]
        )
        assert sum(len(bare_words(span.decode())) for span in spans) == row["n_hit"]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", property(lambda self: np.zeros(len(self), np.uint64))
    )
    index = decontamination._build_window_index(
        pa.table({"item": ["1", "2"], "window": ["a b", "c d"]})
    )
    match_starts, _ = decontamination._find_window_matches(
        TokenizedTexts(pa.array(["a c D b"]), ALPHANUMERIC), 2, index
    )
    assert match_starts.tolist() == [1]


def test_removes_only_contaminated_documents_or_spans(spark):
    two_match_text = "É um: Two plus TWO? Four! — and two plus two"
    texts = [two_match_text, "two plus three", None, "", "two plus two"]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "leaks", "spans", "n_hit"
    )
    docs_df = docs_df.union(docs_df)
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], [(1, "two plus two")])

    assert (
        collect_sorted(decontaminate(docs_df, benchmark_df))
        == collect_sorted(docs_df)[2:8]
    )
    cleaned_rows = collect_sorted(decontaminate(docs_df, benchmark_df, remove="spans"))
    assert [row["text"] for row in cleaned_rows[::2]] == [
        "É um: ? Four! — and ",
        *texts[1:4],
        "",
    ]
    assert cleaned_rows[2:8] == collect_sorted(docs_df)[2:8]
    assert collect_sorted(
        decontaminate(docs_df, benchmark_df.limit(0))
    ) == collect_sorted(docs_df)
    assert (
        find_contamination(docs_df, benchmark_df)
        .filter("leaks = 'mine' AND n_hit = 6")
        .count()
        == 2
    )
