"""Test the array helpers shared by all text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from streetbook.llm.text.batches import iter_slices
from streetbook.llm.text.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.corpora import bare_words

TEXTS_STRATEGY = st.lists(
    st.text("aAb1é漢 \n.\x00", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, window_size):
    tokenized = TokenizedTexts(pa.array(["cut off", *texts])[1:], ALPHANUMERIC)
    expected = [
        " ".join(words[start : start + window_size])
        for words in map(bare_words, texts)
        for start in range(len(words) - window_size + 1)
    ]
    starts, hashes = tokenized.windows(window_size)
    assert tokenized.counts.tolist() == [len(bare_words(text)) for text in texts]
    assert (
        tokenized.spelled(starts, window_size).to_pylist() if len(starts) else []
    ) == expected
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_hash_covers_all_bytes_of_long_words():
    texts = [
        "a" * length + suffix for length in range(40) for suffix in ("b", "c", "ba")
    ]
    texts += ["x" * 8 + "a" * 8 + "b" * 8, "x" * 8 + "b" * 8 + "a" * 8]
    assert len(np.unique(TokenizedTexts(pa.array(texts), ALPHANUMERIC).hashes)) == len(
        texts
    )


def test_slices_respect_max_bytes_and_preserve_all_rows():
    texts = pa.array(["x" * length for length in (5, 900, 0, 40, 40, 40, 40, 3)])
    batches = list(iter_slices(texts, max_bytes=100))
    assert pa.concat_arrays(batches) == texts
    assert all(batch.nbytes <= 100 or len(batch) == 1 for batch in batches)
    assert list(iter_slices(texts[:0])) == []
