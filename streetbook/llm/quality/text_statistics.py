"""Document-level text counts and the quality metrics derived from them."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from streetbook.llm.text.arrays import (
    combine_hashes,
    count_flags_by_segment,
    count_within_groups,
    ranges_to_mask,
    factorize,
    span_hashes,
)
from streetbook.llm.text.batches import apply_arrow_udf, sanitize_text
from streetbook.llm.text.words import CASE_SENSITIVE, TokenizedTexts

_REPEAT_WINDOW = 5
_SHORT_WORD_BYTES = 3
_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_COUNT_FIELDS = (
    *("n_words", "word_chars", "n_short_words", "n_sentences", *_COUNTED_BYTES),
    *("n_distinct_words", "n_top_word", "n_repeat_words", "n_lines", "n_dup_lines"),
)

# Metric name -> (numerator field, denominator field).
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "sentences_per_word": ("n_sentences", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the full ``text``. All counts are zero for null input.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in any 5-gram that occurs more than once, and ``n_top_word``
    is the count of the most frequent word. Words and lines are compared by 64-bit hash.
    """
    return apply_arrow_udf(
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in _COUNT_FIELDS),
        sanitize_text(text),
    )


def compute_text_metrics(counts: Column) -> dict[str, Column]:
    """Derive word count and ratios from a :func:`text_counts` struct. Undefined ratios are zero."""
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def _compute_text_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts, CASE_SENSITIVE)
    raw = words.raw.tobytes()
    lengths = words.ends - words.starts

    def count_bytes(byte_set: bytes) -> np.ndarray:
        table = np.bincount(np.frombuffer(byte_set, np.uint8), minlength=256).astype(
            bool
        )
        return count_flags_by_segment(
            np.frombuffer(raw.translate(table), bool), words.byte_bounds
        )

    word_bytes = np.bincount(words.owners, lengths, len(texts)).astype(np.int64)
    ends_sentence = np.isin(words.raw[words.ends - 1], _SENTENCE_ENDS)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_bytes(_UTF8_CONTINUATIONS),
        "n_short_words": count_flags_by_segment(
            lengths <= _SHORT_WORD_BYTES, words.bounds
        ),
        "n_sentences": count_flags_by_segment(ends_sentence, words.bounds),
        **{name: count_bytes(byte_set) for name, byte_set in _COUNTED_BYTES.items()},
        **_count_repeats(words),
        **_count_lines(words),
    }


def _count_repeats(words: TokenizedTexts) -> dict[str, np.ndarray]:
    codes, unique_indices = factorize(combine_hashes(words.hashes, words.owners))
    n_top_word = np.zeros_like(words.counts)
    np.maximum.at(n_top_word, words.owners[unique_indices], np.bincount(codes))

    ngram_starts, ngram_hashes = words.windows(_REPEAT_WINDOW)
    repeat_starts = ngram_starts[
        count_within_groups(words.owners[ngram_starts], ngram_hashes) > 1
    ]
    in_repeat = ranges_to_mask(
        repeat_starts, repeat_starts + _REPEAT_WINDOW, len(words)
    )
    return {
        "n_distinct_words": np.bincount(
            words.owners[unique_indices], minlength=len(words.counts)
        ),
        "n_top_word": n_top_word,
        "n_repeat_words": count_flags_by_segment(in_repeat, words.bounds),
    }


def _count_lines(words: TokenizedTexts) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(words.raw == ord("\n"))
    has_word = np.diff(np.searchsorted(words.starts, newlines)) > 0
    starts = newlines[:-1][has_word] + 1
    ends = newlines[1:][has_word]
    text_ids = np.searchsorted(words.byte_bounds, starts) - 1
    _, unique_indices = factorize(
        combine_hashes(span_hashes(words.raw, starts, ends), text_ids)
    )
    n_lines = np.bincount(text_ids, minlength=len(words.counts))
    n_distinct = np.bincount(text_ids[unique_indices], minlength=len(words.counts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
