"""Detect and remove benchmark contamination in training documents.

Word windows are extracted from the benchmark items in Spark and broadcast as a hash index. Every
window of every document is looked up in the index, and each match is verified against the actual
words. The documents are never shuffled.
"""

from __future__ import annotations

import math
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetbook.llm.text.arrays import (
    count_flags_by_segment,
    ranges_to_mask,
    expand_groups,
)
from streetbook.llm.text.batches import (
    ascii_lower,
    apply_arrow_udf,
    build_list_array,
    iter_slices,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from streetbook.llm.text.words import ALPHANUMERIC, TokenizedTexts
from streetbook.sources.scratch import materialize

WINDOW_WORDS = 10
MAX_INDEX_BYTES = 128 << 20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, items array<string>, spans {_SPANS_SCHEMA}"
)
# Index overhead per window, excluding its text and item id: hash, offsets and slots.
_ENTRY_OVERHEAD_BYTES = 48


class _WindowIndex(NamedTuple):
    """Distinct benchmark windows and their item ids, sorted by hash."""

    sizes: list[int]
    hashes: np.ndarray
    occupied: np.ndarray
    windows: pa.StringArray
    items: pa.ListArray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add columns describing how each document's full ``text`` overlaps the benchmark's ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of a ``benchmark`` item, or the whole item if it is shorter.
    The added columns are:

    - ``n_words``: the number of words in the document.
    - ``n_hit``: the number of words covered by a matching window.
    - ``spans``: runs of matched words, as ``start`` and ``end`` UTF-8 byte offsets.
    - ``items``: the distinct ``item_id`` values of the matching windows, sorted as strings.

    Null texts have no words. An item with a null id still matches but is omitted from ``items``.
    All rows are preserved, including duplicates, and existing columns with these four names are
    overwritten. Empty input gives empty output, and an empty benchmark matches nothing.

    The index size is estimated before it is collected. An index larger than ``max_index_bytes`` is
    split into shards of that size, each of which requires a pass over the corpus.
    """
    result_col = unique_column_name(documents, "leaks")
    scanned = _scan_for_contamination(
        documents,
        result_col,
        _extract_benchmark_windows(benchmark, window_words),
        max_index_bytes,
    )
    return with_struct_fields(scanned, F.col(result_col)).drop(result_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove the overlap detected by :func:`find_contamination`, returning only the input columns.

    Depending on ``remove``, either drop contaminated rows, or remove only the matching spans from
    ``text`` and leave the other columns unchanged. All other rows are preserved, including those
    with a null text.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}")
    result_col = unique_column_name(documents, "leaks")
    scanned = _scan_for_contamination(
        documents,
        result_col,
        _extract_benchmark_windows(benchmark, window_words),
        max_index_bytes,
    )
    spans = F.col(result_col)["spans"]
    if remove == "documents":
        return scanned.filter(F.size(spans) == 0).drop(result_col)
    text = F.when(
        F.size(spans) > 0, _remove_spans(sanitize_text("text"), spans)
    ).otherwise(F.col("text"))
    return scanned.withColumn("text", text).drop(result_col)


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_clean_parts(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
        ends = F.array_append(spans["start"], F.length(text_bytes).cast("bigint"))
        parts = F.zip_with(
            starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
        )
        return F.array_join(parts.cast("array<string>"), "")

    # Bind the bytes to a lambda argument so the cast is evaluated once rather than once per span.
    return F.transform(F.array(text.cast("binary")), concat_clean_parts)[0]


def _extract_benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    words = F.regexp_extract_all(ascii_lower(sanitize_text("text")), F.lit(_WORD), 0)
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), words.alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, size), " ")
    )
    exploded = items.select("item", F.explode(windows).alias("window"))
    return exploded.filter(F.col("window") != "").distinct()


def _scan_for_contamination(
    documents: DataFrame, result_col: str, windows: DataFrame, max_index_bytes: int
) -> DataFrame:
    entry_bytes = (
        F.octet_length(F.concat_ws("", "window", "item")) + _ENTRY_OVERHEAD_BYTES
    )
    n_shards = math.ceil(
        (windows.agg(F.sum(entry_bytes)).first()[0] or 1) / max_index_bytes
    )

    empty_result = F.struct(
        F.array().cast("array<string>").alias("items"),
        F.array().cast(_SPANS_SCHEMA).alias("spans"),
    )
    documents = documents.withColumn(result_col, empty_result)
    for shard in range(n_shards):
        if shard:
            documents = materialize(documents)
        entries = windows.filter(
            F.pmod(F.xxhash64("window", "item"), F.lit(n_shards)) == shard
        )
        documents = documents.withColumn(
            result_col, _accumulate_contamination(F.col(result_col), entries)
        )
    return documents


def _accumulate_contamination(prior_result: Column, entries: DataFrame) -> Column:
    broadcast_index = entries.sparkSession.sparkContext.broadcast(
        tuple(_build_window_index(entries.toArrow()))
    )

    def scan_batch(
        texts: pa.StringArray, prior_items: pa.ListArray, prior_spans: pa.ListArray
    ) -> dict:
        index = _WindowIndex(*broadcast_index.value)
        words = TokenizedTexts(texts, ALPHANUMERIC)
        match_mask = _spans_to_word_mask(words, prior_spans)
        matches = [(np.arange(len(texts)), prior_items)]
        for size in index.sizes:
            starts, window_ids = _find_window_matches(words, size, index)
            match_mask |= ranges_to_mask(starts, starts + size, len(words))
            text_indices, window_ids = np.unique(
                [words.owners[starts], window_ids], axis=1
            )
            matches.append((text_indices, index.items.take(window_ids)))
        return {
            "n_words": words.counts,
            "n_hit": count_flags_by_segment(match_mask, words.bounds),
            "items": _group_items_by_text(matches, len(texts)),
            "spans": _word_mask_to_spans(words, match_mask),
        }

    return apply_arrow_udf(
        scan_batch,
        _CONTAMINATION_SCHEMA,
        sanitize_text("text"),
        prior_result["items"],
        prior_result["spans"],
    )


def _build_window_index(entries: pa.Table) -> _WindowIndex:
    grouped = entries.group_by("window").aggregate([("item", "list")])
    windows, items = (
        grouped[name].combine_chunks() for name in ("window", "item_list")
    )
    sizes = pc.count_substring(windows, " ").to_numpy() + 1
    hashes = np.zeros(len(windows), np.uint64)
    for size in np.unique(sizes):
        batches = iter_slices(windows.filter(sizes == size))
        batch_hashes = [
            TokenizedTexts(batch, ALPHANUMERIC).windows(size)[1] for batch in batches
        ]
        hashes[sizes == size] = np.concatenate(batch_hashes)

    occupied = np.zeros(16 << len(hashes).bit_length(), bool)
    occupied[_slots(hashes, occupied)] = True
    order = np.argsort(hashes)
    return _WindowIndex(
        np.unique(sizes).tolist(),
        hashes[order],
        occupied,
        windows.take(order),
        items.take(order),
    )


def _slots(hashes: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(occupied) - 1)


def _find_window_matches(
    words: TokenizedTexts, size: int, index: _WindowIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word offset and ``index`` position of each ``size``-word match."""
    starts, hashes = words.windows(size)
    is_candidate = index.occupied[_slots(hashes, index.occupied)]
    starts = starts[is_candidate]
    hashes = hashes[is_candidate]
    lower_bounds = np.searchsorted(index.hashes, hashes)
    hits, offsets = expand_groups(
        np.searchsorted(index.hashes, hashes, "right") - lower_bounds
    )
    starts = starts[hits]
    window_ids = lower_bounds[hits] + offsets
    if not len(hits):
        return starts, window_ids
    is_equal = pc.equal(words.spelled(starts, size), index.windows.take(window_ids))
    is_verified = is_equal.to_numpy(zero_copy_only=False)
    return starts[is_verified], window_ids[is_verified]


def _group_items_by_text(
    matches: list[tuple[np.ndarray, pa.ListArray]], n_texts: int
) -> pa.ListArray:
    pairs = pa.concat_tables(
        pa.table(
            {
                "text": np.repeat(text_indices, items.value_lengths()),
                "item": items.flatten(),
            }
        )
        for text_indices, items in matches
    )
    distinct = (
        pairs.drop_null().group_by(["text", "item"], use_threads=False).aggregate([])
    )
    distinct = distinct.sort_by([("text", "ascending"), ("item", "ascending")])
    offsets = np.searchsorted(distinct["text"].to_numpy(), np.arange(n_texts + 1))
    return build_list_array(offsets, distinct["item"].combine_chunks())


def _word_mask_to_spans(words: TokenizedTexts, mask: np.ndarray) -> pa.ListArray:
    positions = np.flatnonzero(mask)
    # Adding the text index leaves a gap between texts, so a span never crosses a text boundary.
    gapped_positions = positions + words.owners[positions]
    first_words = positions[np.diff(gapped_positions, prepend=-2) > 1]
    last_words = positions[np.diff(gapped_positions, append=np.iinfo(np.int64).max) > 1]
    text_starts = words.byte_bounds[words.owners[first_words]] + 1
    offsets = [
        words.starts[first_words] - text_starts,
        words.ends[last_words] - text_starts,
    ]
    spans = pa.StructArray.from_arrays(offsets, ["start", "end"])
    return build_list_array(np.searchsorted(first_words, words.bounds), spans)


def _spans_to_word_mask(words: TokenizedTexts, spans: pa.ListArray) -> np.ndarray:
    text_starts = np.repeat(words.byte_bounds[:-1] + 1, spans.value_lengths())
    starts, ends = (
        np.searchsorted(words.starts, text_starts + offsets.to_numpy())
        for offsets in spans.flatten().flatten()
    )
    return ranges_to_mask(starts, ends, len(words))
