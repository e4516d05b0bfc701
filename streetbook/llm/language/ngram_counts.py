"""Count all n-grams in a corpus and look up the counts for each document's n-grams.

The corpus is split into blocks of a few megabytes of text. Each block sends its distinct n-grams
and their partial training counts to shards partitioned by hash range. Each shard sums the counts
and returns the totals to each block in request order, so no count table is broadcast or pruned.
An n-gram is sent once per block regardless of its frequency, which avoids hot keys, and is shuffled
as an array element rather than as a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetbook.llm.text.arrays import (
    sizes_to_offsets,
    combine_hashes,
    factorize,
    find_run_offsets,
    sort_hashes,
    scatter_run_values,
)
from streetbook.llm.text.batches import (
    limit_arrow_batch_size,
    build_list_array,
    iter_slices,
)
from streetbook.llm.text.words import LOWER_CASED, TokenizedTexts
from streetbook.sources.scratch import materialize

_START, _END = np.uint64(0), np.uint64(1)
_TOKENS_PER_SHARD = 500_000


class TokenBlock:
    """A block of documents as 64-bit token hashes, with an end token after each document."""

    def __init__(self, row: Mapping[str, pa.Array | pa.ChunkedArray]) -> None:
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.trains = row["trains"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.firsts = sizes_to_offsets(self.lengths)[:-1]
        self.owners = np.repeat(np.arange(len(self.lengths)), self.lengths)
        vocabulary = np.frombuffer(row["vocabulary"][0].as_buffer(), np.uint64)
        self.tokens = vocabulary[
            _decompress_integers(row["tokens"][0].as_buffer(), len(self.owners))
        ]
        self._ngrams = {1: self.tokens}
        self._sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def ngrams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token, left-padding documents with start tokens."""
        if order not in self._ngrams:
            contexts = self.previous(self.ngrams(order - 1), _START)
            self._ngrams[order] = combine_hashes(contexts, self.tokens)
        return self._ngrams[order]

    def sorted_ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token positions sorted by n-gram and then document, and their n-gram hashes."""
        if order not in self._sorted:
            self._sorted[order] = sort_hashes(self.ngrams(order))
        return self._sorted[order]

    def own_counts(self, order: int) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        positions, ngrams = self.sorted_ngrams(order)
        run_offsets = find_run_offsets(ngrams, self.owners[positions])
        return scatter_run_values(np.diff(run_offsets), run_offsets, positions)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted


def build_token_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Materialize rows of ``doc_id``, ``text`` and ``trains`` as token blocks with unique ids."""
    limit_arrow_batch_size(documents.sparkSession)

    def split_into_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_build_block_row, iter_slices(batch, block_bytes))

    schema = (
        f"doc_ids array<{documents.schema['doc_id'].dataType.simpleString()}>, "
        "trains array<boolean>, lengths array<bigint>, vocabulary binary, tokens binary, "
        "n_tokens bigint, train_tokens bigint, train_documents bigint"
    )
    blocks = documents.mapInArrow(split_into_blocks, schema)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def count_ngrams(blocks: DataFrame, order: int, n_tokens: int) -> DataFrame:
    """Materialize the training counts of each block's n-grams of ``order`` for :func:`map_blocks`.

    The sum of ``n_distinct`` is the number of distinct n-grams in the training texts.
    """
    n_shards = max(math.ceil(n_tokens / _TOKENS_PER_SHARD), 2)

    def generate_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield _build_count_requests(
                    TokenBlock(batch.slice(row_index, 1)), order, n_shards
                )

    requests = blocks.mapInArrow(
        generate_requests,
        "block bigint, shard bigint, ngrams array<bigint>, counts array<int>",
    )
    shard_counts = requests.groupBy("shard").applyInArrow(
        _aggregate_shard_counts,
        "block bigint, shard bigint, totals array<bigint>, n_distinct bigint",
    )
    return materialize(shard_counts.withColumn("order", F.lit(order)))


def map_blocks(
    blocks: DataFrame,
    counts: DataFrame,
    func: Callable[[TokenBlock, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its per-token n-gram counts (one array per order)."""

    def apply_with_counts(row: pa.Table, shard_counts: pa.Table) -> pa.Table:
        block, counts_by_order = TokenBlock(row), []
        for order in sorted(shard_counts["order"].unique().to_pylist()):
            sorted_counts = shard_counts.filter(
                pc.equal(shard_counts["order"], order)
            ).sort_by("shard")
            totals = pc.list_flatten(sorted_counts["totals"]).to_numpy()
            positions, ngrams = block.sorted_ngrams(order)
            counts_by_order.append(
                scatter_run_values(totals, find_run_offsets(ngrams), positions)
            )
        return func(block, counts_by_order)

    cogrouped = blocks.groupBy("block").cogroup(counts.groupBy("block"))
    return cogrouped.applyInArrow(apply_with_counts, schema)


def _build_block_row(documents: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(documents["text"], LOWER_CASED)
    tokens = np.insert(words.hashes, words.bounds[1:], _END)
    token_ids, unique_indices = factorize(tokens)
    lengths = words.counts + 1
    is_training = documents["trains"].to_numpy(zero_copy_only=False)
    list_offsets = np.array([0, len(documents)])
    return pa.record_batch(
        {
            "doc_ids": build_list_array(list_offsets, documents["doc_id"]),
            "trains": build_list_array(list_offsets, is_training),
            "lengths": build_list_array(list_offsets, lengths),
            "vocabulary": [tokens[unique_indices].tobytes()],
            "tokens": [_compress_integers(token_ids)],
            "n_tokens": [len(tokens)],
            "train_tokens": [lengths[is_training].sum()],
            "train_documents": [is_training.sum()],
        }
    )


def _build_count_requests(
    block: TokenBlock, order: int, n_shards: int
) -> pa.RecordBatch:
    positions, sorted_hashes = block.sorted_ngrams(order)
    run_offsets = find_run_offsets(sorted_hashes)
    ngrams = sorted_hashes[run_offsets[:-1]]
    counts = np.diff(
        sizes_to_offsets(np.repeat(block.trains, block.lengths)[positions])[run_offsets]
    )
    ngram_shards = (ngrams >> 32) * np.uint64(n_shards) >> 32
    shard_offsets = find_run_offsets(ngram_shards)
    shards = ngram_shards[shard_offsets[:-1]]
    return pa.record_batch(
        {
            "block": np.full(len(shards), block.number),
            "shard": shards.view(np.int64),
            "ngrams": build_list_array(shard_offsets, ngrams.view(np.int64)),
            "counts": build_list_array(shard_offsets, counts.astype(np.int32)),
        }
    )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    ngrams = pc.list_flatten(questions["ngrams"]).to_numpy().view(np.uint64)
    positions, sorted_hashes = sort_hashes(ngrams)
    run_offsets = find_run_offsets(sorted_hashes)
    totals = np.diff(
        sizes_to_offsets(pc.list_flatten(questions["counts"]).to_numpy()[positions])[
            run_offsets
        ]
    )
    list_offsets = sizes_to_offsets(
        pc.list_value_length(questions["ngrams"]).to_numpy()
    )
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "totals": build_list_array(
                list_offsets, scatter_run_values(totals, run_offsets, positions)
            ),
            "n_distinct": np.count_nonzero(totals) * (np.arange(len(questions)) == 0),
        }
    )


def _compress_integers(values: np.ndarray) -> bytes:
    """Split small integers into byte planes and compress them with zstd."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress_integers(compressed: pa.Buffer, length: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(compressed, 4 * length, "zstd"), np.uint8
    ).reshape(4, -1)
    return np.frombuffer(planes.T.tobytes(), "<u4")
