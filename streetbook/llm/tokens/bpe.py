"""Encode texts as BPE token ids and decode them, without a shuffle.

Each task streams its texts in chunks through a single encoder or decoder, so working memory is
independent of text and word length. Results match the ``tokenizers`` library, except for recently
added characters where the Unicode tables differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetbook.llm.text.arrays import sizes_to_offsets
from streetbook.llm.text.batches import (
    apply_arrow_udf,
    build_list_array,
    sanitize_text,
    with_struct_fields,
)
from streetbook.llm.tokens.bpe_transducers import Decoder, Encoder
from streetbook.llm.tokens.bpe_vocabulary import Vocabulary, parse_vocabulary

_FRAGMENT_LENGTH = 1 << 15


def read_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a tokenizer JSON file. Tasks use a broadcast copy, not the file."""
    return parse_vocabulary(Path(path).read_text("utf-8"))


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` for each full ``text``. Null or empty texts produce an empty array.

    No special tokens are added, but any that appear literally in a text are encoded as their ids.
    If ``decoded`` is true, the same pass also adds that column as :func:`decode_tokens` would.
    Merges of equal rank are applied leftmost first. All rows are preserved, including duplicates,
    and existing columns with these names are overwritten. Empty input produces empty output.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary, vocabulary.decodes_bytes)

    def encode_batch(texts: pa.StringArray) -> dict:
        packed = (
            b"".join(_feed_fragments(encoder.feed, text)) for text in texts.to_pylist()
        )
        ids = [np.frombuffer(row, np.int32) for row in packed]
        columns = {
            "token_ids": build_list_array(
                sizes_to_offsets([len(row) for row in ids]), np.concatenate(ids)
            )
        }
        if decoded:
            columns["decoded"] = [
                "".join(_feed_fragments(decoder.feed, row)) for row in ids
            ]
        return columns

    schema = "token_ids array<int>" + ", decoded string" * decoded
    return with_struct_fields(
        documents, apply_arrow_udf(encode_batch, schema, sanitize_text("text"))
    )


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, as_text: bool = False
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, including special tokens.

    If the tokenizer file defines no decoder, the output is the token strings joined by spaces; set
    ``as_text`` to get the normalised text instead. Null and unknown ids are skipped, and a null
    array is treated as empty. All rows are preserved, and any ``decoded`` column is overwritten.
    """
    decoder = Decoder(vocabulary, as_text or vocabulary.decodes_bytes)

    def decode_batch(id_lists: pa.ListArray) -> dict:
        ids = (row.values.fill_null(-1).to_numpy() for row in id_lists)
        return {"decoded": ["".join(_feed_fragments(decoder.feed, row)) for row in ids]}

    token_ids = F.coalesce("token_ids", F.array()).cast("array<bigint>")
    return with_struct_fields(
        df, apply_arrow_udf(decode_batch, "decoded string", token_ids)
    )


def _feed_fragments(feed: Callable[[Any, bool], Any], sequence: Sequence) -> Iterator:
    for start in range(0, len(sequence), _FRAGMENT_LENGTH):
        end = start + _FRAGMENT_LENGTH
        yield feed(sequence[start:end], end >= len(sequence))
