"""Test streaming BPE encoding and decoding against the tokenizers library across chunk sizes."""

from __future__ import annotations

import json
import os
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streetbook.llm.tokens.bpe import decode_tokens, encode_texts, read_vocabulary
from streetbook.llm.tokens.bpe_transducers import Decoder, Encoder
from streetbook.llm.tokens.bpe_vocabulary import (
    parse_vocabulary,
    compute_lookahead_bytes,
)
from tests.llm.corpora import (
    create_documents_df,
    collect_sorted,
    make_edge_case_texts,
    with_conflicting_columns,
)

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aeBst rl'!.<|>1٣\n\t\x1c\x85\xa0\u2003ΣİßǄ漢🏠\u0301\u0327\u1100\u1161\u11a8",
    *(
        "'re",
        "'LL",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "     ",
        "the",
        "ation" * 70,
    ),
]


@cache
def tokenizers(name: str):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    vocabulary = read_vocabulary(path)
    decoder = Decoder(vocabulary, vocabulary.decodes_bytes)
    return vocabulary, Encoder(vocabulary), decoder, Tokenizer.from_file(path)


def load_tokenizer_config(name: str) -> dict:
    return json.loads(Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))


def feed_in_chunks(feed, sequence, chunk_size: int) -> list:
    outputs = [
        feed(sequence[start : start + chunk_size])
        for start in range(0, len(sequence), chunk_size)
    ]
    return [*outputs, feed(sequence[:0], final=True)]


def unpacked(chunks: list[bytes]) -> list[int]:
    return np.frombuffer(b"".join(chunks), np.int32).tolist()


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), st.integers(1, 40)
)
def test_encode_and_decode_match_reference_for_any_chunk_size(name, text, chunk_size):
    _, encoder, decoder, reference = tokenizers(name)
    ids = reference.encode(text, add_special_tokens=False).ids
    assert unpacked(feed_in_chunks(encoder.feed, text, chunk_size)) == ids
    for sequence in (ids, ids[::2]):
        decoded = "".join(
            feed_in_chunks(decoder.feed, np.array(sequence, int), chunk_size)
        )
        assert decoded == reference.decode(sequence, skip_special_tokens=False)


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
@pytest.mark.parametrize("letters", ["a", "etaoinshr", "!'.-", "é漢", " \n"])
def test_encoder_state_stays_bounded_for_very_long_word(name, letters):
    vocabulary, encoder, _, reference = tokenizers(name)
    text = "".join(random.Random(1).choices(letters, k=20_000))
    chunks = []
    for start in range(0, len(text), 97):
        chunks.append(encoder.feed(text[start : start + 97]))
        assert encoder.held() < 2 * vocabulary.lookahead + 30
    chunks.append(encoder.feed("", final=True))
    assert unpacked(chunks) == reference.encode(text, add_special_tokens=False).ids


def test_lookahead_covers_cascading_merges():
    # Later pairs merge first, so appending one letter changes every token in the word.
    letters = "abcdefghijklmnopqrstuvwxyz"
    pairs = list(pairwise(letters))[::-1]
    config = load_tokenizer_config(BYTE_LEVEL) | {"added_tokens": []}
    tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    tokens += map("".join, pairs)
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": pairs,
    }
    vocabulary = parse_vocabulary(json.dumps(config))
    reference = Tokenizer.from_str(json.dumps(config))

    assert vocabulary.lookahead == 25
    text = "".join(letters[: 26 - n % 7] for n in range(200))
    assert (
        unpacked(feed_in_chunks(Encoder(vocabulary).feed, text, 1))
        == reference.encode(text).ids
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="normalizer"):
        parse_vocabulary(
            json.dumps(
                load_tokenizer_config(BYTE_LEVEL) | {"normalizer": {"type": "NFKC"}}
            )
        )
    with pytest.raises(ValueError, match="order of merges"):
        compute_lookahead_bytes([(2, 0, 3), (0, 1, 2)], [1, 1, 2, 3])


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark):
    vocabulary, _, _, reference = tokenizers(WORD_ENDS)
    docs_df = create_documents_df(spark, make_edge_case_texts())
    conflicting_df = with_conflicting_columns(
        docs_df.union(docs_df.limit(3)), "token_ids", "decoded", "fields"
    )
    encoded = collect_sorted(encode_texts(conflicting_df, vocabulary, decoded=True))
    assert len(encoded) == len(make_edge_case_texts()) + 3
    for row in encoded:
        assert (
            row["token_ids"]
            == reference.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == reference.decode(
            row["token_ids"], skip_special_tokens=False
        )
        assert row["fields"] == "mine"


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = tokenizers(BYTE_LEVEL)[0]
    decoded_df = decode_tokens(
        encode_texts(create_documents_df(spark, make_edge_case_texts()), vocabulary),
        vocabulary,
    )
    assert [row["decoded"] for row in collect_sorted(decoded_df)] == [
        text or "" for text in make_edge_case_texts()
    ]


def test_decoding_to_text_skips_null_and_unknown_ids(spark):
    vocabulary, _, _, reference = tokenizers(WORD_ENDS)
    ids = reference.encode("Olá,  Mundo 🏠", add_special_tokens=False).ids
    token_ids = F.when(F.col("id") == 0, F.lit([-1, *ids[:2], None, *ids[2:], 10**6]))
    df = spark.range(2).withColumn("token_ids", token_ids)
    df = decode_tokens(df, vocabulary, as_text=True)
    assert [row["decoded"] for row in collect_sorted(df, "id")] == [
        "olá , mundo 🏠",
        "",
    ]
