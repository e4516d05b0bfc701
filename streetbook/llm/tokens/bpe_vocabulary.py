"""Parse a byte-level BPE vocabulary from a tokenizer file and compute its merge lookahead."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

# The two pre-tokenization patterns that support streaming: with and without leading spaces.
_WORD_WITH_SPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SPLIT_BARE_WORDS = {
    "type": "Split",
    "pattern": {"Regex": _BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer settings and lookup tables. Lists are indexed by byte, merge rank or token id."""

    special_ids: dict[str, int]
    composes: bool
    lower_cases: bool
    word_pattern: str
    byte_ids: list[int]
    last_byte_ids: list[int]
    merge_ranks: dict[tuple[int, int], int]
    merged_ids: list[int]
    lookahead: int
    spellings: list[str]
    contents: list[bytes]
    word_end: str
    decodes_bytes: bool


def parse_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Parse a byte-level BPE tokenizer's JSON, raising ``ValueError`` on unsupported settings.

    Truncation, padding and the post-processor, which only adds special tokens, are ignored.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    _require_supported(
        model["type"] == "BPE" and not any(map(model.get, _MODEL_OPTIONS)), "model"
    )
    _require_supported(
        not any(token.get(key) for token in added_tokens for key in _TOKEN_OPTIONS),
        "added token",
    )
    decoder = (config.get("decoder") or {}).get("type")
    _require_supported(decoder in (None, "ByteLevel"), "decoder")
    pattern = _word_pattern(
        _get_stage_steps(config.get("pre_tokenizer"), "pretokenizers")
    )
    normalizers = [
        step["type"]
        for step in _get_stage_steps(config.get("normalizer"), "normalizers")
        if (step, pattern) != (_COLLAPSE_WHITESPACE, _BARE_WORD_PATTERN)
    ]
    _require_supported(
        normalizers in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"]), "normalizer"
    )

    ids = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    id_to_token = {token_id: token for token, token_id in (ids | special_ids).items()}
    tokens = [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)]
    byte_chars = _bytes_to_unicode()
    char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
    token_bytes = [
        (
            token.encode()
            if token in special_ids
            else bytes(map(char_to_byte.__getitem__, token.removesuffix(word_suffix)))
        )
        for token in tokens
    ]
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    return Vocabulary(
        special_ids=special_ids,
        composes="NFC" in normalizers,
        lower_cases="Lowercase" in normalizers,
        word_pattern=pattern,
        byte_ids=[ids[char] for char in byte_chars],
        last_byte_ids=[ids[char + word_suffix] for char in byte_chars],
        merge_ranks={
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        },
        merged_ids=[merged for *_, merged in merges],
        lookahead=compute_lookahead_bytes(merges, list(map(len, token_bytes))),
        spellings=tokens,
        contents=token_bytes,
        word_end=word_suffix,
        decodes_bytes=decoder is not None,
    )


def compute_lookahead_bytes(
    merges: Iterable[tuple[int, int, int]], lengths: Sequence[int]
) -> int:
    """Return how many trailing bytes of a word may be retokenized when more bytes are appended.

    ``merges`` holds ``(left, right, merged)`` tuples in rank order. Appending bytes first makes the
    last token unstable. If a merge's right token is unstable, so is its left token, along with any
    token that later merges build from it. Instability therefore propagates left by at most one
    token per merge, along a chain of increasing ranks, and is bounded by the longest such chain
    (Berglund and van der Merwe, NCMA 2023).
    """
    lookahead: dict[int, int] = defaultdict(int)
    used_ids: set[int] = set()
    for left, right, merged in merges:
        _require_supported(merged not in used_ids, "order of merges")
        used_ids.update((left, right))
        lookahead[left] = max(lookahead[left], lengths[left] + lookahead[right])
        lookahead[merged] = max(lookahead[merged], lookahead[left])
    return max(lookahead.values(), default=0)


def _get_stage_steps(
    stage: Mapping[str, Any] | None, key: str
) -> list[Mapping[str, Any]]:
    return [] if stage is None else stage.get(key, [stage])


def _word_pattern(steps: Sequence[Mapping[str, Any]]) -> str:
    *splits, last = steps or [{}]
    _require_supported(
        last.get("type") == "ByteLevel" and not last["add_prefix_space"],
        "pre-tokenizer",
    )
    use_regex = last.get("use_regex", True)
    _require_supported(
        splits == ([] if use_regex else [_SPLIT_BARE_WORDS]), "pre-tokenizer"
    )
    return _WORD_WITH_SPACE_PATTERN if use_regex else _BARE_WORD_PATTERN


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and not c.isspace() else next(fallback_chars)
        for c in characters
    ]


def _require_supported(supported: bool, component: str) -> None:
    if not supported:
        raise ValueError(f"the tokenizer has an unsupported {component}")
