"""Streaming BPE encoder and decoder that convert between text and token ids in constant memory."""

from __future__ import annotations

import codecs
import unicodedata
from array import array
from itertools import pairwise, repeat

import numpy as np
import regex

from streetbook.llm.tokens.bpe_vocabulary import Vocabulary

# Maximum lookahead, in characters, that the word patterns need to find a word boundary.
_PATTERN_CONTEXT = 4
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_CHARS = 32


class Encoder:
    """Incrementally encode text chunks of any size, emitting each token once it cannot change.

    Between chunks it buffers a possible special token prefix, the last character with its
    combining marks, a few characters of context for the word pattern, and the bytes of the current
    word that fall within the lookahead. Token ids are returned as packed 32-bit integers.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._words = regex.compile(vocabulary.word_pattern)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._longest_special = max(map(len, special_tokens), default=1)
        self._merger = _Merger(vocabulary)
        self._unsearched = self._unnormalized = self._unsplit = ""

    def feed(self, chunk: str, final: bool = False) -> bytes:
        """Encode ``chunk`` and return the stable ids. ``final`` flushes and resets the encoder."""
        text = self._unsearched + chunk
        stable_end = (
            len(text) if final else max(len(text) - self._longest_special + 1, 0)
        )
        ids, start = [], 0
        for match in self._specials.finditer(text):
            if match.start() >= stable_end:
                break
            ids.append(self._feed_plain(text[start : match.start()], final=True))
            ids.append(_pack_token_ids([self._vocabulary.special_ids[match[0]]]))
            start = match.end()
        ids.append(self._feed_plain(text[start:stable_end], final))
        self._unsearched = text[max(start, stable_end) :]
        return b"".join(ids)

    def held(self) -> int:
        """Return the total number of buffered characters and bytes."""
        buffers = (
            self._unsearched,
            self._unnormalized,
            self._unsplit,
            self._merger.pending,
        )
        return sum(map(len, buffers))

    def _feed_plain(self, text: str, final: bool) -> bytes:
        words, partial_word = self._split(self._normalize(text, final), final)
        continuation_ids = b""
        if words and self._merger.pending:
            continuation_ids = self._merger.feed(words.pop(0), ends_word=True)
        word_ids = b"".join(map(self._merger.__getitem__, words))
        return (
            continuation_ids
            + word_ids
            + self._merger.feed(partial_word, ends_word=False)
        )

    def _normalize(self, text: str, final: bool) -> str:
        if self._vocabulary.composes:
            text = unicodedata.normalize("NFC", self._unnormalized + text)
            stable_end = len(text) if final else max(len(text) - 1, 0)
            while 0 < stable_end < len(text) and unicodedata.combining(
                text[stable_end]
            ):
                stable_end -= 1
            text, self._unnormalized = text[:stable_end], text[stable_end:]
        # Tokenizers lowercase each character independently, so bypass the final-sigma rule.
        return text.replace("Σ", "σ").lower() if self._vocabulary.lower_cases else text

    def _split(self, text: str, final: bool) -> tuple[list[str], str]:
        """Split ``text`` into complete words and the prefix of a long word that may continue."""
        text, self._unsplit = self._unsplit + text, ""
        if final:
            return self._words.findall(text), ""
        words = []
        stable_end = max(len(text) - _PATTERN_CONTEXT, 0)
        for match in self._words.finditer(text):
            if match.end() > stable_end:
                split_at = max(match.start(), match.end() - _PATTERN_CONTEXT)
                self._unsplit = text[split_at:]
                return words, text[match.start() : split_at]
            words.append(match[0])
        self._unsplit = text[stable_end:]
        return words, ""


class Decoder:
    """Incrementally decode chunks of token ids, emitting characters once their bytes are complete.

    With ``as_text``, each token decodes to its bytes and the end-of-word suffix to a space.
    Otherwise the output is the vocabulary's token strings, separated by spaces. Null and unknown
    ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, as_text: bool) -> None:
        if as_text:
            suffix = vocabulary.word_end
            tokens = zip(vocabulary.contents, vocabulary.spellings)
            pieces = [
                data + b" " * bool(suffix and name.endswith(suffix))
                for data, name in tokens
            ]
        else:
            pieces = [f"{token} ".encode() for token in vocabulary.spellings]
        self._pieces = np.array(pieces, object)
        self._separates = bool(vocabulary.word_end) or not as_text
        self._separator = b""
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Decode ``ids`` into complete characters. ``final`` flushes and resets the decoder."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._pieces))]
        data = self._separator + b"".join(self._pieces[valid_ids].tolist())
        self._separator = b""
        if self._separates and data.endswith(b" "):
            data, self._separator = data[:-1], b"" if final else b" "
        return self._utf8.decode(data, final)


class _Merger(dict):
    """Apply BPE merges one word at a time. Dict lookups cache the ids of short, complete words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        # The last byte is also unstable, because it has a different id at the end of a word.
        self._in_doubt = vocabulary.lookahead + 1
        self._window = self._in_doubt + max(
            self._in_doubt, *map(len, vocabulary.contents)
        )
        self.pending = b""

    def __missing__(self, word: str) -> bytes:
        ids = self.feed(word, ends_word=True)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = ids
        return ids

    def feed(self, text: str, ends_word: bool) -> bytes:
        data = self.pending + text.encode()
        start = 0
        ids = []
        while len(data) - start > self._window:
            stable_end = start + self._window - self._in_doubt
            for token in self._merge(
                data[start : start + self._window], ends_word=False
            ):
                end = start + len(self._vocabulary.contents[token])
                if end > stable_end:
                    break
                ids.append(token)
                start = end
        self.pending = b"" if ends_word else data[start:]
        return _pack_token_ids(
            ids + self._merge(data[start:], ends_word) if ends_word else ids
        )

    def _merge(self, data: bytes, ends_word: bool) -> list[int]:
        """Repeatedly apply the lowest-rank merge, leftmost first, until none applies."""
        vocabulary = self._vocabulary
        get_rank = vocabulary.merge_ranks.get
        merged_ids = vocabulary.merged_ids
        no_merge_rank = len(merged_ids)
        tokens = [None, *map(vocabulary.byte_ids.__getitem__, data), None]
        if ends_word:
            tokens[-2] = vocabulary.last_byte_ids[data[-1]]
        ranks = list(map(get_rank, pairwise(tokens), repeat(no_merge_rank)))
        while (rank := min(ranks)) != no_merge_rank:
            index = ranks.index(rank)
            del tokens[index], ranks[index]
            tokens[index] = merged = merged_ids[rank]
            ranks[index - 1] = get_rank((tokens[index - 1], merged), no_merge_rank)
            ranks[index] = get_rank((merged, tokens[index + 1]), no_merge_rank)
        return tokens[1:-1]


def _pack_token_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
