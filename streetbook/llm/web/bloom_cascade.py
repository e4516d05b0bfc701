"""Exact set membership as a column expression, using a Bloom filter cascade.

The first filter stores the listed keys, the second the unlisted keys that pass the first, the third
the listed keys that pass the second, and so on until no false positives remain (Larisch et al.,
IEEE S&P 2017). A key is listed if the first filter to reject it stores unlisted keys. The result is
exact for every key the cascade was built over, and costs a few bytes per listed key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetbook.sources.scratch import materialize, temporary_tables

# Enough for roughly ten million listed keys.
MAX_CASCADE_BYTES = 32 << 20

# Few keys remain after the first filter, so minimizing passes matters more than saving bits.
_LATER_LEVEL_FALSE_POSITIVE_RATE = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade, with its bit array stored as 64-bit ``words``."""

    level: int
    n_hashes: int
    words: tuple[int, ...]

    def might_contain(self, key: Column) -> Column:
        # One string that is constant-folded into an array is far cheaper than a literal per word.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(hash_index: Column) -> Column:
            bit = _bit_index(key, self.level, hash_index, len(self.words))
            return F.getbit(F.get(words, F.shiftright(bit, 6)), bit % 64) == 1

        return F.forall(F.lit(list(range(self.n_hashes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately store listed and unlisted keys."""

    filters: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test whether ``key`` is listed. Null gives false; unseen keys may be false positives."""
        is_listed = F.when(key.isNull(), False)
        for bloom in self.filters:
            is_listed = is_listed.when(~bloom.might_contain(key), bloom.level % 2 == 1)
        return is_listed.otherwise(len(self.filters) % 2 == 1)


def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that separates each ``key`` in ``listed`` from the rest of ``universe``.

    Duplicate keys are allowed and null keys are ignored. The universe is scanned twice and never
    shuffled: the first filter is sized to produce about as many false positives as there are listed
    keys. Each filter's size is checked before its bits are collected, and ``ValueError`` is raised
    if the cascade would exceed ``max_bytes``.
    """
    listed = listed.select("key", F.lit(True).alias("listed")).dropna()
    keys = listed.union(universe.select("key", F.lit(False)).dropna())
    n_level_keys, n_keys = keys.agg(
        F.count_if("listed"), F.approx_count_distinct("key")
    ).first()
    level_keys = listed
    error_rate = min(0.5, n_level_keys / max(n_keys, 1))

    filters: list[BloomFilter] = []
    with temporary_tables(keys.sparkSession):
        while n_level_keys:
            n_hashes = math.ceil(-math.log2(error_rate))
            n_words = math.ceil(n_level_keys * n_hashes / math.log(2) / 64)
            if 8 * (n_words + sum(len(bloom.words) for bloom in filters)) > max_bytes:
                raise ValueError(
                    f"the list needs a cascade of more than {max_bytes} bytes"
                )
            filters.append(_build_filter(level_keys, len(filters), n_hashes, n_words))

            keys = keys.filter(filters[-1].might_contain(F.col("key")))
            if len(filters) == 1:
                keys = materialize(
                    keys.groupBy("key").agg(F.max("listed").alias("listed"))
                )
            level_keys = keys.filter(F.col("listed") == (len(filters) % 2 == 0))
            n_level_keys, error_rate = (
                level_keys.count(),
                _LATER_LEVEL_FALSE_POSITIVE_RATE,
            )
    return BloomCascade(tuple(filters))


def _build_filter(
    keys: DataFrame, level: int, n_hashes: int, n_words: int
) -> BloomFilter:
    hashes = keys.select(
        "key", F.explode(F.lit(list(range(n_hashes)))).alias("hash_no")
    )
    bits = hashes.select(
        _bit_index(F.col("key"), level, F.col("hash_no"), n_words).alias("bit")
    )
    set_words = bits.groupBy(F.shiftright("bit", 6)).agg(
        F.expr("bit_or(shiftleft(1L, bit % 64))")
    )
    words = [0] * n_words
    for position, word in set_words.collect():
        words[position] = word
    return BloomFilter(level, n_hashes, tuple(words))


def _bit_index(key: Column, level: int, hash_index: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), hash_index, key), F.lit(64 * n_words)).cast(
        "int"
    )
