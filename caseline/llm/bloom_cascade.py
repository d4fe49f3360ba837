"""Bloom filter cascade for exact set membership over a known universe of keys.

The first level encodes the member keys, the second the non-members that pass the first, the third
the members that pass the second, and so on until a level has no false positives
(Larisch et al., "CRLite", 2017). The filters are built with Spark aggregations, and the membership
test is a native Spark expression, so it needs neither a join nor a Python UDF.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    when,
    xxhash64,
)

from caseline.session import materialize

# Each level after the first has a false positive rate of 1 in 2^5.
_LATER_LEVEL_HASH_COUNT = 5


@dataclass(frozen=True)
class BloomFilter:
    """A single cascade level: a bit array of 64-bit ``words``, with its hash count and seed."""

    words: list[int]
    hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, capacity: int, num_hashes: int, seed: int
    ) -> BloomFilter:
        """Build a filter from at most ``capacity`` values of ``key``, sized to be half full."""
        num_words = math.ceil(capacity * num_hashes / math.log(2) / 64)
        # The aggregation returns at most one row per word of the filter.
        words_df = (
            keys_df.select(
                explode(_bit_positions(col("key"), num_words, num_hashes, seed)).alias(
                    "bit"
                )
            )
            .groupBy(shiftright("bit", 6))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        )
        words = dict(words_df.collect())
        return cls(
            [words.get(index, 0) for index in range(num_words)], num_hashes, seed
        )

    def passes(self, key: Column) -> Column:
        """Return true for all encoded keys, with about 1 in ``2 ** hashes`` false positives."""
        # Spark constant-folds this string, whereas a list would add one expression node per word.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")

        def is_set(bit: Column) -> Column:
            return (
                getbit(words[shiftright(bit, 6).cast("int")], (bit % 64).cast("int"))
                == 1
            )

        return forall(
            _bit_positions(key, len(self.words), self.hashes, self.seed), is_set
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately encode member keys and false positives."""

    levels: list[BloomFilter]

    @classmethod
    def of(cls, members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
        """Build the cascade from two DataFrames with a non-null ``key``. Duplicates are allowed.

        The first level is sized to produce fewer false positives than there are members. Only
        keys that pass it are shuffled, and the cascade uses about
        ``1.44 * log2(universe / members) + 6`` bits per member key.
        """
        num_keys = members_df.count()
        if not num_keys:
            return cls([])
        num_hashes = math.ceil(math.log2(max(universe_df.count() / num_keys, 1))) + 1
        levels = [BloomFilter.of(members_df, num_keys, num_hashes, seed=0)]
        key = col("key")
        positives_df = universe_df.filter(levels[0].passes(key)).select(
            key, lit(False).alias("listed")
        )
        combined_df = positives_df.union(members_df.select(key, lit(True)))
        candidates_df = combined_df.groupBy(key).agg(F.max("listed").alias("listed"))
        candidates_df = materialize(candidates_df, "cascade-keys")
        while True:
            false_positives_df = candidates_df.filter(
                col("listed") == _encodes_listed(len(levels))
            )
            num_keys = false_positives_df.count()
            if not num_keys:
                return cls(levels)
            levels.append(
                BloomFilter.of(
                    false_positives_df,
                    num_keys,
                    _LATER_LEVEL_HASH_COUNT,
                    seed=len(levels),
                )
            )
            candidates_df = candidates_df.filter(levels[-1].passes(key))

    def contains(self, key: Column) -> Column:
        """Test membership of a key from the universe, based on the first level that rejects it."""
        is_member = when(key.isNull(), False)
        for index, level in enumerate(self.levels):
            is_member = is_member.when(~level.passes(key), not _encodes_listed(index))
        return is_member.otherwise(not _encodes_listed(len(self.levels)))


def _encodes_listed(level: int) -> bool:
    return level % 2 == 0


def _bit_positions(key: Column, num_words: int, num_hashes: int, seed: int) -> Column:
    def hash_to_bit(hash_index: Column) -> Column:
        return pmod(xxhash64(lit(seed), hash_index, key), lit(64 * num_words))

    return transform(sequence(lit(1), lit(num_hashes)), hash_to_bit)
