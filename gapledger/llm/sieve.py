"""Prefilter selective joins with a Bloom filter to avoid shuffling long texts that cannot match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 22
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches, using all columns of `keys_df` as the join key.

    Uses a blocked Bloom filter stored as a table of 64-bit words. The table never exceeds `_MAX_WORDS` rows,
    so it is safe to broadcast and `df` is not shuffled. Saturating the filter only lets more false positives
    through to the exact join that must follow. `keys_df` is evaluated more than once.
    """
    n_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    key = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key, 6 * _BITS_PER_KEY), F.lit(n_words))
    key_mask = _key_bitmask(key)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined.where(might_match).drop("_word", "_bits"), joined.where(
        ~might_match
    ).drop("_word", "_bits")


def _key_bitmask(key: Column) -> Column:
    """Return a 64-bit mask with the key's Bloom filter bits set."""
    mask = F.lit(0).cast("long")
    for index in range(_BITS_PER_KEY):
        bit_position = F.shiftright(key, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    return mask
