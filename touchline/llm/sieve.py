"""Bitmap pre-filter that avoids shuffling most of a large table in a highly selective join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

_BITS_PER_KEY = 64
_WORDS_PER_BLOCK = 32
# Caps the bitmap at 32 MB. Beyond four million keys, false positives increase but there are still no false negatives.
_MAX_BLOCKS = 1 << 17


class BitmapFilter:
    """Single-hash Bloom filter over a one-column DataFrame of about `count` keys. Must be followed by an exact join."""

    def __init__(self, keys: DataFrame, count: int):
        self._blocks = min(
            _MAX_BLOCKS, 1 + count * _BITS_PER_KEY // (64 * _WORDS_PER_BLOCK)
        )
        bit_positions = keys.select(*self._place(keys[0])).toDF("block", "word", "bit")
        words = (
            bit_or(when(col("word") == n, col("bit")).otherwise(0))
            for n in range(_WORDS_PER_BLOCK)
        )
        self._bitmap = bit_positions.groupBy("block").agg(array(*words).alias("words"))

    def passing(self, df: DataFrame, key: Column) -> DataFrame:
        """Return all rows whose `key` is in the key set, plus a small fraction of false positives."""
        return self._split(df, key, "left_semi")

    def held_back(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows the filter rejects, whose `key` is definitely not in the key set."""
        return self._split(df, key, "left_anti")

    def _split(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        (block, word, bit), bitmap = self._place(key), broadcast(self._bitmap)
        return df.join(
            bitmap,
            (bitmap["block"] == block) & (bitmap["words"][word].bitwiseAND(bit) != 0),
            how,
        )

    def _place(self, key: Column) -> tuple[Column, Column, Column]:
        key_hash = xxhash64(key)
        word = pmod(shiftright(key_hash, 6), lit(_WORDS_PER_BLOCK)).cast("int")
        bit = call_function(
            "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(key_hash, 16), lit(self._blocks)), word, bit
