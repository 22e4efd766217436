"""Prefilter rows before a shuffle using a single-hash Bloom filter of bounded size.

There are no false negatives, but hash collisions cause false positives, so matches must be
confirmed with an exact join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Key = Sequence[Column | str]

# Maximum number of 64-bit words in a bitmap, stored one per row.
BITMAP_WORDS = 2**19


def apply_bloom_filter(df: DataFrame, key: Key, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose `key` is in `keys_df`, plus any false positives. Key types must match."""
    bitmap = _build_bitmaps(keys_df, keys_df.columns, _bits=F.lit(True))
    word_index, mask = _bitmap_position(key)
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return df.join(bitmap, is_set, "semi")


def with_bloom_flags(
    df: DataFrame, key: Key, lookup_df: DataFrame, **flags: Column
) -> DataFrame:
    """Add a flag per condition, false only if no `lookup_df` row with the same `key` meets it."""
    word_index, mask = _bitmap_position(key)
    joined = df.join(
        _build_bitmaps(lookup_df, key, **flags), word_index == F.col("_word"), "left"
    )
    flag_cols = {
        name: F.coalesce(F.col(name).bitwiseAND(mask), F.lit(0)) != 0 for name in flags
    }
    return joined.withColumns(flag_cols).drop("_word")


def _build_bitmaps(df: DataFrame, key: Key, **conditions: Column) -> DataFrame:
    word_index, mask = _bitmap_position(key)
    aggs = (
        F.bit_or(F.when(cond, mask)).alias(name) for name, cond in conditions.items()
    )
    return F.broadcast(df.groupBy(word_index.alias("_word")).agg(*aggs))


def _bitmap_position(key: Key) -> tuple[Column, Column]:
    hashed = F.xxhash64(*key)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(63).cast("int")
    )
    return F.pmod(F.shiftright(hashed, 6), F.lit(BITMAP_WORDS)), mask
