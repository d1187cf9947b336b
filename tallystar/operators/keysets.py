"""Bitmaps for large sets of integer keys, stored as blocks of 64 consecutive keys with one bit per key.

Sequential ids compress well, so a set too large to broadcast as individual keys can often be broadcast as a bitmap.
Sparse ids do not compress, but membership tests are exact either way.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast

from tallystar.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    materialize_unless_small,
)


def with_bitmap_position(df: DataFrame, key: str) -> DataFrame:
    """Add `block_start`, the first key of the row's block, and `key_bit`, the key's bitmask within that block."""
    return df.selectExpr(
        "*", f"{key} & -64 AS block_start", f"shiftleft(1L, int({key} & 63)) AS key_bit"
    )


def build_key_bitmap(df: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of the non-null keys in `df`, with one `key_bits` mask per `block_start`."""
    blocks = with_bitmap_position(df.select(key).dropna(), key).groupBy("block_start")
    return materialize_unless_small(blocks.agg(bit_or("key_bit").alias("key_bits")))


def with_membership_flag(
    df: DataFrame, bitmap: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, indicating whether the row's key is in `bitmap` (see `build_key_bitmap`)."""
    joined = with_bitmap_position(df, key).join(
        broadcast_if_small(bitmap), "block_start", "left"
    )
    return joined.selectExpr(
        *df.columns, f"coalesce(key_bits & key_bit, 0) <> 0 AS {flag_col}"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop unmatched rows ahead of a join with `keys_df`, if that is possible without shuffling `df`."""
    if fits_broadcast(keys_df := keys_df.select(key)):
        return df.join(broadcast(keys_df), key, "left_semi")
    if fits_broadcast(bitmap := build_key_bitmap(keys_df, key)):
        return (
            with_membership_flag(df, bitmap, key, "_wanted")
            .filter("_wanted")
            .drop("_wanted")
        )
    return df
