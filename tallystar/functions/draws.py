"""Deterministic pseudorandom numbers that are stable across recomputation."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def stable_hash(key_col: str, salt: str, seed: int) -> Column:
    """Return a uniform 64-bit hash that depends only on the row's key, the salt and the seed.

    `rand()` depends on partitioning and row order, so a task retry or a second read could produce different values.
    """
    return xxhash64(xxhash64(lit(f"{seed}:{salt}")), key_col)


def stable_random_int(key_col: str, salt: str, seed: int) -> Column:
    """Return the upper 32 bits of `stable_hash`: a uniform integer from 0 to 2**32 - 1."""
    return shiftrightunsigned(stable_hash(key_col, salt, seed), 32)
