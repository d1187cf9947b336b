"""Lookup joins: a broadcast join when the lookup table is small enough, and a salted shuffle join otherwise.

Every broadcast that the library requests either has a fixed size bound or goes through the size check in this module.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallystar.session import get_shuffle_partitions
from tallystar.sources.scratch import checkpoint, materialize

BROADCAST_LIMIT_CONF_KEY = "spark.tallystar.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
# Skip measuring a table that would still fit at this multiple of its estimated size, such as a short member list.
ASSUMED_EXPANSION_FACTOR = 256
WORD_BYTES = 8
HOT_KEY_SAMPLE_FRACTION = 0.01


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the decoded size of `df` is within the broadcast limit, or False if its size is unknown.

    Spark's estimate is based on compressed file sizes, so it decides only clear-cut cases. The rest are measured.
    """
    plan_bytes = _get_plan_size_bytes(df)
    limit = _get_broadcast_limit(df)
    return plan_bytes * ASSUMED_EXPANSION_FACTOR <= limit or (
        plan_bytes <= limit and estimate_decoded_bytes(df) <= limit
    )


def estimate_decoded_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` in bytes, using a single pass over its rows."""
    column_sizes = [
        _value_size_bytes(col(f"`{field.name}`"), field.dataType) for field in df.schema
    ]
    return df.agg(F.sum(sum(column_sizes, lit(WORD_BYTES)))).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` fits, and otherwise let Spark plan the join. For join keys that cannot be skewed.

    A table that only appears small gets a sort-merge hint, or Spark would broadcast it based on its own estimate.
    """
    if fits_broadcast(df):
        return broadcast(df)
    return (
        df.hint("merge") if _get_plan_size_bytes(df) <= _get_broadcast_limit(df) else df
    )


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is clearly small, so that its size can be checked without computing it twice.

    Intended for the results of aggregates and filters, which Spark assumes to be as large as their input.
    """
    return (
        df
        if _get_plan_size_bytes(df) * ASSUMED_EXPANSION_FACTOR
        <= _get_broadcast_limit(df)
        else materialize(df)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a lookup table with few rows per key.

    `how` is inner, left, left_semi or left_anti. See `salted_join` for `spread_by`.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how, spread_by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Perform a shuffle join that salts each hot key in proportion to its share of the rows.

    The salt comes from a hash of `spread_by`, a column that distinguishes rows, or of all columns by default,
    so it is deterministic across task retries. Only the lookup rows for hot keys are replicated. Rows with a null
    join key never match, so they are salted across all partitions.
    """
    join_keys = list(join_keys)
    hot_keys = broadcast(find_hot_keys(df, join_keys))
    row_hash = xxhash64(*([spread_by] if spread_by else df.columns))
    has_null_key = " OR ".join(f"{key} IS NULL" for key in join_keys)
    num_salts = expr(
        f"if({has_null_key}, {get_shuffle_partitions(df.sparkSession)}, coalesce(_salts, 1))"
    )
    salted_df = df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", pmod(row_hash, num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the keys that would fill more than one shuffle partition, with the partition count in `_salts`.

    There cannot be more hot keys than partitions. Sampling is sufficient because a missed key causes skew but no
    data loss. The result is checkpointed so that both sides of a join see the same keys.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = (
        df.select(*join_keys)
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(*join_keys)
        .agg(count("*").alias("_rows"))
    )
    num_salts = ceil(
        col("_rows") * num_partitions / key_counts.agg(F.sum("_rows")).scalar()
    )
    return checkpoint(
        key_counts.select(*join_keys, num_salts.alias("_salts"))
        .filter("_salts > 1")
        .limit(num_partitions)
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )


def _get_plan_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes as one word plus any variable-length or nested payload."""
    payload_bytes = lit(0).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes += octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _value_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            payload_bytes,
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            payload_bytes,
            lambda acc, element: acc
            + _value_size_bytes(element, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        payload_bytes += _value_size_bytes(
            map_keys(value), ArrayType(data_type.keyType)
        )
        payload_bytes += _value_size_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    return WORD_BYTES + zeroifnull(payload_bytes)
