"""Split an ordered corpus into contiguous shards of nearly equal size in bytes.

Rows are range-partitioned by sort key, with one partition per task. Partition totals give each partition's byte
offset, which turns a per-partition running sum into a global one. Shard boundaries fall at equal intervals of that
sum. Planning reads only a narrow table of keys and sizes; the text is shuffled once, which leaves it in shard order.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    expr,
    get,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tallystar.llm.columns import constant_array
from tallystar.session import get_shuffle_partitions
from tallystar.sources.scratch import materialize


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    record_overhead: int = 8,
) -> DataFrame:
    """Add or replace the columns `size`, `shard` (zero-based) and `slot` (zero-based position within the shard).

    `size` is the text's length in UTF-8 bytes (zero for null) plus `record_overhead`. A document is assigned to the
    shard containing its middle byte, so a shard deviates from its target size by less than the largest document.
    A document larger than the target can leave adjacent shards empty. Null keys sort first, ties are broken by a
    hash of the text, and duplicate rows each get a slot. To randomise the document order, order by a hash of the id.
    """
    if num_shards < 1 or record_overhead < 1:
        raise ValueError("shards and record_overhead must be at least 1")
    sort_cols = [
        F.col(col) if isinstance(col, str) else col
        for col in [*order_by, xxhash64("text")]
    ]
    keyed_docs = docs.select(
        struct(*[col.alias(f"part{i}") for i, col in enumerate(sort_cols)]).alias(
            "key"
        ),
        (zeroifnull(octet_length("text")).cast("long") + record_overhead).alias("size"),
        struct(docs.drop("size", "shard", "slot")["*"]).alias("row"),
    )
    sizes = materialize(keyed_docs.select("key", "size"))
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = _range_partition_id(sizes, num_partitions)

    partition_totals = (
        sizes.groupBy(partition_id).agg(F.sum("size"), F.count("*")).collect()
    )
    partition_bytes = [0] * num_partitions
    partition_rows = [0] * num_partitions
    for i, size, count in partition_totals:
        partition_bytes[i], partition_rows[i] = size, count

    def get_partition_offset(totals: list[int]) -> Column:
        return constant_array(accumulate(totals, initial=0), "long")[F.col("range")]

    def add_shard_columns(df: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy("range")
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        partitioned = df.withColumn("range", partition_id).repartitionById(
            num_partitions, "range"
        )
        with_running_totals = partitioned.withColumns(
            {
                "end": (
                    get_partition_offset(partition_bytes) + F.sum("size").over(window)
                ).cast("decimal(20, 0)"),
                "position": get_partition_offset(partition_rows)
                + F.count("*").over(window),
            }
        )
        shard = expr(
            f"(2 * `end` - size) * {num_shards:d} div {2 * sum(partition_bytes) or 1}"
        )
        return with_running_totals.withColumn("shard", shard.cast("int"))

    first_positions = dict(
        add_shard_columns(sizes).groupBy("shard").agg(F.min("position")).collect()
    )
    shard_starts = constant_array(
        [first_positions.get(shard, 0) for shard in range(num_shards)], "long"
    )
    return add_shard_columns(keyed_docs).select(
        "row.*",
        "size",
        "shard",
        (F.col("position") - shard_starts[F.col("shard")]).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Reading a shard's files in filename order yields its documents in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _range_partition_id(keys: DataFrame, num_partitions: int) -> Column:
    """Map `key` to one of at most `num_partitions` range partitions with roughly equal row counts.

    Spark resamples the bounds each time it partitions by range. Here they are sampled once and looked up by binary
    search, so that every DataFrame is split at the same keys.
    """
    partitioned = keys.repartitionByRange(num_partitions, "key").select(
        "key", spark_partition_id().alias("range")
    )
    min_keys = sorted(partitioned.groupBy("range").agg(to_json(F.min("key"))).collect())
    bounds = constant_array(
        [json.loads(key) for _, key in min_keys],
        keys.schema["key"].dataType.simpleString(),
    )
    strides = lit([1 << bit for bit in reversed(range(num_partitions.bit_length()))])

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(
            get(bounds, index + stride) <= F.col("key"), index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), binary_search_step)
