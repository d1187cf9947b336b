"""Exact top-k search by integer inner product, over a bit-sliced index.

For each block of rows, the index stores one bitmap per dimension and bit. Adding these slices with bitwise operations
scores 64 rows per machine word. The top rows are then selected by scanning from the most significant slice down,
without decoding the others (Rinfret, O'Neil and O'Neil, 2001).

Queries are split into batches, and a task processes one (block, batch) tile at a time, so neither side is broadcast.

Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id, keeping
the smallest vector. Shorter vectors, including empty ones, are zero-padded. Other columns are ignored.
"""

import math
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.group import GroupedData

from tallystar.operators.ranking import top_n_per_group
from tallystar.session import get_shuffle_partitions
from tallystar.sources.scratch import materialize

# Total bitmap words per operation across a chunk of queries: large enough to vectorise, small enough to fit in cache.
WORDS_PER_CHUNK = 1024

# One integer per row, stored as one bitmap per bit, least significant first.
BitSlices = list[np.ndarray]


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id` and `components`: each `embedding` value cast to double, multiplied by `scale` and floored."""
    valid_vectors = vectors.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> nvl(abs(x) < double('Infinity'), false))"
    )
    components = transform(
        "embedding", lambda value: floor(value.cast("double") * scale)
    )
    return valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(components).alias("components")
    )


def build_index(quantised: DataFrame, block_size: int = 32_768) -> DataFrame:
    """Build an index with one row per block of up to about `block_size` vectors. It can be stored and reused."""
    partitioned = quantised.withColumn(
        "block", _hash_partition_id(_choose_partition_count(quantised, block_size))
    )
    schema = "block long, ids array<long>, lows array<long>, bits long, slices binary"
    return materialize(
        partitioned.groupBy("block").applyInArrow(_build_index_block, schema)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, batch_size: int = 16_384
) -> DataFrame:
    """Return up to `k` top-scoring vectors for each quantised query, excluding the vector with the query's own id.

    The output columns are `query_id`, `rank` (one-based), `vec_id` and `score`. Ties go to the smaller id. A score
    that overflows 64 bits raises an error.
    """
    num_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    num_batches = _choose_partition_count(queries, batch_size)

    def group_by_tile(
        rows: DataFrame, replica_col: str, num_replicas: int
    ) -> GroupedData:
        replicated = rows.withColumn(
            replica_col, explode(sequence(lit(0).cast("long"), lit(num_replicas - 1)))
        )
        return replicated.repartition(
            get_shuffle_partitions(rows.sparkSession), "block", "batch"
        ).groupBy("block", "batch")

    batched = queries.withColumn("batch", _hash_partition_id(num_batches))
    tiles = group_by_tile(index, "batch", num_batches).cogroup(
        group_by_tile(batched, "block", num_blocks)
    )
    schema = "query_id long, vec_id long, score long"
    candidates = tiles.applyInArrow(
        lambda block, batch: _search_tile(block, batch, k), schema
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _choose_partition_count(rows: DataFrame, rows_per_partition: int) -> int:
    """Choose enough partitions to bound their size and to give every task a (block, batch) tile."""
    return max(
        math.ceil(rows.count() / rows_per_partition),
        math.ceil(math.sqrt(get_shuffle_partitions(rows.sparkSession))),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def _build_index_block(rows: pa.Table) -> pa.Table:
    """Bit-slice a block of vectors in id order, subtracting each dimension's minimum so that values are unsigned."""
    rows = rows.sort_by("vec_id")
    matrix = _to_matrix(rows)
    min_values = matrix.min(axis=0)
    unsigned = np.ascontiguousarray((matrix - min_values).T).view(np.uint64)
    num_bits = max(int(unsigned.max()).bit_length(), 1)
    slices = np.stack(
        [_pack_bits((unsigned >> bit & 1).astype(bool)) for bit in range(num_bits)]
    )
    block_id = rows["block"][0].as_py()
    ids = rows["vec_id"].to_numpy()
    return pa.Table.from_pylist(
        [
            {
                "block": block_id,
                "ids": ids,
                "lows": min_values,
                "bits": num_bits,
                "slices": slices.tobytes(),
            }
        ]
    )


def _search_tile(block: pa.Table, batch: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    for index_row in block.to_pylist() if len(batch) else ():
        ids = np.array(index_row["ids"])
        min_values = np.array(index_row["lows"])
        num_bits = index_row["bits"]
        query_ids = batch["vec_id"].to_numpy()
        weights = _to_matrix(batch)[:, : len(min_values)]
        slices = np.frombuffer(index_row["slices"], np.uint64).reshape(
            num_bits, len(min_values), -1
        )[:, : weights.shape[1]]

        # Negative weights use the complemented slices, which count down from the largest representable value.
        terms = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
        # Sums and base scores can overflow 64 bits even when the final score fits, so add them as Python integers.
        offsets = min_values[: weights.shape[1]].astype(object)
        base_scores = (
            weights * np.where(weights < 0, offsets + (2**num_bits - 1), offsets)
        ).sum(axis=1)
        chunk_size = max(WORDS_PER_CHUNK // slices.shape[2], 1)
        for start in range(0, len(batch), chunk_size):
            chunk = slice(start, start + chunk_size)
            sums = _weighted_sum(terms, weights[chunk])
            query_indices, row_indices = np.nonzero(
                _top_k_mask(sums, _pack_bits(ids != query_ids[chunk, None]), k)
            )
            scores = (
                base_scores[chunk][query_indices]
                + _decode_scores(sums, query_indices, row_indices)
            ).astype(np.int64)
            results.append(
                np.stack([query_ids[chunk][query_indices], ids[row_indices], scores])
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _weighted_sum(terms: np.ndarray, weights: np.ndarray) -> BitSlices:
    """For each query, sum the components multiplied by the absolute weights, using shift-and-add.

    `terms` holds the slices of each dimension, then their complements, then zeros. For each weight bit, the terms
    whose weight has that bit set are summed by pairwise reduction.
    """
    num_dims = weights.shape[1]
    abs_weights = np.abs(weights)
    term_indices = np.arange(num_dims) + num_dims * (weights < 0)
    zero = np.zeros((len(weights), terms.shape[2]), np.uint64)
    total = [zero]
    for bit in reversed(range(int(abs_weights.max()).bit_length())):
        has_bit = abs_weights >> bit & 1
        selected = np.sort(np.where(has_bit, term_indices, 2 * num_dims), axis=1)[
            :, : has_bit.sum(axis=1).max()
        ]
        addends = list(terms.take(selected.T, axis=1))
        total = [zero, *total]
        while len(addends[0]):
            half, is_odd = divmod(len(addends[0]), 2)
            if is_odd:
                total = _add_bit_slices(total, [bitmaps[-1] for bitmaps in addends])
            addends = _add_bit_slices(
                [bitmaps[:half] for bitmaps in addends],
                [bitmaps[half : 2 * half] for bitmaps in addends],
            )
    return total


def _add_bit_slices(left: BitSlices, right: BitSlices) -> BitSlices:
    total, carry = [], 0
    for left_bits, right_bits in zip_longest(left, right, fillvalue=0):
        partial_sum = left_bits ^ right_bits
        total.append(partial_sum ^ carry)
        carry = (left_bits & right_bits) | (partial_sum & carry)
    return [*total, carry] if carry.any() else total


def _top_k_mask(sums: BitSlices, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the top `k` eligible rows for each query.

    Scanning from the most significant slice, `confirmed` accumulates the rows known to be in the top k, and `tied`
    narrows to those with the k-th highest score. Tied rows fill the remaining positions in id order.
    """
    confirmed = np.zeros_like(eligible)
    tied = eligible
    for bitmaps in reversed(sums):
        higher = tied & bitmaps
        has_k_rows = (
            np.bitwise_count(confirmed | higher).sum(axis=1, keepdims=True) >= k
        )
        confirmed = np.where(has_k_rows, confirmed, confirmed | higher)
        tied = np.where(has_k_rows, higher, tied & ~bitmaps)
    confirmed = _unpack_bits(confirmed)
    tied = _unpack_bits(tied)
    return confirmed | (
        tied & (tied.cumsum(axis=1) <= k - confirmed.sum(axis=1, keepdims=True))
    )


def _decode_scores(
    sums: BitSlices, query_indices: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    score_bits = [
        bitmaps.view(np.uint8)[query_indices, rows // 8] >> rows % 8 & 1
        for bitmaps in sums
    ]
    return sum(flags.astype(object) << bit for bit, flags in enumerate(score_bits))


def _to_matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows["components"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    padded = np.pad(mask, [(0, 0), (0, -mask.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
