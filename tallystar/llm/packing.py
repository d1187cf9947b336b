"""Best-fit-decreasing bin packing of document pieces into training sequences, in bulk-synchronous steps.

A gap is a sequence's remaining capacity. Best fit assigns each piece, longest first, to the smallest gap that fits
it. Each step does this for all pending pieces at once:

1. Open as many empty sequences as the lower bound for the pending pieces requires.
2. Range-sort pieces and gaps together by descending size.
3. Rank each row by the number of preceding gaps minus preceding pieces. Many pieces compete for the same gap, but
   processing them in order matches each to the nearest preceding gap of equal rank, as in bracket matching. Rows of
   equal rank go to the same task, so every gap has a single owner and no two tasks can fill it.
4. Each task sweeps its pieces, assigns each to its best-fit gap and shrinks that gap.

Unplaced pieces are retried in the next step against the remaining gaps from all tasks. They are few, so steps shrink
quickly. Steps process only ids and lengths, and each result is materialized, so losing an executor reruns only its
own tasks.
"""

import math
from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallystar.llm.columns import constant_array
from tallystar.operators.ranking import with_position
from tallystar.sources.scratch import materialize

MAX_PIECES_COUNTED = 32
# Each row is a piece or a gap. A gap's `id` is its sequence id; a piece gets `sequence_id` and `offset` once placed.
SWEEP_SCHEMA = pa.schema(
    {
        "is_gap": pa.bool_(),
        "size": pa.int64(),
        "id": pa.int64(),
        "turn": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


def pack_pieces(
    pieces: DataFrame, capacity: int, gaps_per_sweep: int = 2048
) -> DataFrame:
    """Add or overwrite `sequence_id` and `offset` on pieces with `doc_id`, `piece` and `length` columns.

    A sequence's pieces are contiguous from offset 0 and total at most `capacity` tokens. Every row is placed,
    including duplicates. Length ties are broken by a hash of `doc_id` and `piece`, which may be null; the result is
    independent of partitioning. A length that is not between 1 and `capacity` raises `ValueError`. Each sweep
    handles about `gaps_per_sweep` gaps; larger values approximate sequential best fit more closely.
    """
    row = struct(pieces.drop("sequence_id", "offset")["*"]).alias("row")
    indexed_pieces = materialize(
        pieces.select(monotonically_increasing_id().alias("id"), row)
    )
    state = indexed_pieces.selectExpr(
        "false AS is_gap",
        "bigint(row.length) AS size",
        "id",
        "xxhash64(row.doc_id, row.piece) AS turn",
        "bigint(NULL) AS sequence_id",
        "bigint(NULL) AS offset",
    )
    step_results, num_sequences = [state.limit(0)], 0
    while True:
        piece_counts, gap_counts = _count_by_size(state, capacity)
        if not piece_counts.any():
            break
        min_length = int(np.flatnonzero(piece_counts)[0])
        num_new_sequences = min_sequences_needed(piece_counts, gap_counts)
        new_gaps = pieces.sparkSession.range(
            num_sequences, num_sequences + num_new_sequences
        )
        new_gaps = new_gaps.selectExpr(
            "true AS is_gap", f"bigint({capacity:d}) AS size", "id", "id AS turn"
        )
        state = state.where(col("size") >= min_length).unionByName(
            new_gaps, allowMissingColumns=True
        )
        gap_counts[:min_length] = 0
        gap_counts[capacity] += num_new_sequences
        num_sequences += num_new_sequences

        step_results.append(
            materialize(
                _match_pieces_to_gaps(state, piece_counts, gap_counts, gaps_per_sweep)
            )
        )
        state = step_results[-1].where("sequence_id IS NULL")

    assignments = reduce(DataFrame.unionByName, step_results).where(
        "sequence_id IS NOT NULL"
    )
    return indexed_pieces.join(assignments, "id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token `ids` and per-piece `offsets` and `doc_ids`."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_tokens: concat(acc, piece_tokens)
    )
    return sequences.withColumns(
        {
            "ids": token_ids,
            "offsets": col("pieces.offset"),
            "doc_ids": col("pieces.doc_id"),
        }
    ).drop("pieces")


def min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given piece and gap counts by size.

    If a sequence is split into just over k equal parts, its pieces cover at most k whole parts (Fekete and Schepers,
    2001). When k equals the capacity, this counts tokens. Pieces of at least a given size can use only gaps of at
    least that size, so the bound is at least 1 whenever a piece fits no gap, and every step makes progress.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(capacity, 0, -1)
    excess = (piece_counts - gap_counts)[sizes]
    lower_bounds = [
        math.ceil(
            np.cumsum((sizes * (num_parts + 1) - 1) // capacity * excess).max()
            / num_parts
        )
        for num_parts in (*range(1, MAX_PIECES_COUNTED + 1), capacity)
    ]
    return max(0, *lower_bounds)


def _count_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    """Return size histograms for pieces (row 0) and gaps (row 1)."""
    counts = np.zeros((2, capacity + 1), np.int64)
    valid_size = when(col("size").between(1, capacity), col("size"))
    for is_gap, size, count in state.groupBy("is_gap", valid_size).count().collect():
        if size is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        counts[int(is_gap), size] = count
    return counts


def _match_pieces_to_gaps(
    state: DataFrame,
    piece_counts: np.ndarray,
    gap_counts: np.ndarray,
    gaps_per_sweep: int,
) -> DataFrame:
    """Run one sort, rank and sweep step. Return all pieces, placed or not, and the remaining gaps."""
    capacity = len(piece_counts) - 1
    sort_order = [desc("size"), desc("is_gap"), "turn", "id"]
    sorted_rows = with_position(
        state.drop("sequence_id", "offset"), [], sort_order
    ).drop("group_size")

    size = col("size").cast("int")
    position = col("position")
    num_larger_pieces = constant_array(
        (piece_counts.sum() - piece_counts.cumsum()).tolist(), "long"
    )[size]
    num_fitting_gaps = constant_array(gap_counts[::-1].cumsum()[::-1].tolist(), "long")[
        size
    ]
    rank = when(col("is_gap"), position - 2 * num_larger_pieces).otherwise(
        2 * num_fitting_gaps - position - 1
    )
    sweep_assignments = sorted_rows.withColumn(
        "sweep", pmod(rank, lit(math.ceil(gap_counts.sum() / gaps_per_sweep)))
    )
    return sweep_assignments.groupBy("sweep").applyInArrow(
        lambda rows: _sweep_best_fit(rows, capacity), from_arrow_schema(SWEEP_SCHEMA)
    )


def _sweep_best_fit(rows: pa.Table, capacity: int) -> pa.Table:
    """Scan rows by descending size and assign each piece to the smallest open gap that fits it."""
    gaps: list[tuple[int, int]] = []
    result = []
    sorted_rows = rows.sort_by("position").select(["is_gap", "size", "id", "turn"])
    for is_gap, size, row_id, tiebreaker in zip(*sorted_rows.to_pydict().values()):
        if is_gap:
            insort(gaps, (size, row_id))
            continue
        sequence_id = offset = None
        if (best_fit_index := bisect_left(gaps, (size,))) < len(gaps):
            gap_size, sequence_id = gaps.pop(best_fit_index)
            offset = capacity - gap_size
            if gap_size > size:
                insort(gaps, (gap_size - size, sequence_id))
        result.append((False, size, row_id, tiebreaker, sequence_id, offset))
    result += [
        (True, gap_size, sequence_id, sequence_id, None, None)
        for gap_size, sequence_id in gaps
    ]
    return pa.table([list(column) for column in zip(*result)], schema=SWEEP_SCHEMA)
