"""Persistent stream state carried across micro-batches.

Late rows are always accepted, so this state has no watermark and grows with the history. It is therefore stored as
an append-only table, published together with the results, rather than in executor state. That also allows a batch
to be pre-aggregated before any key lookup, which a stateful operator could not do for a hot key.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from tallystar.operators.joins import broadcast_if_small
from tallystar.sources.store import Store

# Tiered compaction keeps the file count low: this many parts at one level are merged into one part at the next.
MERGE_EVERY = 16
# Maximum number of blocks a lookup groups its keys into, and of key ranges it pushes down to the scan.
MAX_BLOCKS, MAX_RANGES = 16_384, 64
BLOCK_WIDTH_BITS = range(0, 64, 6)


class Journal:
    """An append-only table in `output` that supports lookups by `keys`, the first of which must be an integer.

    `condense` may reduce older rows during compaction, for example by keeping only the latest row per key.
    """

    def __init__(
        self,
        output: Store,
        table: str,
        *keys: str,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.output = output
        self.table = table
        self.keys = list(keys)
        self.condense = condense or (lambda rows: rows)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in `rows`, with the same columns as `rows`.

        Files are sorted by key, so the scan skips files and pages outside the requested key ranges. Correcting one
        old line reads a single page, not everything written since.
        """
        if self.table not in self.output:
            return rows.limit(0)
        leading_key = self.keys[0]
        predicate = " OR ".join(
            f"{leading_key} BETWEEN {low:d} AND {high:d}"
            for low, high in compute_key_ranges(rows, leading_key)
        )
        candidates = self.output.read(self.table).filter(predicate or "false")
        return candidates.join(
            broadcast_if_small(rows.select(*self.keys)), self.keys, "left_semi"
        ).select(*rows.columns)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the input rows whose keys are not yet in the journal."""
        return rows.join(self.matching(rows.select(*self.keys)), self.keys, "left_anti")

    def add(self, rows: DataFrame) -> DataFrame:
        """Append rows and read them back from storage, so that downstream use does not recompute them."""
        append_counts = self.output.notes.setdefault("additions", {})
        self._merge_parts(append_counts.setdefault(self.table, 0))
        append_counts[self.table] += 1
        return self.output.read(
            self.table, self.output.append(self.table, rows.orderBy(*self.keys))
        )

    def _merge_parts(self, append_count: int) -> None:
        while append_count and append_count % MERGE_EVERY == 0:
            recent_parts = self.output.parts(self.table)[-MERGE_EVERY:]
            compacted = self.condense(
                self.output.read(self.table, recent_parts)
            ).orderBy(*self.keys)
            self.output.append(self.table, compacted, replacing=recent_parts)
            append_count //= MERGE_EVERY


def compute_key_ranges(rows: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return up to `MAX_RANGES` inclusive ranges that cover all values of `key`, split at the widest gaps."""
    for bits in BLOCK_WIDTH_BITS:
        blocks = (
            rows.groupBy(shiftright(key, bits))
            .agg(F.min(key), F.max(key))
            .dropna()
            .take(MAX_BLOCKS + 1)
        )
        if len(blocks) <= MAX_BLOCKS:
            break
    spans = sorted((low, high) for _, low, high in blocks)
    widest_gaps = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    boundaries = sorted({0, *widest_gaps[: MAX_RANGES - 1], len(spans)})
    return [(spans[start][0], spans[end - 1][1]) for start, end in pairwise(boundaries)]


def union_with_stored_totals(deltas: DataFrame, output: Store, table: str) -> DataFrame:
    """Union a batch's deltas with the stored totals, if any, for re-aggregation."""
    return deltas.unionByName(output.read(table)) if table in output else deltas
