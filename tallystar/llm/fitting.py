"""Classifier training utilities: bounded sampling, tree aggregation of arrays and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, spark_partition_id, xxhash64

SUM_BLOCK_LENGTH = 32_768
SUM_FAN_IN = 256
REMEMBERED_STEPS = 10
SUFFICIENT_DECREASE = 1e-4
NEGLIGIBLE_GAIN = 1e-7

# Maps weights to the loss and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def sample_at_most(rows: DataFrame, size: int) -> DataFrame:
    """Deterministically sample about `size` rows by row hash, never more. Keep all rows if there are at most `size`."""
    row_hash = xxhash64(*rows.columns)
    return (
        rows.filter(pmod(row_hash, lit(max(rows.count(), 1))) < size)
        .orderBy(row_hash)
        .limit(size)
    )


def tree_aggregate_sum(
    rows: DataFrame, statistic: Callable[[pa.RecordBatch], np.ndarray], zero: np.ndarray
) -> np.ndarray:
    """Sum an array-valued statistic over all rows. `zero` defines the result's shape and dtype.

    Each task sums its own batches. The partial sums are tree-reduced block by block, so no group holds more than
    `SUM_FAN_IN` blocks regardless of the number of tasks. Only the total is collected to the driver.
    """
    shape, dtype = zero.shape, zero.dtype
    block_starts = list(range(0, zero.size, SUM_BLOCK_LENGTH))

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            total += statistic(batch)
        for start in block_starts:
            block = total.ravel()[start : start + SUM_BLOCK_LENGTH]
            yield pa.record_batch({"start": [start], "block": [block.tobytes()]})

    def sum_blocks(blocks: pa.Table) -> pa.Table:
        # Sort so that floating-point rounding does not depend on the arrival order of the partial sums.
        total = sum(
            np.frombuffer(block, dtype) for block in sorted(blocks["block"].to_pylist())
        )
        return pa.table(
            {
                "start": blocks["start"][:1],
                "block": [total.tobytes()],
                "node": blocks["node"][:1],
            }
        )

    partial_sums = rows.mapInArrow(sum_batches, "start long, block binary").withColumn(
        "node", spark_partition_id()
    )
    max_node_id = rows.rdd.getNumPartitions() - 1
    while max_node_id > 0:
        grouped_sums = partial_sums.withColumn(
            "node", expr(f"int(node div {SUM_FAN_IN})")
        ).groupBy("start", "node")
        partial_sums = grouped_sums.applyInArrow(
            sum_blocks, "start long, block binary, node int"
        )
        max_node_id //= SUM_FAN_IN
    total = zero.flatten()
    for start, block, _ in partial_sums.collect():
        total[start : start + SUM_BLOCK_LENGTH] += np.frombuffer(block, dtype)
    return total.reshape(shape)


class LbfgsOptimiser:
    """Limited-memory BFGS with a cap on objective evaluations, since each may require a full table scan.

    Weights and curvature history persist between calls, so a cheap approximation of an objective can
    warm-start the expensive one.
    """

    def __init__(self, start: np.ndarray):
        self.weights = start
        self._steps: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=REMEMBERED_STEPS
        )

    def minimise(self, objective: Objective, max_evaluations: int) -> np.ndarray:
        """Minimise the objective using backtracking line search and return the best weights found."""
        loss, gradient = objective(self.weights)
        step = self._step(gradient)
        for _ in range(max_evaluations - 1):
            expected_decrease = -gradient @ step
            if expected_decrease <= NEGLIGIBLE_GAIN * abs(loss):
                break
            next_loss, next_gradient = objective(self.weights + step)
            if loss - next_loss < SUFFICIENT_DECREASE * expected_decrease:
                step = step / 3
                continue
            if step @ (next_gradient - gradient) > 0:
                self._steps.append((step, next_gradient - gradient))
            self.weights, loss, gradient = self.weights + step, next_loss, next_gradient
            step = self._step(gradient)
        return self.weights

    def _step(self, gradient: np.ndarray) -> np.ndarray:
        if not self._steps:
            return -gradient / (np.linalg.norm(gradient) or 1)
        step, alphas = -gradient, []
        for weight_delta, gradient_delta in reversed(self._steps):
            alphas.append(weight_delta @ step / (weight_delta @ gradient_delta))
            step = step - alphas[-1] * gradient_delta
        weight_delta, gradient_delta = self._steps[-1]
        step = (
            step * (weight_delta @ gradient_delta) / (gradient_delta @ gradient_delta)
        )
        for (weight_delta, gradient_delta), alpha in zip(self._steps, reversed(alphas)):
            step = step + weight_delta * (
                alpha - gradient_delta @ step / (weight_delta @ gradient_delta)
            )
        return step
