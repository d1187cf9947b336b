"""Tests for the shared training helpers."""

import numpy as np
import pytest

from tallystar.llm import fitting
from tallystar.llm.fitting import (
    SUM_BLOCK_LENGTH,
    LbfgsOptimiser,
    sample_at_most,
    tree_aggregate_sum,
)
from tests.compare import rows
from tests.plans import plans_run


def test_lbfgs_converges_on_ill_conditioned_quadratic():
    coefficients = np.array([1.0, 30.0, 900.0])
    optimum = np.array([2.0, -1.0, 0.5])

    def compute_loss_and_gradient(point):
        return coefficients @ (point - optimum) ** 2, 2 * coefficients * (
            point - optimum
        )

    assert LbfgsOptimiser(np.zeros(3)).minimise(
        compute_loss_and_gradient, 60
    ) == pytest.approx(optimum, abs=1e-4)


def test_sample_is_bounded_keeps_small_inputs_and_is_independent_of_partitioning(spark):
    assert sample_at_most(spark.range(100), 100).count() == 100
    first, second = (
        rows(sample_at_most(spark.range(0, 5000, numPartitions=partitions), 200))
        for partitions in (1, 7)
    )
    assert first == second and 150 <= len(first) <= 200


def test_tree_aggregate_sums_multi_block_arrays_across_tasks(spark):
    length = 2 * SUM_BLOCK_LENGTH + 5
    df = spark.range(0, 3 * length + 2, numPartitions=3)
    counts = tree_aggregate_sum(
        df,
        lambda batch: np.bincount(batch["id"].to_numpy() % length, minlength=length),
        np.zeros(length, int),
    )
    assert counts.tolist() == [4, 4, *[3] * (length - 2)]


@pytest.mark.parametrize("tasks, levels", [(1, 0), (3, 1), (4, 2), (10, 3)])
def test_tree_aggregate_depth_grows_with_task_count(spark, monkeypatch, tasks, levels):
    monkeypatch.setattr(fitting, "SUM_FAN_IN", 3)
    df = spark.range(1000, numPartitions=tasks)
    with plans_run(spark) as plans:
        counts = tree_aggregate_sum(
            df,
            lambda batch: np.bincount(batch["id"], minlength=1000),
            np.zeros(1000, int),
        )
    assert counts.tolist() == [1] * 1000
    final_plan = plans[-1].partition("\n\n")[0].partition("Initial Plan")[0]
    assert final_plan.count("FlatMapGroupsInArrow") == levels
