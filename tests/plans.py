"""Helpers for inspecting Spark physical plans."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plan of every action run in the block, across all sessions."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    previous_id = get_latest_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
