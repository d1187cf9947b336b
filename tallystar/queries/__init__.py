"""Predefined queries. Each takes a SparkSession and an input folder, and returns a DataFrame.

Queries call the operators and jobs with the default parameters of the monthly review. A query that runs a job
publishes to a scratch folder and reads the result back. Where a result can be expressed in plain SQL, the adjacent
`<NAME>_SQL` constant holds the DuckDB reference query that the tests compare it against.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "kpis",
    "extracts",
    "reports",
    "measures",
    "analysis",
    "checks",
    "loading",
    "publishing",
    "mix",
    "estimates",
    "learning",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
