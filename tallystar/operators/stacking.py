"""Helpers for combining multiple results into one DataFrame."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Apply `union_all`, adding a leading `label_col` column with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Compute one row per spec in a single pass, even if `df` is empty. Specs map column names to SQL aggregates."""
    structs = [
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in spec.items())})"
        for spec in row_specs
    ]
    return df.selectExpr(f"array({', '.join(structs)}) AS results").selectExpr(
        "inline(results)"
    )
