"""Metric diffs between two versions of the same tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, posexplode, when
from pyspark.sql.types import DataType, DoubleType, NumericType

from tallystar.operators.checks import require_none
from tallystar.operators.stacking import union_all
from tallystar.sources.scratch import materialize

# Tolerance for comparing doubles, relative to max(1, abs(old value)).
TOLERANCE = 1e-9


def diff_metrics(
    old: Mapping[str, DataFrame],
    new: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return one row per table, row and numeric column whose value was `added`, `removed` or `changed`.

    Rows are matched on the table's `keys`, concatenated with `|` in `row_key`; duplicate keys raise an error. All
    tables share a single shuffle that carries only their keys and metrics.
    """
    versions = {"old": old, "new": new}
    metric_types = {
        name: _get_metric_types([old[name], new[name]], key_cols)
        for name, key_cols in keys.items()
    }
    unioned_df = union_all(
        _select_keyed_metrics(tables[name], key_cols, metric_types[name]).selectExpr(
            f"'{name}' AS table_name", f"'{side}' AS side", "*"
        )
        for side, tables in versions.items()
        for name, key_cols in keys.items()
    )
    paired_df = unioned_df.groupBy("table_name", "key").agg(
        *[
            expr(f"max(figures) FILTER (WHERE side = '{side}') AS {side}")
            for side in versions
        ],
        expr("greatest(count_if(side = 'old'), count_if(side = 'new')) AS rows"),
    )
    row_diffs = materialize(paired_df.filter("rows > 1 OR old IS DISTINCT FROM new"))
    require_none(
        row_diffs.filter("rows > 1").select("table_name", "key"), "keys repeat"
    )

    metric_names = coalesce(
        *[
            when(col("table_name") == name, lit(list(types)))
            for name, types in metric_types.items()
        ]
    )
    values_df = row_diffs.select(
        "*", posexplode(metric_names).alias("place", "column_name")
    ).selectExpr(
        "table_name",
        "array_join(key, '|', '') AS row_key",
        "column_name",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        *[
            f"coalesce(double({side}[place].exact), {side}[place].inexact) AS {side}_value"
            for side in versions
        ],
        "old[place].exact <> new[place].exact AS unequal",
    )
    exceeds_tolerance = (
        f"abs(new_value - old_value) > {TOLERANCE} * greatest(1, abs(old_value))"
    )
    return values_df.filter(
        f"isnull(old_value) <> isnull(new_value) OR coalesce(unequal, {exceeds_tolerance})"
    ).drop("unequal")


def _get_metric_types(
    versions: Sequence[DataFrame], key_cols: Sequence[str]
) -> dict[str, DataType]:
    """Return the types of the non-key numeric columns in either version, since report column names vary by year."""
    fields = [
        field for df in versions for field in df.schema if field.name not in key_cols
    ]
    return {
        field.name: field.dataType
        for field in fields
        if isinstance(field.dataType, NumericType)
    }


def _select_keyed_metrics(
    df: DataFrame, key_cols: Sequence[str], types: Mapping[str, DataType]
) -> DataFrame:
    def build_metric_expr(name: str) -> str:
        value = name if name in df.columns else "NULL"
        exact, inexact = (
            ("NULL", value) if isinstance(types[name], DoubleType) else (value, "NULL")
        )
        return f"struct(CAST({exact} AS DECIMAL(38,10)) AS exact, double({inexact}) AS inexact)"

    key_sql = ", ".join(f"string({column})" for column in key_cols)
    return df.selectExpr(
        f"array({key_sql}) AS key",
        f"array({', '.join(map(build_metric_expr, types))}) AS figures",
    )
