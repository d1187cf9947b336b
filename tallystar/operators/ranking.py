"""Row numbering and ranking for groups too large for one task.

A window function sends a whole group to a single task. Here the rows are range-partitioned into slices instead, each
slice is numbered independently, and an offset table with one row per slice supplies the count of preceding rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallystar.operators.joins import broadcast_if_small, materialize_unless_small
from tallystar.operators.series import over
from tallystar.sources.scratch import materialize


def _sort_into_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `df`, adding `_slice` (the partition id) and `_step` (consecutive within a slice).

    Range boundaries come from sampling, so the result is materialized to keep them stable across reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sliced = sorted_df.withColumns(
        {"_slice": spark_partition_id(), "_step": monotonically_increasing_id()}
    )
    return materialize(sliced)


def with_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, the row's zero-based index within its group, and `group_size`.

    `order_by` must leave no ties within a group, and the `by` columns must not be null.
    """
    return number_rows_across_slices(_sort_into_slices(df, [*by, *order_by]), by)


def number_rows_across_slices(sliced: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace the `_slice` and `_step` columns from `_sort_into_slices` with `position` and `group_size`."""
    slice_stats = sliced.groupBy(*by, "_slice").agg(
        count("*").alias("size"), F.min("_step").alias("first_step")
    )
    offsets = slice_stats.selectExpr(
        *by,
        "_slice",
        f"sum(size) {over(by, '_slice')} - size - first_step AS _offset",
        f"sum(size) {over(by)} AS group_size",
    )
    joined = sliced.join(
        broadcast_if_small(materialize_unless_small(offsets)), [*by, "_slice"]
    )
    return joined.selectExpr(
        *sliced.drop("_slice", "_step").columns,
        "_step + _offset AS position",
        "group_size",
    )


def with_rank(
    df: DataFrame, value_col: str, key: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add column `name` with the row's rank in its group by descending `value_col`. Ties share a rank (1, 2, 2, 4).

    `value_col` and the `by` columns must not be null. The unique `key` spreads large ties across slices to avoid skew.
    """
    sliced = _sort_into_slices(df, [*by, desc(value_col), key])
    slice_stats = (
        sliced.groupBy(*by, "_slice", value_col)
        .count()
        .groupBy(*by, "_slice")
        .agg(
            F.sum("count").alias("size"),
            F.max(value_col).alias("_top"),
            F.min(value_col).alias("bottom"),
            min_by("count", value_col).alias("at_bottom"),
        )
    )
    # `_tied_before` counts the rows in earlier slices that tie with this slice's maximum value.
    window = over(by, "_slice")
    offsets = slice_stats.selectExpr(
        "*", f"sum(at_bottom) {over([*by, 'bottom'], '_slice')} AS tied"
    ).selectExpr(
        *by,
        "_slice",
        "_top",
        f"sum(size) {window} - size AS _before",
        f"if(lag(bottom) {window} = _top, lag(tied) {window}, 0) AS _tied_before",
    )
    rank = f"rank() {over([*by, '_slice'], f'{value_col} DESC')} + _before - if({value_col} = _top, _tied_before, 0)"
    joined = sliced.join(
        broadcast_if_small(materialize_unless_small(offsets)), [*by, "_slice"]
    )
    return joined.selectExpr(f"{rank} AS {name}", *df.columns)


def top_n_with_ties(
    df: DataFrame, value_col: str, key: str, name: str, by: Sequence[str], n: int | None
) -> DataFrame:
    """Return the rows that `with_rank` ranks `n` or better, including ties, or all rows if `n` is None."""
    if n is not None and _supports_window_group_limit(df, n):
        ranked = df.selectExpr("*", f"rank() {over(by, f'{value_col} DESC')} AS {name}")
    else:
        ranked = with_rank(df, value_col, key, name, by)
    return ranked if n is None else ranked.filter(f"{name} <= {n:d}")


def _supports_window_group_limit(df: DataFrame, n: int) -> bool:
    """Return whether `n` is small enough for Spark to apply the per-group limit in each task before the shuffle."""
    return n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a one-based row number in column `name`.

    To avoid sending a whole group to one task, small limits are applied before the shuffle and large ones use slices.
    """
    if _supports_window_group_limit(df, n):
        numbered = df.withColumn(
            name, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
        return numbered.filter(f"{name} <= {n:d}")
    top_n = with_position(df, by, order_by).filter(f"position < {n:d}")
    return top_n.selectExpr(*df.columns, f"int(position) + 1 AS {name}")
