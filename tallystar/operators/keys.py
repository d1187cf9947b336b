"""Validate primary key and not-null constraints, which file storage does not enforce.

Keys are shuffled as bitmap blocks (see `keysets`), each with its row count, rather than individually. A block contains
a duplicate key if and only if it has more rows than set bits.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from tallystar.model import KEY_BY_TABLE
from tallystar.operators.checks import require_none
from tallystar.operators.controls import null_counts
from tallystar.operators.feed import ENTRY_VERSION_COLUMNS
from tallystar.operators.joins import fits_broadcast
from tallystar.operators.keysets import with_bitmap_position
from tallystar.operators.stacking import union_with_source_label, union_all
from tallystar.sources.scratch import materialize

KEY_CHECK_AGGREGATES = {
    "duplicate_keys": "count_if(rows > 1)",
    "surplus_rows": "sum(rows - 1)",
    "conflicting_keys": "count_if(variants > 1)",
}


def _find_blocks_with_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    keys = union_with_source_label(
        {
            name: df.selectExpr(f"{KEY_BY_TABLE[name]} AS key")
            for name, df in tables.items()
        },
        "table_name",
    )
    blocks = with_bitmap_position(keys.dropna(), "key").groupBy(
        "table_name", "block_start"
    )
    return blocks.agg(
        F.expr("count(*) - bit_count(bit_or(key_bit)) AS surplus_rows")
    ).filter("surplus_rows > 0")


def require_unique_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise `DataCheckError` if any table has duplicate primary keys."""
    require_none(
        _find_blocks_with_duplicates(tables),
        "primary keys repeat; see the 64 keys from each of these",
    )


def require_filled(tables: Mapping[str, DataFrame]) -> None:
    """Raise `DataCheckError` if any column contains a null."""
    require_none(
        null_counts(tables).filter("null_count > 0"), "required columns hold nulls"
    )


def require_one_row_per_key(
    df: DataFrame, expected_df: DataFrame, key: str, problem: str
) -> None:
    """Raise `DataCheckError` unless `df` has each key of `expected_df` exactly once and no others, ignoring nulls."""
    sides = {"wanted": expected_df.select(key), "found": df.select(key)}
    blocks = (
        with_bitmap_position(union_with_source_label(sides, "side").dropna(), key)
        .groupBy("block_start")
        .agg(
            *[
                F.expr(f"bit_or(if(side = '{side}', key_bit, 0)) AS {side}")
                for side in sides
            ],
            F.expr("count_if(side = 'found') AS rows"),
        )
    )
    mismatched_blocks = blocks.filter(
        "found <> wanted OR rows <> bit_count(found)"
    ).select("block_start")
    require_none(mismatched_blocks, f"{problem}; see the 64 keys from each of these")


def check_keys(
    tables: Mapping[str, DataFrame], null_counts_df: DataFrame | None = None
) -> DataFrame:
    """Return null counts per column, plus duplicate key, surplus row and conflict counts for primary key columns.

    A key is in conflict if its rows differ in any column outside `ENTRY_VERSION_COLUMNS`. Full rows are compared
    only in tables with duplicate keys. Pass the result of `null_counts` as `null_counts_df` to avoid recomputing it.
    """
    null_counts_df = null_counts(tables) if null_counts_df is None else null_counts_df
    duplicate_blocks = materialize(_find_blocks_with_duplicates(tables))
    is_key = " OR ".join(
        f"table_name = '{name}' AND column_name = '{KEY_BY_TABLE[name]}'"
        for name in tables
    )
    results = [
        null_counts_df.selectExpr(
            "*", *[f"if({is_key}, 0L, NULL) AS {name}" for name in KEY_CHECK_AGGREGATES]
        )
    ]
    for (name,) in duplicate_blocks.select("table_name").distinct().collect():
        results.append(
            _summarize_duplicate_keys(
                name, tables[name], duplicate_blocks.filter(col("table_name") == name)
            )
        )
    agg_exprs = [
        F.sum(metric).alias(metric)
        for metric in ("row_count", "null_count", *KEY_CHECK_AGGREGATES)
    ]
    return union_all(results).groupBy("table_name", "column_name").agg(*agg_exprs)


def _summarize_duplicate_keys(
    table_name: str, df: DataFrame, duplicate_blocks: DataFrame
) -> DataFrame:
    key = KEY_BY_TABLE[table_name]
    compare_columns = [
        column for column in df.columns if column not in ENTRY_VERSION_COLUMNS
    ]
    candidates = with_bitmap_position(df.dropna(subset=[key]), key)
    if fits_broadcast(duplicate_blocks):
        candidates = candidates.join(
            broadcast(duplicate_blocks), "block_start", "left_semi"
        )
    variants = candidates.groupBy(*compare_columns).count()
    key_counts = variants.groupBy(key).agg(
        F.sum("count").alias("rows"), count("*").alias("variants")
    )
    agg_exprs = [f"{expr} AS {metric}" for metric, expr in KEY_CHECK_AGGREGATES.items()]
    return key_counts.selectExpr(
        f"'{table_name}' AS table_name", f"'{key}' AS column_name", *agg_exprs
    )
