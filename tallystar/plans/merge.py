"""Versioned upserts into a stored table, rewriting only the partitions that contain updated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructField, StructType

from tallystar.model import KEY_BY_TABLE, SCHEMAS, TEXT
from tallystar.operators.joins import (
    fits_broadcast,
    lookup_join,
    materialize_unless_small,
)
from tallystar.operators.keysets import prefilter_by_keys
from tallystar.sources.scratch import materialize
from tallystar.sources.store import (
    PARTITION_COLUMN,
    Store,
    label_of,
    partition_by_label,
)

ORIGIN_FIELD = StructField("origin", TEXT)


def upsert_newer(
    target: Store,
    table: str,
    incoming: DataFrame,
    version_columns: Sequence[str],
    matched_origin: str = "'replaced'",
    part_label: Column | None = None,
) -> None:
    """Upsert `incoming` (one row per key), replacing stored rows whose version is older or null.

    `incoming` contains the table's columns and `version_columns`. Versions are stored with each row, so replayed or
    stale rows are ignored. An `origin` column is also stored: `inserted` for new rows, or the SQL expression
    `matched_origin` for updated rows, which can reference their old values as `stored_<column>`. If `part_label` is
    given, the output is partitioned by that expression.
    """
    if not target.parts(table):
        target.write(
            table,
            _apply_partitioning(
                incoming.selectExpr("*", "'inserted' AS origin"), part_label
            ),
        )
        return

    key = KEY_BY_TABLE[table]
    fields = {
        field.name: field
        for field in (*target.schema(table), *incoming.schema, ORIGIN_FIELD)
    }
    schema = StructType(list(fields.values()))
    stored = target.read(table, schema=schema).withColumn(
        "label", lit("") if part_label is None else part_label
    )
    changes = materialize(
        _get_effective_changes(incoming, stored, key, version_columns, matched_origin)
    )
    if not changes.isEmpty():
        replace_rows(
            target,
            table,
            key,
            changes.filter("label IS NOT NULL"),
            changes.select(*fields),
            part_label,
        )


def replace_rows(
    target: Store,
    table: str,
    key: str,
    stale_rows: DataFrame,
    rows: DataFrame,
    part_label: Column | None,
) -> None:
    """Delete the keys in `stale_rows` and append `rows`, rewriting only the partitions listed in `stale_rows.label`."""
    # Safe to collect: there is at most one label per stored partition.
    labels = {label for (label,) in stale_rows.select("label").distinct().collect()}
    affected_parts = target.parts(table, labels) if labels else []
    stored = target.read(table, affected_parts, rows.schema)
    stale_keys = materialize_unless_small(stale_rows.select(key).distinct())
    if (
        part_label is not None
        and all(map(label_of, affected_parts))
        and fits_broadcast(stale_keys)
    ):
        # The broadcast anti join preserves the existing partitioning, so only the new rows need a shuffle.
        unchanged = stored.join(broadcast(stale_keys), key, "left_anti")
        merged = unchanged.withColumn(PARTITION_COLUMN, part_label).unionByName(
            _apply_partitioning(rows, part_label)
        )
    else:
        merged = _apply_partitioning(
            lookup_join(stored, stale_keys, [key], "left_anti").unionByName(rows),
            part_label,
        )
    target.append(table, merged, replacing=affected_parts)


def _apply_partitioning(df: DataFrame, part_label: Column | None) -> DataFrame:
    return df if part_label is None else partition_by_label(df, part_label)


def _get_effective_changes(
    incoming: DataFrame,
    stored: DataFrame,
    key: str,
    version_columns: Sequence[str],
    matched_origin: str,
) -> DataFrame:
    """Return the incoming rows to insert or update, with the columns of `stored`.

    Columns missing from `incoming` come from the matched row: its partition `label` and other sources' version columns.
    """
    existing = prefilter_by_keys(stored, incoming, key).withColumnsRenamed(
        {c: f"stored_{c}" for c in stored.columns if c != key}
    )
    stored_version = [f"stored_{column}" for column in version_columns]
    inherited_columns = [
        f"stored_{c} AS {c}"
        for c in stored.columns
        if c not in (*incoming.columns, ORIGIN_FIELD.name)
    ]
    return (
        incoming.join(existing, key, "left")
        .filter(
            f"{stored_version[0]} IS NULL OR struct({', '.join(version_columns)}) > struct({', '.join(stored_version)})"
        )
        .selectExpr(
            *incoming.columns,
            *inherited_columns,
            f"nvl2(stored_label, {matched_origin}, 'inserted') AS origin",
        )
    )


def read_merged(target: Store, table: str) -> DataFrame:
    """Read a table's base columns plus `origin`: the row's last merge action, or `kept` if no merge has written it."""
    return target.read(
        table, schema=StructType([*SCHEMAS[table], ORIGIN_FIELD])
    ).fillna({"origin": "kept"})


def append_new_rows(
    target: Store, table: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Append rows to a log table, such as a quarantine table, skipping keys that already exist."""
    if table in target:
        df = df.join(target.read(table), list(keys), "left_anti").select(*df.columns)
    target.append(table, df)
