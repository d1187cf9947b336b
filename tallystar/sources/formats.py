"""Typed Parquet, CSV and JSON readers and writers that round-trip data losslessly."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, monotonically_increasing_id
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

# RFC 4180: a header row, with quotes inside quoted fields escaped by doubling.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads both an empty field and "" as null unless `nullValue` is set to another string. This sentinel uses
# Unicode noncharacters, which are reserved for internal use and do not occur in exchanged text.
SENTINEL_TEXT = "\ufdd0\ufdd1\ufdd2"


def export_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header to a new folder. Nulls are written as empty fields and empty strings as `""`.

    Files are written in parallel; reading them in filename order preserves the order of a sorted DataFrame.
    """
    rows.write.options(**CSV_DIALECT, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a mismatched header, malformed record or invalid number.

    Pass `line_end=None` for files of unknown origin to auto-detect line endings, including inside quoted fields.
    """
    # Spark's decimal parser strips commas and would parse "58,74" as 5874.
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in decimal_cols else f
            for f in schema
        ]
    )
    # Only strings can contain line breaks, so files without string columns stay splittable.
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    reader = spark.read.options(
        **CSV_DIALECT,
        nullValue=SENTINEL_TEXT,
        multiLine=has_strings,
        mode="FAILFAST",
        enforceSchema=False,
    )
    df = reader.csv(
        [paths] if isinstance(paths, str) else list(paths),
        schema=read_schema,
        lineSep=line_end,
    )
    return df.selectExpr(
        *[
            _strict_cast_sql(field) if field.name in decimal_cols else f"`{field.name}`"
            for field in schema
        ]
    )


def group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the files under `path` by lowercased header, taken from the first line that starts with an identifier."""
    lines = (
        spark.read.text(path)
        .filter("_metadata.file_block_start = 0")
        .filter(col("value").rlike('^"?[A-Za-z_]'))
    )
    indexed_lines = lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("place")
    )
    files_by_header = defaultdict(list)
    for file, header in sorted(
        indexed_lines.groupBy("file_path").agg(min_by("value", "place")).collect()
    ):
        files_by_header[
            tuple(name.strip('"') for name in header.lower().split(","))
        ].append(file)
    return dict(files_by_header)


def _strict_cast_sql(field: StructField) -> str:
    column = f"`{field.name}`"
    error_expr = f"raise_error(concat('unreadable number in {field.name}: ', {column}))"
    cast_expr = (
        f"coalesce(try_cast({column} AS {field.dataType.simpleString()}), {error_expr})"
    )
    return f"CASE WHEN {column} IS NOT NULL THEN {cast_expr} END AS {column}"


class FileFormat(NamedTuple):
    """Functions for writing a table to a new folder and reading such folders with a known schema."""

    write: Callable[[DataFrame, str], None]
    read: Callable[[SparkSession, list[str], StructType], DataFrame]


FORMATS = {
    "csv": FileFormat(export_csv, read_csv),
    "json": FileFormat(
        lambda rows, path: rows.write.json(path, ignoreNullFields=False),
        lambda spark, paths, schema: spark.read.json(
            paths, schema=schema, mode="FAILFAST"
        ),
    ),
    "parquet": FileFormat(
        lambda rows, path: rows.write.parquet(path),
        lambda spark, paths, schema: spark.read.schema(schema).parquet(*paths),
    ),
}
