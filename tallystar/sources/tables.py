"""Read and write the model's tables using their declared schemas.

An input folder is either the output of another job or contains one `<table>.parquet` or `<table>.csv` per table,
each a single file or a folder of files.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from tallystar.errors import SchemaError
from tallystar.model import COLUMN_DEFAULTS, SCHEMAS, TEXT, Star
from tallystar.sources import filesystem
from tallystar.sources.csv_pieces import split_large_csv_files
from tallystar.sources.formats import group_files_by_header, read_csv
from tallystar.sources.store import Store, partition_by_label

# Up to this many Parquet files, reading each footer is faster than running a job to find files that may lack columns.
MAX_DIRECT_FOOTER_READS = 8


def load_star(spark: SparkSession, folder: str) -> Star:
    """Load the star schema from a folder. All tables are pinned to one release, even if a newer one is published."""
    source = Store(spark, folder)
    return Star(lambda name: open_table(source, name))


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a single model table, such as `sales_feed` or `product_weights`."""
    return open_table(Store(spark, folder), name)


def load_planned_mix(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Load the four weight tables, keyed by dimension: month, product, region and channel."""
    source = Store(spark, folder)
    names = [name for name in SCHEMAS if name.endswith("_weights")]
    return {name.removesuffix("_weights"): open_table(source, name) for name in names}


def open_table(source: Store, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a table with exactly the declared columns.

    Each file is validated separately. Columns that have a default are filled with it where missing or null.
    Raises `SchemaError` if any file is missing a column that has no default.
    """
    spark = source.spark
    base_path = f"{source.folder}/{name}"
    schema = schema or SCHEMAS[name]
    if name in source:
        return conform_to_schema(source.read(name), name, schema, source.folder)
    if filesystem.get_last_name(spark, f"{base_path}.parquet"):
        return _open_parquet(spark, f"{base_path}.parquet", name, schema)
    if filesystem.get_last_name(spark, f"{base_path}.csv"):
        return _open_csv(spark, f"{base_path}.csv", name, schema)
    raise FileNotFoundError(f"{source.folder} holds no table {name}")


def bootstrap_table(target: Store, name: str, fallback: str | None = None) -> None:
    """Initialize a table in `target` before a job modifies it, unless it already exists there.

    Copies the unversioned file in the target folder, which a release would otherwise shadow, or else the table in the
    `fallback` folder, if given. The fact table is partitioned by month so that merges rewrite only affected months.
    """
    if name in target:
        return
    if filesystem.get_last_name(
        target.spark, f"{target.folder}/{name}.{{parquet,csv}}"
    ):
        df = open_table(target, name)
    elif fallback is not None:
        df = load_table(target.spark, fallback, name)
    else:
        return
    target.write(
        name,
        partition_by_label(df, sale_month_partition()) if name == "fact_sales" else df,
    )


def conform_to_schema(
    df: DataFrame, name: str, schema: StructType, origin: str
) -> DataFrame:
    """Validate required columns, fill defaults and cast to `schema`, as `open_table` does. Errors include `origin`."""
    _require_columns(name, schema, df.columns, origin)
    return _cast_to_schema(df, schema)


def _open_parquet(
    spark: SparkSession, path: str, name: str, schema: StructType
) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    if filesystem.count_input_files(df) <= MAX_DIRECT_FOOTER_READS:
        files_to_validate = df.inputFiles()
    else:
        # A file that is missing a column has a null in its first row. Predicate pushdown lets executors skip valid
        # files using the null counts in their footers, without reading any rows.
        has_null = " OR ".join(
            f"`{column}` IS NULL"
            for column in schema.names
            if column not in COLUMN_DEFAULTS
        )
        first_rows = df.filter(has_null).filter("_metadata.row_index = 0")
        files_to_validate = [
            uri for (uri,) in first_rows.select("_metadata.file_path").collect()
        ]
    for uri in files_to_validate:
        partition_cols = re.findall(r"/([^/=]+)=[^/]*(?=/)", uri)
        _require_columns(
            name,
            schema,
            [*filesystem.read_parquet_column_names(spark, uri), *partition_cols],
            uri,
        )
    return _cast_to_schema(df, schema)


def _open_csv(
    spark: SparkSession, path: str, name: str, schema: StructType
) -> DataFrame:
    """Read CSV with one scan per distinct header. Each scan lists the whole folder but opens only matching files."""
    schema_cols, files_by_header = tuple(schema.names), group_files_by_header(
        spark, path
    )
    for header, files in files_by_header.items():
        _require_columns(name, schema, header, files[0])
    non_string_cols = {field.name for field in schema if field.dataType != TEXT}
    if (
        not non_string_cols.issuperset(chain(*files_by_header))
        and (split_path := split_large_csv_files(spark, path)) != path
    ):
        path, files_by_header = split_path, group_files_by_header(spark, split_path)
    nonstandard_files = {
        header: files
        for header, files in files_by_header.items()
        if header != schema_cols
    }

    def read_files(header: Sequence[str], file_filter: Column) -> DataFrame:
        read_schema = StructType(
            [
                schema[col] if col in schema_cols else StructField(col, TEXT)
                for col in header
            ]
        )
        return _cast_to_schema(
            read_csv(spark, path, read_schema, line_end=None).filter(file_filter),
            schema,
        )

    file_path = F.col("_metadata.file_path")
    df = read_files(
        schema_cols, ~file_path.isin(list(chain(*nonstandard_files.values())))
    )
    for header, files in nonstandard_files.items():
        df = df.union(read_files(header, file_path.isin(files)))
    return df


def _require_columns(
    name: str, schema: StructType, actual_cols: Collection[str], origin: str
) -> None:
    actual_cols = {column.lower() for column in actual_cols}
    if missing := [
        column
        for column in schema.names
        if column not in actual_cols and column not in COLUMN_DEFAULTS
    ]:
        raise SchemaError(
            f"{name} lacks required columns: {', '.join(missing)} (in {origin})"
        )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in schema order, fill in defaults and cast to the declared types."""
    actual_cols = {column.lower() for column in df.columns}
    exprs = {
        column: f"`{column}`" if column in actual_cols else "NULL"
        for column in schema.names
    }
    for column in exprs.keys() & COLUMN_DEFAULTS.keys():
        exprs[column] = f"coalesce({exprs[column]}, {COLUMN_DEFAULTS[column]})"
    return df.selectExpr(
        *[
            f"CAST({exprs[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def sale_month_partition() -> Column:
    """Return the fact table's partition expression: YYYY-MM, or `undated` if `date_key` has no valid month."""
    return expr(
        """CASE WHEN date_key BETWEEN 10000101 AND 99991231 AND date_key div 100 % 100 BETWEEN 1 AND 12
                THEN overlay(CAST(date_key div 100 AS STRING), '-', 5, 0) ELSE 'undated' END"""
    )


def write_star(star: Star, target: Store) -> None:
    """Replace all six tables in `target`, partitioning the fact table by month. The caller validates and publishes."""
    target.write_all(
        {
            **star.tables(),
            "fact_sales": partition_by_label(star.fact, sale_month_partition()),
        }
    )
