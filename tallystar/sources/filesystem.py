"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can access."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def get_last_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last name in sort order that matches a glob pattern, or None, without fetching the other names."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file atomically. If it already exists, leave it unchanged and return False."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)


def make_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/tallystar-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def read_parquet_column_names(spark: SparkSession, uri: str) -> set[str]:
    """Read the column names from a Parquet file's footer. Unlike schema inference, this does not trigger a job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    conf = fs.getConf()
    input_file = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(hadoop_path, conf)
    options = (
        _get_java_class(spark, "org.apache.parquet.HadoopReadOptions")
        .builder(conf)
        .build()
    )
    reader = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file, options
    )
    try:
        schema = reader.getFileMetaData().getSchema()
        return {schema.getFieldName(index) for index in range(schema.getFieldCount())}
    finally:
        reader.close()
