"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exp,
    from_json,
    lit,
    regexp_count,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Matches the same words as `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count() -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def map_text_bytes(func: Callable[[bytes], Any], return_type: str) -> Column:
    """Apply `func` to the UTF-8 bytes of each `text` value using an Arrow UDF. Nulls are passed as empty bytes."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py() or b"") for text in texts], arrow_type)

    return map_batch(col("text").cast("binary"))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal for lookups. It is sent to the JVM as one string, whereas `lit` needs a call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def logistic(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))
