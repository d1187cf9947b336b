"""Date keys and period labels. Arguments are column names or SQL expressions."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr


def date_key(date_expr: str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return expr(
        f"year({date_expr}) * 10000L + month({date_expr}) * 100 + day({date_expr})"
    )


def year_month(date_expr: str) -> Column:
    """Format a date or timestamp as YYYY-MM."""
    return expr(f"substring_index(CAST(CAST({date_expr} AS DATE) AS STRING), '-', 2)")


def month_label(index_expr: str) -> Column:
    """Format a month index as YYYY-MM."""
    return expr(
        f"format_string('%04d-%02d', ({index_expr}) div 12, ({index_expr}) % 12 + 1)"
    )


def month_index(label: str) -> int:
    """Parse a YYYY-MM label into the number of months since year 0, so consecutive months differ by one."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", label):
        raise ValueError(f"expected a month as YYYY-MM, got {label!r}")
    return int(label[:4]) * 12 + int(label[5:]) - 1


def revenue_column_name(year: int) -> str:
    """Return the report column name for a fiscal year's revenue."""
    return f"fy{year:d}_revenue"
