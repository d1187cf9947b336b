"""Parse delivered CSV files into typed columns, handling each line independently.

Spark's CSV parser is too permissive for bookings: an unclosed quote consumes the input after it, and "58,74" is read
as 5874. This module accepts a line only if it matches a regex derived from the target schema.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tallystar.model import COLUMN_DEFAULTS, SCHEMAS

# Ordering columns for lines with the same key: the highest values identify the latest delivery.
LINE_VERSION_COLUMNS = ("file_name", "line_no")

# A field has no quotes, or is fully quoted with inner quotes doubled. Possessive quantifiers keep matching linear.
ANY_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
NON_EMPTY_FIELD_PATTERN = r'(?:"(?:[^"]++|"")++"|[^",]++)'
INTEGER_PATTERN = r"-?[0-9]++"
AMOUNT_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]++)?"


def _field_pattern(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return NON_EMPTY_FIELD_PATTERN
    number_pattern = (
        AMOUNT_PATTERN if isinstance(field.dataType, DecimalType) else INTEGER_PATTERN
    )
    empty_pattern = '|""|' if field.name in COLUMN_DEFAULTS else ""
    return f'(?:{number_pattern}|"{number_pattern}"{empty_pattern})'


def _line_matches(pattern: str) -> str:
    return rf"raw_line RLIKE r'\A{pattern}\z'"


def _split_fields_expr(schema: StructType) -> str:
    """Return a SQL expression that splits a well-formed line into an array of unquoted fields."""
    if not any(isinstance(field.dataType, StringType) for field in schema):
        return """split(replace(raw_line, '"'), ',')"""
    unquote_expr = """if(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    return f"transform(regexp_extract_all(raw_line || ',', r'({ANY_FIELD_PATTERN}),'), f -> {unquote_expr})"


def _value(field: StructField, position: int) -> str:
    value_expr = f"fields[{position}]"
    if field.name in COLUMN_DEFAULTS:
        value_expr = (
            f"if({value_expr} = '', '{COLUMN_DEFAULTS[field.name]}', {value_expr})"
        )
    return f"try_cast({value_expr} AS {field.dataType.simpleString()}) AS {field.name}"


def _format_error_expr(schema: StructType) -> str:
    """Return a SQL expression for a line's format error. Well-formed lines yield null after a single regex match."""
    presence_patterns = [
        ANY_FIELD_PATTERN if name in COLUMN_DEFAULTS else NON_EMPTY_FIELD_PATTERN
        for name in schema.names
    ]
    return f"""CASE WHEN {_line_matches(",".join(map(_field_pattern, schema)))} THEN NULL
                    WHEN raw_line = '{",".join(schema.names)}' THEN 'repeated_header'
                    WHEN NOT {_line_matches(f"{ANY_FIELD_PATTERN}(?:,{ANY_FIELD_PATTERN})*+")} THEN 'bad_quoting'
                    WHEN NOT {_line_matches(",".join([ANY_FIELD_PATTERN] * len(schema)))} THEN 'wrong_field_count'
                    WHEN NOT {_line_matches(",".join(presence_patterns))} THEN 'empty_field'
                    ELSE 'unreadable_number' END"""


def parse_lines(lines: DataFrame, table_name: str) -> DataFrame:
    """Parse and validate the lines delivered for `table_name`, setting `status` to skipped, rejected or good.

    Each file's first line and any empty lines are skipped. Rejected lines keep their `raw_line` and get a `reason`.
    Good lines populate the table's columns, with amounts rounded to cents (half away from zero).
    """
    schema = SCHEMAS[table_name]
    cast_exprs = [_value(field, position) for position, field in enumerate(schema)]
    overflow_condition = " OR ".join(f"{name} IS NULL" for name in schema.names)
    return (
        lines.filter(col("table_name") == table_name)
        .selectExpr(
            "*",
            "line_no = 1 OR raw_line = '' AS skipped",
            f"{_format_error_expr(schema)} AS fault",
        )
        .selectExpr(
            "*", f"if(fault IS NULL, {_split_fields_expr(schema)}, NULL) AS fields"
        )
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            "*",
            f"if(skipped, NULL, coalesce(fault, if({overflow_condition}, 'out_of_range', NULL))) AS reason",
        )
        .selectExpr(
            *LINE_VERSION_COLUMNS,
            "CASE WHEN skipped THEN 'skipped' WHEN reason IS NULL THEN 'good' ELSE 'rejected' END AS status",
            "reason",
            "if(reason IS NULL, NULL, raw_line) AS raw_line",
            *schema.names,
        )
    )


def count_lines_by_status(parsed_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Count the skipped, rejected, superseded and loaded lines in each file.

    `loaded_df` has the `file_name` of each row currently in the table; all other good lines count as superseded.
    """
    statuses = parsed_df.select("file_name", "status").union(
        loaded_df.selectExpr("file_name", "'loaded' AS status")
    )
    counts = statuses.groupBy("file_name").agg(
        *[
            expr(f"count_if(status = '{status}') AS {status}")
            for status in ("skipped", "rejected", "good", "loaded")
        ]
    )
    return counts.selectExpr(
        "file_name",
        "skipped + rejected + good AS lines",
        "skipped",
        "rejected",
        "good - loaded AS superseded",
        "loaded",
    ).filter("lines > 0")
