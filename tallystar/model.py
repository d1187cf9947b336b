"""The data model: the six tables of the sales star schema, the raw inputs and the planned sales mix weights."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(4, 3)


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema with the columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "fact_sales": build_schema(
        transaction_id=BIGINT,
        date_key=BIGINT,
        product_id=BIGINT,
        region_id=BIGINT,
        channel_id=BIGINT,
        customer_id=BIGINT,
        quantity=INT,
        unit_price=MONEY,
        unit_cost=MONEY,
        gross_revenue=MONEY,
        discount_amt=MONEY,
        net_revenue=MONEY,
        total_cost=MONEY,
        gross_profit=MONEY,
    ),
    "dim_date": build_schema(
        date_key=BIGINT,
        full_date=DATE,
        day=INT,
        month=INT,
        month_name=TEXT,
        quarter=INT,
        year=INT,
        fiscal_year=INT,
        year_month=TEXT,
        is_month_end=INT,
    ),
    "dim_product": build_schema(
        product_id=BIGINT,
        product_name=TEXT,
        category=TEXT,
        unit_cost=MONEY,
        unit_price=MONEY,
    ),
    "dim_region": build_schema(region_id=BIGINT, region_name=TEXT, country=TEXT),
    "dim_channel": build_schema(channel_id=BIGINT, channel_name=TEXT),
    "dim_customer": build_schema(
        customer_id=BIGINT, customer_name=TEXT, segment=TEXT, region_id=BIGINT
    ),
    "sales_feed": build_schema(
        entry_id=BIGINT,
        received_at=TimestampNTZType(),
        transaction_id=BIGINT,
        sale_date=DATE,
        product_id=BIGINT,
        region_id=BIGINT,
        channel_id=BIGINT,
        customer_id=BIGINT,
        quantity=INT,
        discount_rate=RATE,
    ),
    "csv_lines": build_schema(
        file_name=TEXT, line_no=BIGINT, table_name=TEXT, raw_line=TEXT
    ),
    "month_weights": build_schema(year=INT, month=INT, weight=INT),
    "product_weights": build_schema(product_id=BIGINT, weight=INT),
    "region_weights": build_schema(year=INT, region_id=BIGINT, weight=INT),
    "channel_weights": build_schema(year=INT, channel_id=BIGINT, weight=INT),
}

# Maps each foreign key of the fact table to its dimension table, whose primary key has the same name.
DIMENSION_BY_KEY = {
    "date_key": "dim_date",
    "product_id": "dim_product",
    "region_id": "dim_region",
    "channel_id": "dim_channel",
    "customer_id": "dim_customer",
}
STAR_TABLES = ("fact_sales", *DIMENSION_BY_KEY.values())
FACT_COLUMNS = tuple(SCHEMAS["fact_sales"].names)

# The key column of each table. It is not unique in the feed, where lines can be corrected or redelivered.
KEY_BY_TABLE = {
    "fact_sales": "transaction_id",
    "sales_feed": "transaction_id",
    **{table: key for key, table in DIMENSION_BY_KEY.items()},
}

# Default values for optional input columns.
COLUMN_DEFAULTS = {"discount_amt": 0, "is_month_end": 0}


class Star:
    """The tables of a sales star schema, accessed by name. Tables are loaded lazily, so unused ones need not exist."""

    def __init__(self, table_loader: Callable[[str], DataFrame]):
        self._open_table = cache(table_loader)

    @classmethod
    def of(cls, **tables: DataFrame) -> Star:
        """Create a `Star` from existing DataFrames."""
        return cls(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @property
    def fact(self) -> DataFrame:
        """The fact table of transaction lines."""
        return self["fact_sales"]

    def tables(self) -> dict[str, DataFrame]:
        """Return all six tables by name, starting with the fact table."""
        return {name: self[name] for name in STAR_TABLES}

    def register_views(self) -> None:
        """Register each of the six tables as a temporary view of the same name for `spark.sql`."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def replace(self, **tables: DataFrame) -> Star:
        """Return a new `Star` that replaces the given tables and shares the rest with this one."""
        return Star(lambda name: tables[name] if name in tables else self[name])
