"""Builders for small test tables. All names, IDs and amounts are synthetic."""

import datetime as dt
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallystar.model import SCHEMAS

_next_id = count(1_000_000)


def money(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.01"))


def make_calendar(first_year: int, last_year: int) -> list[dict]:
    start = dt.date(first_year, 1, 1)
    end = dt.date(last_year, 12, 31)
    days = [start + dt.timedelta(offset) for offset in range((end - start).days + 1)]
    return [
        {
            "date_key": int(f"{day:%Y%m%d}"),
            "full_date": day,
            "day": day.day,
            "month": day.month,
            "month_name": f"{day:%B}",
            "quarter": (day.month + 2) // 3,
            "year": day.year,
            "fiscal_year": day.year,
            "year_month": f"{day:%Y-%m}",
            "is_month_end": int((day + dt.timedelta(1)).day == 1),
        }
        for day in days
    ]


def line(day: str, revenue, profit=0, **overrides) -> dict:
    """Build a consistent fact row for one unit sold on `day` (YYYY-MM-DD). Dimension IDs default to 1."""
    revenue, cost = money(revenue), money(revenue) - money(profit)
    return {
        "transaction_id": next(_next_id),
        "date_key": int(day.replace("-", "")),
        **dict.fromkeys(
            ["product_id", "region_id", "channel_id", "customer_id", "quantity"], 1
        ),
        **dict.fromkeys(["unit_price", "gross_revenue", "net_revenue"], revenue),
        **dict.fromkeys(["unit_cost", "total_cost"], cost),
        "discount_amt": money(0),
        "gross_profit": money(profit),
        **overrides,
    }


def feed_entry(
    entry_id: int,
    received_at: str,
    transaction_id: int | None,
    sale_date: str | None,
    **overrides,
) -> dict:
    """Build a feed row for one unit with no discount. Dimension IDs default to 1."""
    return {
        "entry_id": entry_id,
        "received_at": dt.datetime.fromisoformat(received_at),
        "transaction_id": transaction_id,
        "sale_date": sale_date and dt.date.fromisoformat(sale_date),
        **dict.fromkeys(
            ["product_id", "region_id", "channel_id", "customer_id", "quantity"], 1
        ),
        "discount_rate": None,
        **overrides,
    }


def make_csv_lines(file_name: str, table: str, *lines: str) -> list[tuple]:
    """Build the `csv_lines` rows for a file containing the table's header followed by the given lines."""
    return [
        (file_name, line_no, table, text)
        for line_no, text in enumerate([",".join(SCHEMAS[table].names), *lines], 1)
    ]


DEFAULT_DIMENSIONS = {
    "dim_date": make_calendar(2023, 2025),
    "dim_product": [
        (1, "Kettle", "Kitchen", money(4), money(10)),
        (2, "Lamp", "Lighting", money(1), money(1)),
    ],
    "dim_region": [(1, "North", "Arvenia"), (2, "South", "Arvenia")],
    "dim_channel": [(1, "Online"), (2, "Retail"), (3, "Wholesale")],
    "dim_customer": [
        (customer_id, f"Buyer {customer_id}", "SMB", 1) for customer_id in range(1, 21)
    ],
}


def write_table(path: Path, name: str, rows) -> None:
    """Write tuples or dicts as one Parquet file with the table's declared schema."""
    schema = SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_folder(folder: Path, **tables) -> str:
    """Write every table in the model. Omitted tables use the default dimensions or are left empty."""
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet",
            name,
            {**DEFAULT_DIMENSIONS, **tables}.get(name, []),
        )
    return str(folder)
