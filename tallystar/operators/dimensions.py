"""Dimension rows that can be generated rather than ingested: calendar dates and placeholder customers."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod

from tallystar.functions.periods import date_key, year_month
from tallystar.model import DATE, Star, build_schema
from tallystar.operators.joins import lookup_join
from tallystar.sources.literals import create_lookup_table


def _generate_calendar_rows(date_range: DataFrame) -> DataFrame:
    """Generate calendar rows from `first_day` through `last_day`, or none if either is null or they are reversed."""
    days = date_range.filter("first_day <= last_day").selectExpr(
        "explode(sequence(first_day, last_day)) AS full_date"
    )
    return days.withColumns(
        {"date_key": date_key("full_date"), "year_month": year_month("full_date")}
    ).selectExpr(
        "date_key",
        "full_date",
        "day(full_date) AS day",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "quarter(full_date) AS quarter",
        "year(full_date) AS year",
        "year(full_date) AS fiscal_year",
        "year_month",
        "CAST(full_date = last_day(full_date) AS INT) AS is_month_end",
    )


def build_calendar_dim(
    spark: SparkSession, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Build a calendar with one row per day from `start` to `end` inclusive. The fiscal year is the calendar year."""
    return _generate_calendar_rows(
        create_lookup_table(
            spark, [(start, end)], build_schema(first_day=DATE, last_day=DATE)
        )
    )


def build_covering_calendar(df: DataFrame, year: str) -> DataFrame:
    """Build a calendar of full years, from the minimum to the maximum value of the `year` expression in `df`."""
    return _generate_calendar_rows(
        df.selectExpr(
            f"make_date(min({year}), 1, 1) AS first_day",
            f"make_date(max({year}), 12, 31) AS last_day",
        )
    )


def build_calendar_extension(calendar: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the rows that extend the calendar through the end of the year of the feed's latest sale."""
    start_date = calendar.selectExpr("date_add(max(full_date), 1)").scalar()
    date_range = feed.selectExpr(
        "make_date(year(max(sale_date)), 12, 31) AS last_day"
    ).withColumn("first_day", start_date)
    return _generate_calendar_rows(date_range)


def build_customer_dim(customer_ids: DataFrame, regions: DataFrame) -> DataFrame:
    """Build a row for each `customer_id`, deriving the name, segment and a round-robin region from the id alone."""
    indexed_regions = regions.selectExpr(
        "region_id", "row_number() OVER (ORDER BY region_id) % count(*) OVER () AS turn"
    )
    region_index = pmod(
        "customer_id", regions.selectExpr("nullif(count(*), 0)").scalar()
    )
    return lookup_join(
        customer_ids.withColumn("turn", region_index),
        indexed_regions,
        ["turn"],
        "left",
        spread_by="customer_id",
    ).selectExpr(
        "customer_id",
        "format_string('Customer %03d', customer_id) AS customer_name",
        """CASE WHEN customer_id % 5 = 0 THEN 'Enterprise'
                WHEN customer_id % 2 = 0 THEN 'SMB' ELSE 'Consumer' END AS segment""",
        "region_id",
    )


def build_placeholder_customers(star: Star, feed: DataFrame) -> DataFrame:
    """Build placeholder rows for customers that appear in the fact table or the feed but not in `dim_customer`."""
    customer_ids = (
        star.fact.select("customer_id")
        .union(feed.select("customer_id"))
        .dropna()
        .distinct()
    )
    missing_ids = customer_ids.join(star["dim_customer"], "customer_id", "left_anti")
    return build_customer_dim(missing_ids, star["dim_region"])
