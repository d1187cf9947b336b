"""Queries for the five aggregate extracts."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import extracts
from tallystar.queries.sql_parts import (
    CATEGORIES,
    CUSTOMERS_WITH_REGION,
    DATED_LINES,
    cents,
)
from tallystar.sources.tables import load_star

_REVENUE = f"{cents('sum(net_revenue)')} AS net_revenue"
_PROFIT = f"{cents('sum(gross_profit)')} AS gross_profit"


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly transaction counts, revenue and profit, with amounts exact to the cent."""
    return extracts.monthly_kpis(load_star(spark, folder))


MONTHLY_KPIS_SQL = f"""
SELECT year_month, year, month, count(*) AS transactions, {_REVENUE}, {_PROFIT}
FROM {DATED_LINES} GROUP BY ALL
ORDER BY year_month"""


def regional_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and profit per sale region and month."""
    return extracts.regional_monthly(load_star(spark, folder))


REGIONAL_MONTHLY_SQL = f"""
SELECT region_name, year, month, year_month, {_REVENUE}, {_PROFIT}
FROM {DATED_LINES} JOIN dim_region USING (region_id) GROUP BY ALL
ORDER BY region_name, year_month"""


def channel_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per channel and month."""
    return extracts.channel_monthly(load_star(spark, folder))


CHANNEL_MONTHLY_SQL = f"""
SELECT channel_name, year, year_month, {_REVENUE}
FROM {DATED_LINES} JOIN dim_channel USING (channel_id) GROUP BY ALL
ORDER BY year_month, channel_name"""


def category_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and profit per product category and month."""
    return extracts.category_monthly(load_star(spark, folder))


CATEGORY_MONTHLY_SQL = f"""
SELECT category, year_month, {_REVENUE}, {_PROFIT}
FROM {DATED_LINES} JOIN {CATEGORIES} USING (product_id) GROUP BY ALL
ORDER BY year_month, category"""


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime revenue and profit for each customer with at least one transaction."""
    return extracts.customer_summary(load_star(spark, folder))


CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, customer_name, segment, customer_region AS region_name,
       {cents("sum(net_revenue)")} AS total_revenue, {cents("sum(gross_profit)")} AS total_gross_profit
FROM fact_sales JOIN {CUSTOMERS_WITH_REGION} USING (customer_id) GROUP BY ALL
ORDER BY total_revenue DESC, customer_id"""
