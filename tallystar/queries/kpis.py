"""Queries for the ten monthly review KPIs."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import kpis
from tallystar.queries.defaults import PRIOR_YEAR, YEAR
from tallystar.queries.extracts import CUSTOMER_SUMMARY_SQL
from tallystar.queries.sql_parts import (
    CATEGORIES,
    DATED_LINES,
    cents,
    fraction,
    percent,
    whole,
)
from tallystar.sources.tables import load_star

_MONTHS = f"""(
    SELECT year_month, year, month, sum(net_revenue) AS revenue,
           lag(revenue) OVER (ORDER BY year_month) AS prior, lag(revenue, 12) OVER (ORDER BY year_month) AS last_year
    FROM {DATED_LINES} GROUP BY year_month, year, month)"""


def monthly_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction count, revenue, profit and margin per month."""
    return kpis.monthly_margin(load_star(spark, folder))


MONTHLY_MARGIN_SQL = f"""
SELECT year_month, count(*) AS transactions, {whole("sum(net_revenue)")} AS net_revenue,
       {whole("sum(gross_profit)")} AS gross_profit,
       {percent("sum(gross_profit)", "sum(net_revenue)")} AS gross_margin_pct
FROM {DATED_LINES} GROUP BY year_month
ORDER BY year_month"""


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue with month-over-month and year-over-year growth."""
    return kpis.revenue_growth(load_star(spark, folder))


REVENUE_GROWTH_SQL = f"""
SELECT year_month, {whole("revenue")} AS net_revenue,
       {whole("prior")} AS prior_month_revenue, {percent("revenue - prior", "prior")} AS mom_growth_pct,
       {whole("last_year")} AS same_month_last_year, {percent("revenue - last_year", "last_year")} AS yoy_growth_pct
FROM {_MONTHS}
ORDER BY year_month"""


def ytd_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return year-to-date revenue for each month."""
    return kpis.ytd_revenue(load_star(spark, folder))


YTD_REVENUE_SQL = f"""
SELECT year, month, {whole("revenue")} AS month_revenue,
       {whole("sum(revenue) OVER (PARTITION BY year ORDER BY month)")} AS ytd_revenue
FROM {_MONTHS}
ORDER BY year, month"""


def rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue with its three-month rolling average."""
    return kpis.rolling_revenue(load_star(spark, folder))


ROLLING_REVENUE_SQL = f"""
SELECT year_month, {whole("revenue")} AS net_revenue,
       {whole("((sum(revenue) OVER recent * 100)::HUGEINT // count(*) OVER recent)::DECIMAL(30,0) * 0.01")}
           AS rolling_3mo_avg
FROM {_MONTHS} WINDOW recent AS (ORDER BY year_month ROWS 2 PRECEDING)
ORDER BY year_month"""


def region_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each region's revenue across two fiscal years, sorted by growth ascending."""
    return kpis.region_yoy(load_star(spark, folder), PRIOR_YEAR, YEAR)


REGION_YOY_SQL = f"""
SELECT region_name, {whole("earlier")} AS fy2024_revenue, {whole("later")} AS fy2025_revenue,
       {percent("later - earlier", "earlier")} AS yoy_growth_pct
FROM (SELECT region_name, sum(net_revenue) FILTER (year = 2024) AS earlier,
             sum(net_revenue) FILTER (year = 2025) AS later
      FROM {DATED_LINES} JOIN dim_region USING (region_id) GROUP BY region_name)
ORDER BY yoy_growth_pct NULLS FIRST, region_name"""


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return kpis.top_customers(load_star(spark, folder))


TOP_CUSTOMERS_SQL = f"""
SELECT rank() OVER (ORDER BY c.total_revenue DESC) AS revenue_rank, customer_id, customer_name, segment, region_name,
       {whole("c.total_revenue")} AS total_revenue, {whole("c.total_gross_profit")} AS total_gross_profit
FROM ({CUSTOMER_SUMMARY_SQL}) c
ORDER BY revenue_rank, customer_id LIMIT 10"""


def category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return units, revenue, margin and share of total revenue per category."""
    return kpis.category_mix(load_star(spark, folder))


CATEGORY_MIX_SQL = f"""
SELECT category, count(*) AS units_sold_transactions, sum(quantity)::BIGINT AS total_units,
       {whole("sum(net_revenue)")} AS net_revenue, {whole("sum(gross_profit)")} AS gross_profit,
       {percent("sum(gross_profit)", "sum(net_revenue)")} AS gross_margin_pct,
       {percent("sum(net_revenue)", "SELECT sum(net_revenue) FROM fact_sales")} AS pct_of_total_revenue
FROM fact_sales JOIN {CATEGORIES} USING (product_id) GROUP BY category
ORDER BY net_revenue DESC, category"""


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's share of revenue per year."""
    return kpis.channel_mix(load_star(spark, folder))


CHANNEL_MIX_SQL = f"""
SELECT year, channel_name, {whole("sum(net_revenue)")} AS net_revenue,
       {percent("sum(net_revenue)", "sum(sum(net_revenue)) OVER (PARTITION BY year)")} AS pct_of_year_revenue
FROM {DATED_LINES} JOIN dim_channel USING (channel_id) GROUP BY year, channel_name
ORDER BY year, net_revenue DESC, channel_name"""


def new_vs_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue and customer counts, split by new and repeat customers."""
    return kpis.new_vs_repeat(load_star(spark, folder))


NEW_VS_REPEAT_SQL = f"""
SELECT year_month, customer_type, {whole("sum(net_revenue)")} AS net_revenue,
       count(DISTINCT customer_id) AS distinct_customers
FROM (SELECT *, if(year_month = min(year_month) OVER (PARTITION BY customer_id), 'New', 'Repeat') AS customer_type
      FROM {DATED_LINES})
GROUP BY ALL
ORDER BY year_month, customer_type"""


def revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months whose revenue changed by more than 15% month over month."""
    return kpis.revenue_anomalies(load_star(spark, folder))


REVENUE_ANOMALIES_SQL = f"""
SELECT year_month, {cents("revenue")} AS net_revenue, 100 * {fraction("revenue - prior", "prior")} AS mom_growth_pct
FROM {_MONTHS} WHERE prior <> 0 AND abs(revenue - prior) > 0.15 * abs(prior)
ORDER BY year_month"""
