"""Queries for the monthly reporting pack and the dashboard KPIs."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import dashboard, reports
from tallystar.operators.extracts import compute_monthly_totals
from tallystar.queries import extracts
from tallystar.queries.defaults import PRIOR_YEAR, YEAR
from tallystar.queries.sql_parts import (
    CATEGORIES,
    DATED_LINES,
    cents,
    fraction,
    revenue_for_year,
)
from tallystar.sources.tables import load_star

_BOTH_YEARS = f"{revenue_for_year(2024)} AS fy2024_revenue, {revenue_for_year(2025)} AS fy2025_revenue"
_GROWTH = (
    f"{fraction('fy2025_revenue - fy2024_revenue', 'fy2024_revenue')} AS yoy_ratio"
)


def monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, profit, margin, growth, rolling average and year-to-date revenue by month."""
    return reports.monthly_report(compute_monthly_totals(load_star(spark, folder)))


MONTHLY_REPORT_SQL = f"""
SELECT year_month, transactions, net_revenue, gross_profit, {fraction("gross_profit", "net_revenue")} AS margin_ratio,
       {fraction("net_revenue - lag(net_revenue) OVER months", "lag(net_revenue) OVER months")} AS mom_ratio,
       {fraction("net_revenue - lag(net_revenue, 12) OVER months", "lag(net_revenue, 12) OVER months")} AS yoy_ratio,
       avg(net_revenue) OVER (ORDER BY year_month ROWS 2 PRECEDING) AS rolling_3mo_avg,
       {cents("sum(net_revenue) OVER (PARTITION BY year ORDER BY month)")} AS ytd_revenue
FROM ({extracts.MONTHLY_KPIS_SQL}) WINDOW months AS (ORDER BY year_month)
ORDER BY year_month"""


def regional_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return prior- and current-year revenue, growth and current-year share by region, with a total row."""
    return reports.regional_report(
        extracts.regional_monthly(spark, folder), PRIOR_YEAR, YEAR
    )


REGIONAL_REPORT_SQL = f"""
SELECT *, {_GROWTH},
       if(is_total, NULL, {fraction("fy2025_revenue", "max(fy2025_revenue) FILTER (is_total) OVER ()")}) AS fy2025_share
FROM (SELECT coalesce(r.region_name, 'Total') AS region_name, grouping(r.region_name) = 1 AS is_total, {_BOTH_YEARS}
      FROM {DATED_LINES} JOIN dim_region r USING (region_id) GROUP BY ROLLUP (r.region_name))
ORDER BY is_total, region_name"""


def channel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return prior- and current-year revenue, growth and each year's revenue share by channel."""
    return reports.channel_report(
        extracts.channel_monthly(spark, folder), PRIOR_YEAR, YEAR
    )


CHANNEL_REPORT_SQL = f"""
SELECT *, {_GROWTH}, {fraction("fy2024_revenue", "sum(fy2024_revenue) OVER ()")} AS fy2024_share,
       {fraction("fy2025_revenue", "sum(fy2025_revenue) OVER ()")} AS fy2025_share
FROM (SELECT channel_name, {_BOTH_YEARS} FROM {DATED_LINES} JOIN dim_channel USING (channel_id) GROUP BY channel_name)
ORDER BY channel_name"""


def category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, profit, margin and revenue share by category across all periods."""
    return reports.category_report(extracts.category_monthly(spark, folder))


CATEGORY_REPORT_SQL = f"""
SELECT category, {cents("sum(net_revenue)")} AS net_revenue, {cents("sum(gross_profit)")} AS gross_profit,
       {fraction("sum(gross_profit)", "sum(net_revenue)")} AS margin_ratio,
       {fraction("sum(net_revenue)", "sum(sum(net_revenue)) OVER ()")} AS revenue_share
FROM {DATED_LINES} JOIN {CATEGORIES} USING (product_id) GROUP BY category
ORDER BY category"""


def customer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by lifetime revenue, including their profit and margin."""
    return reports.customer_ranking(extracts.customer_summary(spark, folder))


CUSTOMER_RANKING_SQL = f"""
SELECT rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank, *,
       {fraction("total_gross_profit", "total_revenue")} AS margin_ratio
FROM ({extracts.CUSTOMER_SUMMARY_SQL}) customers"""


def latest_month_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's five KPI cards for the latest month."""
    return reports.latest_month_cards(compute_monthly_totals(load_star(spark, folder)))


LATEST_MONTH_CARDS_SQL = f"""
SELECT year_month, net_revenue, mom_ratio, yoy_ratio, ytd_revenue,
       (SELECT {fraction("sum(gross_profit)", "sum(net_revenue)")} FROM {DATED_LINES}) AS blended_margin_ratio
FROM ({MONTHLY_REPORT_SQL})
ORDER BY year_month DESC LIMIT 1"""


def customer_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's top five customers by revenue."""
    return reports.customer_leaders(extracts.customer_summary(spark, folder))


CUSTOMER_LEADERS_SQL = f"""
SELECT customer_id, customer_name, region_name, total_revenue FROM ({extracts.CUSTOMER_SUMMARY_SQL})
ORDER BY total_revenue DESC, customer_id LIMIT 5"""


def year_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, growth, margin, transaction count and online share for one fiscal year."""
    return dashboard.year_scorecard(load_star(spark, folder), YEAR)


YEAR_SCORECARD_SQL = f"""
SELECT 2025 AS year, revenue AS net_revenue, {fraction("revenue - earlier", "earlier")} AS yoy_ratio,
       {fraction("profit", "revenue")} AS margin_ratio, transactions,
       {fraction("coalesce(online, 0)", "all_channels")} AS online_share
FROM (SELECT {revenue_for_year(2025)} AS revenue, {revenue_for_year(2024)} AS earlier,
             sum(gross_profit) FILTER (year = 2025) AS profit, count(*) FILTER (year = 2025) AS transactions,
             sum(net_revenue) FILTER (year = 2025 AND channel_name = 'Online') AS online,
             sum(net_revenue) FILTER (year = 2025 AND channel_name IS NOT NULL) AS all_channels
      FROM {DATED_LINES} LEFT JOIN dim_channel USING (channel_id))"""
