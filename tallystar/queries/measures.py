"""Queries for the interactive report's denormalized view, slicers, measures and page visuals."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import measures, view
from tallystar.plans import pack
from tallystar.queries.defaults import PAGE_CHANNELS, PAGE_REGIONS, PRIOR_YEAR, YEAR
from tallystar.queries.sql_parts import (
    CATEGORIES,
    CUSTOMERS_WITH_REGION,
    DATED_LINES,
    cents,
    fraction,
)
from tallystar.sources.tables import load_star

_SLICED_LINES = f"""{DATED_LINES} JOIN dim_region USING (region_id) JOIN dim_channel USING (channel_id)
    WHERE region_name IN {PAGE_REGIONS} AND channel_name IN {PAGE_CHANNELS}"""


def sales_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows enriched with date, product, segment, sale region and customer region."""
    attributes = [
        "full_date",
        "year_month",
        "product_name",
        "category",
        "segment",
        "region_name",
        "customer_region",
    ]
    sales_df = view.sales_view(load_star(spark, folder), attributes)
    selected_df = sales_df.select(
        "transaction_id", *attributes, "quantity", "net_revenue", "gross_profit"
    )
    return selected_df.withColumnRenamed("region_name", "sale_region")


SALES_VIEW_SQL = f"""
SELECT transaction_id, full_date, year_month, product_name, category, segment, region_name AS sale_region,
       customer_region, quantity, net_revenue, gross_profit
FROM {DATED_LINES} JOIN {CATEGORIES} USING (product_id) JOIN dim_region USING (region_id)
     JOIN {CUSTOMERS_WITH_REGION} USING (customer_id)"""


def slice_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the fact table to the report page's year, regions and channels."""
    filters = {
        "year": [YEAR],
        "region_name": PAGE_REGIONS,
        "channel_name": PAGE_CHANNELS,
    }
    return view.slice_sales(load_star(spark, folder), filters)


SLICE_SALES_SQL = f"SELECT fact_sales.* FROM {_SLICED_LINES} AND year = 2025"


def measure_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return a cube of revenue, profit and margin over year, region, channel and category."""
    return measures.build_measure_cube(
        load_star(spark, folder), ["year", "region_name", "channel_name", "category"]
    )


MEASURE_TOTALS_SQL = f"""
SELECT coalesce(nullif(concat_ws(',', if(year IS NULL, NULL, 'year'), if(region_name IS NULL, NULL, 'region_name'),
                                 if(channel_name IS NULL, NULL, 'channel_name'),
                                 if(category IS NULL, NULL, 'category')), ''), 'all') AS grain,
       year, region_name, channel_name, category, {cents("sum(net_revenue)")} AS total_revenue,
       {cents("sum(gross_profit)")} AS total_gross_profit,
       coalesce({fraction("sum(gross_profit)", "sum(net_revenue)")}, 0) AS margin_ratio
FROM fact_sales LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_region USING (region_id)
     LEFT JOIN dim_channel USING (channel_id) LEFT JOIN {CATEGORIES} USING (product_id)
GROUP BY CUBE (year, region_name, channel_name, category)
HAVING count(*) > 0 AND bit_count(grouping(year, region_name, channel_name, category))
       = (year IS NULL)::INT + (region_name IS NULL)::INT + (channel_name IS NULL)::INT + (category IS NULL)::INT"""


def calendar_mom(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each customer's monthly revenue in the report year with the previous calendar month."""
    return measures.calendar_mom(
        load_star(spark, folder), by=["customer_id"], years=[YEAR]
    )


CALENDAR_MOM_SQL = f"""
WITH months AS (
    SELECT customer_id, year, year_month, date_trunc('month', full_date) AS start,
           {cents("sum(net_revenue)")} AS revenue
    FROM {DATED_LINES} GROUP BY ALL)
SELECT m.customer_id, m.year_month, m.revenue AS total_revenue, p.revenue AS prior_month_revenue,
       coalesce({fraction("m.revenue - p.revenue", "p.revenue")}, 0) AS mom_ratio
FROM months m LEFT JOIN months p ON p.customer_id = m.customer_id AND p.start = m.start - INTERVAL 1 MONTH
WHERE m.year = 2025"""


def calendar_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's monthly and annual online revenue in the report year with the prior-year period."""
    star = load_star(spark, folder)
    return measures.calendar_yoy(
        star,
        ["month", "year"],
        ["product_id"],
        {"channel_name": ["Online"]},
        years=[YEAR],
    )


CALENDAR_YOY_SQL = f"""
WITH periods AS (
    SELECT product_id, year, coalesce(printf('-%02d', month), '') AS suffix, {cents("sum(net_revenue)")} AS revenue
    FROM {DATED_LINES} JOIN dim_channel USING (channel_id) WHERE channel_name = 'Online'
    GROUP BY product_id, year, ROLLUP (month))
SELECT t.product_id, t.year || t.suffix AS period_label, t.revenue AS total_revenue, p.revenue AS prior_year_revenue,
       coalesce({fraction("t.revenue - p.revenue", "p.revenue")}, 0) AS yoy_ratio
FROM periods t LEFT JOIN periods p ON p.product_id = t.product_id AND p.suffix = t.suffix AND p.year = t.year - 1
WHERE t.year = 2025"""


def calendar_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Return year-to-date revenue for every calendar day, per region and channel."""
    return measures.calendar_ytd(
        load_star(spark, folder), "day", by=["region_name", "channel_name"]
    )


CALENDAR_YTD_SQL = f"""
WITH sold AS (
    SELECT region_name, channel_name, full_date, {cents("sum(net_revenue)")} AS day_revenue
    FROM {DATED_LINES} JOIN dim_region USING (region_id) JOIN dim_channel USING (channel_id) GROUP BY ALL),
grid AS (
    SELECT *, unnest((SELECT list(full_date) FROM dim_date)) AS full_date
    FROM (SELECT DISTINCT region_name, channel_name FROM sold))
SELECT *, {cents("sum(day_revenue) OVER this_year")} AS ytd_revenue
FROM grid LEFT JOIN sold USING (region_name, channel_name, full_date)
WINDOW this_year AS (PARTITION BY region_name, channel_name, year(full_date) ORDER BY full_date)"""


def period_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's prior-month, prior-year and year-to-date revenue at day and quarter grain."""
    return measures.period_comparisons(load_star(spark, folder), by=["region_name"])


def _revenue_between_sql(start_expr: str, end_expr: str) -> str:
    return cents(f"sum(revenue) FILTER (sold_on BETWEEN {start_expr} AND {end_expr})")


def _prior_period_revenue_sql(months: int) -> str:
    end_expr = f"last - INTERVAL {months} MONTH"
    return _revenue_between_sql(
        f"first - INTERVAL {months} MONTH",
        f"if(grain = 'day', {end_expr}, last_day({end_expr}))",
    )


PERIOD_COMPARISONS_SQL = f"""
WITH sold AS (
    SELECT region_name, full_date AS sold_on, sum(net_revenue) AS revenue
    FROM {DATED_LINES} JOIN dim_region USING (region_id) GROUP BY ALL),
periods AS (
    SELECT 'day' AS grain, full_date::VARCHAR AS period_label, full_date AS first, full_date AS last FROM dim_date
    UNION
    SELECT 'quarter', year || '-Q' || quarter, make_date(year, quarter * 3 - 2, 1),
           last_day(make_date(year, quarter * 3, 1))
    FROM dim_date),
sums AS (
    SELECT region_name, grain, period_label, {_prior_period_revenue_sql(0)} AS total_revenue,
           {_prior_period_revenue_sql(1)} AS month_before, {_prior_period_revenue_sql(12)} AS year_before,
           {_revenue_between_sql("date_trunc('year', first)", "last")} AS ytd_revenue
    FROM sold, periods GROUP BY ALL)
SELECT region_name, grain, period_label, total_revenue, month_before AS prior_month_revenue,
       coalesce({fraction("coalesce(total_revenue, 0) - month_before", "month_before")}, 0) AS mom_ratio,
       year_before AS prior_year_revenue,
       coalesce({fraction("coalesce(total_revenue, 0) - year_before", "year_before")}, 0) AS yoy_ratio, ytd_revenue
FROM sums"""


def trailing_daily_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's average revenue per selling day over a trailing window of three calendar months."""
    return measures.trailing_daily_avg(
        load_star(spark, folder), months=3, by=["product_id"]
    )


TRAILING_DAILY_AVG_SQL = f"""
SELECT product_id, year_month, {cents("sum(sum(net_revenue)) OVER span")} AS trailing_revenue,
       (sum(count(DISTINCT full_date)) OVER span)::BIGINT AS selling_days,
       trailing_revenue::DOUBLE / selling_days AS daily_avg
FROM {DATED_LINES} GROUP BY product_id, year_month, year, month
WINDOW span AS (PARTITION BY product_id ORDER BY year * 12 + month RANGE 2 PRECEDING)"""


def customer_rank_within(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by revenue per year and sale region, including ties."""
    return measures.rank_customers_by_group(
        load_star(spark, folder), by=["year", "region_name"]
    )


CUSTOMER_RANK_WITHIN_SQL = f"""
SELECT year, region_name, customer_id, customer_name, {cents("sum(net_revenue)")} AS total_revenue,
       rank() OVER (PARTITION BY year, region_name ORDER BY sum(net_revenue) DESC) AS revenue_rank
FROM {DATED_LINES} JOIN dim_region USING (region_id) JOIN dim_customer USING (customer_id)
GROUP BY year, region_name, customer_id, customer_name QUALIFY revenue_rank <= 10"""


def report_page(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data for every visual on the report page, using the default slicers."""
    return pack.report_page(spark, folder, YEAR, PAGE_REGIONS, PAGE_CHANNELS)


REPORT_PAGE_SQL = f"""
WITH sliced AS (SELECT * FROM {_SLICED_LINES}),
page AS (SELECT * FROM sliced WHERE year = 2025),
sums AS (
    SELECT sum(net_revenue) FILTER (year = 2025) AS revenue, sum(gross_profit) FILTER (year = 2025) AS profit,
           sum(net_revenue) FILTER (year = 2024) AS year_before,
           sum(net_revenue) FILTER (year_month BETWEEN '2024-12' AND '2025-11') AS month_before
    FROM sliced)
SELECT 'cards' AS visual, 'all' AS member,
       unnest(['revenue', 'ytd', 'margin', 'yoy_growth', 'mom_growth']) AS measure,
       unnest([revenue::DOUBLE, revenue::DOUBLE, coalesce({fraction("profit", "revenue")}, 0),
               coalesce({fraction("coalesce(revenue, 0) - year_before", "year_before")}, 0),
               coalesce({fraction("coalesce(revenue, 0) - month_before", "month_before")}, 0)]) AS amount
FROM sums
UNION ALL SELECT 'trend', year_month, 'revenue', sum(net_revenue) FROM page GROUP BY ALL
UNION ALL SELECT 'trend', year_month, 'profit', sum(gross_profit) FROM page GROUP BY ALL
UNION ALL SELECT 'region', region_name, 'revenue', sum(net_revenue) FROM page GROUP BY ALL
UNION ALL SELECT 'channel', channel_name, 'revenue', sum(net_revenue) FROM page GROUP BY ALL
UNION ALL SELECT 'customers', customer_id::VARCHAR, 'revenue', sum(net_revenue)
          FROM page SEMI JOIN dim_customer USING (customer_id) GROUP BY customer_id
          QUALIFY rank() OVER (ORDER BY sum(net_revenue) DESC) <= 10"""


def sliced_visuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by region and year and the top ten customers across both years, using the default slicers."""
    return pack.sliced_visuals(
        spark, folder, [PRIOR_YEAR, YEAR], PAGE_REGIONS, PAGE_CHANNELS
    )


SLICED_VISUALS_SQL = f"""
WITH sliced AS (SELECT * FROM {_SLICED_LINES} AND year IN (2024, 2025))
SELECT 'region_by_year' AS visual, region_name, year, NULL AS customer_id, NULL AS customer_name, NULL AS revenue_rank,
       {cents("sum(net_revenue)")} AS total_revenue
FROM sliced GROUP BY region_name, year
UNION ALL
SELECT 'top_customers', customer_region, NULL, customer_id, customer_name,
       rank() OVER (ORDER BY sum(net_revenue) DESC) AS place, {cents("sum(net_revenue)")}
FROM sliced JOIN {CUSTOMERS_WITH_REGION} USING (customer_id) GROUP BY customer_id, customer_name, customer_region
QUALIFY place <= 10"""
