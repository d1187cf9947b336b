"""Drill-down and variance analysis queries for the headline KPIs."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import customers, kpis, restatement, variance
from tallystar.queries.defaults import PRIOR_YEAR, YEAR
from tallystar.queries.sql_parts import (
    CATEGORIES,
    CUSTOMERS_WITH_REGION,
    DATED_LINES,
    LATEST_ENTRIES,
    cents,
    fraction,
    revenue_for_year,
)
from tallystar.sources.tables import load_star, load_table

_YEARLY_REVENUE_COLUMNS = f"{revenue_for_year(2024)} AS fy2024_revenue, {revenue_for_year(2025)} AS fy2025_revenue"
_REVENUE_CHANGE = f"{cents('fy2025_revenue - fy2024_revenue')} AS revenue_change"


def growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contribution of each region, channel and category to company revenue growth."""
    return variance.growth_drivers(load_star(spark, folder), PRIOR_YEAR, YEAR)


GROWTH_DRIVERS_SQL = f"""
WITH lines AS (SELECT * FROM {DATED_LINES} WHERE year IN (2024, 2025)),
company AS (SELECT {_YEARLY_REVENUE_COLUMNS}, {_REVENUE_CHANGE} FROM lines),
members AS (
    SELECT dimension, member, {_YEARLY_REVENUE_COLUMNS}, {_REVENUE_CHANGE}
    FROM (SELECT 'region' AS dimension, region_name AS member, lines.* FROM lines JOIN dim_region USING (region_id)
          UNION ALL SELECT 'channel', channel_name, lines.* FROM lines JOIN dim_channel USING (channel_id)
          UNION ALL SELECT 'category', category, lines.* FROM lines JOIN dim_product USING (product_id))
    GROUP BY dimension, member)
SELECT *, {fraction("revenue_change", "fy2024_revenue")} AS growth_ratio,
       (SELECT {fraction("revenue_change", "fy2024_revenue")} FROM company) AS company_growth_ratio,
       {fraction("revenue_change", "(SELECT fy2024_revenue FROM company)")} AS contribution_ratio,
       CASE WHEN revenue_change > 0 AND rank() OVER (PARTITION BY dimension ORDER BY revenue_change DESC) = 1
            THEN 'top_gainer'
            WHEN revenue_change < 0 AND rank() OVER (PARTITION BY dimension ORDER BY revenue_change) = 1
            THEN 'top_decliner' END AS driver
FROM members"""


def customer_monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue per customer, with growth, rolling average, year-to-date total and anomaly flag."""
    return kpis.compute_monthly_series(load_star(spark, folder), by=["customer_id"])


CUSTOMER_MONTHLY_SERIES_SQL = f"""
SELECT customer_id, year_month, net_revenue, lag(net_revenue) OVER months AS prior_revenue,
       100 * {fraction("net_revenue - prior_revenue", "prior_revenue")} AS growth_pct,
       avg(net_revenue) OVER (months ROWS 2 PRECEDING) AS rolling_3mo_avg,
       {cents("sum(net_revenue) OVER (PARTITION BY customer_id, year ORDER BY year_month)")} AS ytd_revenue,
       coalesce(prior_revenue <> 0 AND abs(net_revenue - prior_revenue) > 0.15 * abs(prior_revenue), false) AS flagged
FROM (SELECT customer_id, year, year_month, {cents("sum(net_revenue)")} AS net_revenue FROM {DATED_LINES} GROUP BY ALL)
WINDOW months AS (PARTITION BY customer_id ORDER BY year_month)"""


def anomaly_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regions, channels, products and customers contributing most to each flagged month's revenue change."""
    return variance.anomaly_drivers(load_star(spark, folder))


ANOMALY_DRIVERS_SQL = f"""
WITH flagged AS (
    SELECT year_month AS flagged_month, lag(year_month) OVER months AS base_month,
           lag(sum(net_revenue)) OVER months AS base, sum(net_revenue) - base AS company_change
    FROM {DATED_LINES} GROUP BY year_month WINDOW months AS (ORDER BY year_month)
    QUALIFY base <> 0 AND abs(company_change) > 0.15 * abs(base)),
members AS (
    SELECT year_month, net_revenue, unnest(['region', 'channel', 'product', 'customer']) AS dimension,
           unnest([region_id, channel_id, product_id, customer_id]) AS member_id
    FROM {DATED_LINES}),
changes AS (
    SELECT flagged_month, company_change, dimension, member_id,
           {cents("sum(if(year_month = flagged_month, net_revenue, -net_revenue))")} AS revenue_change
    FROM flagged JOIN members ON year_month IN (flagged_month, base_month) GROUP BY ALL)
SELECT flagged_month AS year_month, dimension,
       row_number() OVER (PARTITION BY flagged_month, dimension ORDER BY abs(revenue_change) DESC, member_id)::INT
           AS driver_no,
       member_id, revenue_change, {fraction("revenue_change", "company_change")} AS change_share
FROM changes WHERE sign(revenue_change) = sign(company_change) QUALIFY driver_no <= 3"""


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts, defined by first purchase month."""
    return customers.customer_cohorts(load_star(spark, folder))


CUSTOMER_COHORTS_SQL = f"""
WITH starts AS (
    SELECT customer_id, min(year_month) AS cohort_month, min(full_date) AS start FROM {DATED_LINES} GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM starts GROUP BY 1),
activity AS (
    SELECT cohort_month, date_diff('month', start, full_date)::INT AS months_since, cohort_customers,
           count(DISTINCT customer_id) AS active_customers, {cents("sum(net_revenue)")} AS net_revenue
    FROM {DATED_LINES} JOIN starts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY ALL)
SELECT * EXCLUDE (net_revenue), active_customers / cohort_customers AS retention_ratio, net_revenue,
       {cents("sum(net_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since)")} AS cumulative_revenue
FROM activity"""


def customer_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year-over-year revenue bridge by segment and customer movement (new, lost, grown, etc.)."""
    return customers.customer_revenue_bridge(load_star(spark, folder), PRIOR_YEAR, YEAR)


CUSTOMER_REVENUE_BRIDGE_SQL = f"""
WITH movements AS (
    SELECT customer_id,
           CASE WHEN NOT bool_or(year = 2025) THEN 'lost'
                WHEN NOT bool_or(year = 2024) THEN if(bool_or(year < 2024), 'returning', 'new')
                ELSE ['shrunk', 'flat', 'grown'][sign({revenue_for_year(2025)} - {revenue_for_year(2024)}) + 2] END AS movement
    FROM {DATED_LINES} GROUP BY customer_id HAVING bool_or(year IN (2024, 2025)))
SELECT segment, movement, count(DISTINCT customer_id) AS customers, {_YEARLY_REVENUE_COLUMNS}, {_REVENUE_CHANGE}
FROM {DATED_LINES} JOIN movements USING (customer_id) JOIN dim_customer USING (customer_id)
GROUP BY segment, movement"""


def price_volume_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price, discount and range effects."""
    return variance.price_volume_bridge(load_star(spark, folder), PRIOR_YEAR, YEAR)


PRICE_VOLUME_BRIDGE_SQL = f"""
WITH products AS (
    SELECT category, product_id, {revenue_for_year(2024)} AS n0, {revenue_for_year(2025)} AS n1,
           sum(quantity) FILTER (year = 2024) AS q0, sum(quantity) FILTER (year = 2025) AS q1,
           sum(gross_revenue) FILTER (year = 2024) AS g0, sum(gross_revenue) FILTER (year = 2025) AS g1,
           coalesce(q0 > 0 AND q1 > 0, false) AS continuing
    FROM {DATED_LINES} JOIN {CATEGORIES} USING (product_id) WHERE year IN (2024, 2025) GROUP BY category, product_id)
SELECT category, {cents("sum(n0)")} AS fy2024_revenue, {cents("sum(n1)")} AS fy2025_revenue,
       sum(if(continuing, (q1 - q0) * {fraction("g0", "q0")}, 0)) AS volume_effect,
       sum(if(continuing, ({fraction("g1", "q1")} - {fraction("g0", "q0")}) * q1, 0)) AS price_effect,
       {cents("sum(if(continuing, (n1 - n0) - (g1 - g0), 0))")} AS discount_effect,
       {cents("sum(if(continuing, 0, n1 - n0))")} AS range_effect
FROM products GROUP BY category"""


def margin_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the year-over-year change in gross margin into mix and rate effects per category."""
    return variance.compute_margin_bridge(
        load_star(spark, folder), "category", PRIOR_YEAR, YEAR
    )


MARGIN_BRIDGE_SQL = f"""
WITH categories AS (
    SELECT category, {revenue_for_year(2024)} AS r0, {revenue_for_year(2025)} AS r1,
           sum(if(year = 2024, gross_profit, 0)) AS p0, sum(if(year = 2025, gross_profit, 0)) AS p1,
           {fraction("sum(p0) OVER ()", "sum(r0) OVER ()")} AS overall
    FROM {DATED_LINES} JOIN {CATEGORIES} USING (product_id) WHERE year IN (2024, 2025) GROUP BY category)
SELECT category, {fraction("r0", "sum(r0) OVER ()")} AS fy2024_share,
       {fraction("r1", "sum(r1) OVER ()")} AS fy2025_share,
       {fraction("p0", "r0")} AS fy2024_margin_ratio, {fraction("p1", "r1")} AS fy2025_margin_ratio,
       (fy2025_share - fy2024_share) * coalesce(fy2024_margin_ratio - overall, 0) AS mix_effect,
       {fraction("p1 - overall * r1", "sum(r1) OVER ()")} - {fraction("p0 - overall * r0", "sum(r0) OVER ()")}
           - mix_effect AS rate_effect
FROM categories"""


def gross_to_net(spark: SparkSession, folder: str) -> DataFrame:
    """Return the waterfall from gross sales to gross profit for each month and channel."""
    return variance.gross_to_net(
        load_star(spark, folder), ["year_month", "channel_name"]
    )


GROSS_TO_NET_SQL = f"""
SELECT year_month, channel_name, {cents("sum(if(quantity < 0, 0, gross_revenue))")} AS gross_sales,
       {cents("sum(if(quantity < 0, 0, discount_amt))")} AS discounts,
       {cents("sum(if(quantity < 0, discount_amt - gross_revenue, 0))")} AS returns,
       {cents("sum(net_revenue + discount_amt - gross_revenue)")} AS unexplained_revenue,
       {cents("sum(net_revenue)")} AS net_revenue, {cents("sum(total_cost)")} AS total_cost,
       {cents("sum(gross_profit + total_cost - net_revenue)")} AS unexplained_profit,
       {cents("sum(gross_profit)")} AS gross_profit
FROM {DATED_LINES} JOIN dim_channel USING (channel_id) GROUP BY ALL"""


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer decile's share of yearly revenue, ranking customers by descending revenue."""
    return customers.revenue_concentration(load_star(spark, folder))


REVENUE_CONCENTRATION_SQL = f"""
WITH placed AS (
    SELECT year, sum(net_revenue) AS revenue,
           row_number() OVER (PARTITION BY year ORDER BY revenue DESC, customer_id) - 1 AS place,
           (1 + 10 * place // count(*) OVER (PARTITION BY year))::INT AS decile
    FROM {DATED_LINES} GROUP BY year, customer_id)
SELECT year, decile, count(*) AS customers, {cents("sum(revenue)")} AS net_revenue,
       {cents("min(revenue)")} AS min_customer_revenue,
       {fraction("sum(revenue)", "sum(sum(revenue)) OVER yearly")} AS revenue_share,
       {fraction("sum(sum(revenue)) OVER (yearly ORDER BY decile)", "sum(sum(revenue)) OVER yearly")}
           AS cumulative_share
FROM placed GROUP BY year, decile WINDOW yearly AS (PARTITION BY year)"""


def seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each calendar month's revenue and volume relative to the monthly average, per category."""
    return variance.seasonality_index(load_star(spark, folder))


SEASONALITY_INDEX_SQL = f"""
WITH months AS (
    SELECT category, month, sum(net_revenue) AS revenue, count(*) AS lines,
           avg(revenue) OVER (PARTITION BY category) AS usual_revenue,
           avg(lines) OVER (PARTITION BY category) AS usual_lines
    FROM {DATED_LINES} JOIN {CATEGORIES} USING (product_id) GROUP BY category, year, month)
SELECT category, month, count(*) AS years_observed, avg(revenue) AS avg_revenue,
       {fraction("avg(revenue)", "max(usual_revenue)")} AS revenue_index, avg(lines) / max(usual_lines) AS volume_index
FROM months GROUP BY category, month"""


def channel_shift_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's quarterly channel mix against the prior year, with discount and margin ratios."""
    return variance.channel_shift_by_region(load_star(spark, folder))


CHANNEL_SHIFT_BY_REGION_SQL = f"""
WITH quarters AS (
    SELECT region_name, channel_name, year, quarter, {cents("sum(net_revenue)")} AS net_revenue,
           {fraction("sum(net_revenue)", "sum(sum(net_revenue)) OVER (PARTITION BY region_name, year, quarter)")}
               AS revenue_share,
           {fraction("sum(discount_amt)", "sum(gross_revenue)")} AS discount_ratio,
           {fraction("sum(gross_profit)", "sum(net_revenue)")} AS margin_ratio
    FROM {DATED_LINES} JOIN dim_region USING (region_id) JOIN dim_channel USING (channel_id)
    GROUP BY region_name, channel_name, year, quarter)
SELECT region_name, channel_name, year, quarter, net_revenue, revenue_share, prior_year_share, discount_ratio,
       margin_ratio
FROM quarters
     LEFT JOIN (SELECT region_name, channel_name, year + 1 AS year, quarter, revenue_share AS prior_year_share
                FROM quarters) USING (region_name, channel_name, year, quarter)"""


def cross_region_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue for each combination of sale region and customer home region."""
    return customers.cross_region_sales(load_star(spark, folder))


CROSS_REGION_SALES_SQL = f"""
SELECT region_name AS sale_region, customer_region, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       {cents("sum(net_revenue)")} AS net_revenue,
       {fraction("sum(net_revenue)", "sum(sum(net_revenue)) OVER (PARTITION BY region_name)")} AS sale_region_share,
       {fraction("sum(net_revenue)", "sum(sum(net_revenue)) OVER (PARTITION BY customer_region)")}
           AS customer_region_share
FROM fact_sales JOIN dim_region USING (region_id) JOIN {CUSTOMERS_WITH_REGION} USING (customer_id)
GROUP BY region_name, customer_region"""


def restatement_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the impact of late-arriving lines and corrections on previously reported monthly revenue."""
    return restatement.restatement_impact(
        load_star(spark, folder), load_table(spark, folder, "sales_feed")
    )


RESTATEMENT_IMPACT_SQL = f"""
WITH winners AS {LATEST_ENTRIES},
months AS (
    SELECT year, year_month, {cents("sum(reported)")} AS reported_revenue, {cents("sum(restated)")} AS restated_revenue,
           {cents("restated_revenue - reported_revenue")} AS revenue_change
    FROM (SELECT date_key, net_revenue AS reported, 0 AS restated FROM fact_sales
          UNION ALL SELECT date_key, 0, net_revenue FROM fact_sales ANTI JOIN winners USING (transaction_id)
          UNION ALL SELECT date_key, 0, net_revenue FROM winners) JOIN dim_date USING (date_key)
    GROUP BY year, year_month)
SELECT * EXCLUDE (year), {cents("sum(revenue_change) OVER (PARTITION BY year ORDER BY year_month)")} AS ytd_change,
       {fraction("revenue_change", "reported_revenue")} AS change_ratio
FROM months"""
