"""Data quality checks for the star schema and the sales feed."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.model import DIMENSION_BY_KEY, KEY_BY_TABLE, SCHEMAS, STAR_TABLES
from tallystar.operators import checks, extracts, keys
from tallystar.operators.rules import standard_channel_rules
from tallystar.plans import loading
from tallystar.queries.sql_parts import (
    CUSTOMERS_WITH_REGION,
    DATED_LINES,
    LATEST_ENTRIES,
    cents,
)
from tallystar.sources.scratch import create_scratch_folder
from tallystar.sources.tables import load_star, load_table


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls and duplicate keys in the star schema and the raw sales feed."""
    tables = {
        **load_star(spark, folder).tables(),
        "sales_feed": load_table(spark, folder, "sales_feed"),
    }
    return keys.check_keys(tables)


def _key_check_sql(table: str) -> str:
    key = KEY_BY_TABLE[table]
    columns = SCHEMAS[table].names
    comparison_columns = ", ".join(
        column for column in columns if column not in ("entry_id", "received_at")
    )
    return f"""
    SELECT '{table}' AS table_name, *
    FROM (SELECT unnest({columns}) AS column_name, count(*) AS row_count,
                 unnest([{", ".join(f"count(*) - count({column})" for column in columns)}]) AS null_count FROM {table})
    LEFT JOIN (SELECT '{key}' AS column_name, count(*) FILTER (copies > 1) AS duplicate_keys,
                      coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
                      count(*) FILTER (variants > 1) AS conflicting_keys
               FROM (SELECT count(*) AS copies, count(DISTINCT row({comparison_columns})) AS variants
                     FROM {table} WHERE {key} IS NOT NULL GROUP BY {key})) USING (column_name)"""


CHECK_KEYS_SQL = " UNION ALL ".join(
    _key_check_sql(table) for table in (*STAR_TABLES, "sales_feed")
)


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphan counts and affected revenue for each of the six foreign keys."""
    return checks.check_references(load_star(spark, folder))


def _orphan_check_sql(child_table: str, key: str, revenue_expr: str) -> str:
    return f"""
    SELECT '{child_table}' AS child_table, '{key}' AS child_column, '{DIMENSION_BY_KEY[key]}' AS parent_table,
           (SELECT count(*) FROM {child_table}) AS child_rows, count(*) AS orphan_rows, count(DISTINCT {key}) AS orphan_keys,
           {cents(revenue_expr)} AS orphan_revenue
    FROM {child_table} ANTI JOIN {DIMENSION_BY_KEY[key]} USING ({key})"""


CHECK_REFERENCES_SQL = " UNION ALL ".join(
    [
        *(
            _orphan_check_sql("fact_sales", key, "coalesce(sum(net_revenue), 0)")
            for key in DIMENSION_BY_KEY
        ),
        _orphan_check_sql("dim_customer", "region_id", "NULL"),
    ]
)


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each extract with the fact table to the cent."""
    star = load_star(spark, folder)
    return checks.reconcile_totals(star, extracts.build_extracts(star))


_TOTALS = "count(*) AS lines, coalesce(sum(net_revenue), 0) AS revenue, coalesce(sum(gross_profit), 0) AS profit"
RECONCILE_TOTALS_SQL = f"""
WITH everything AS (SELECT {_TOTALS} FROM fact_sales)
SELECT extract_name, lines AS covered_lines, {cents("revenue")} AS extract_revenue,
       lines - (SELECT lines FROM everything) AS line_diff,
       {cents("revenue - (SELECT revenue FROM everything)")} AS revenue_diff,
       if(extract_name = 'channel_monthly', NULL, {cents("profit - (SELECT profit FROM everything)")}) AS profit_diff,
       (SELECT e.lines = lines AND e.revenue = revenue AND (e.profit = profit OR extract_name = 'channel_monthly')
        FROM everything) AS balanced
FROM (SELECT 'monthly_kpis' AS extract_name, {_TOTALS} FROM {DATED_LINES}
      UNION ALL SELECT 'regional_monthly', {_TOTALS} FROM {DATED_LINES} JOIN dim_region USING (region_id)
      UNION ALL SELECT 'channel_monthly', {_TOTALS} FROM {DATED_LINES} JOIN dim_channel USING (channel_id)
      UNION ALL SELECT 'category_monthly', {_TOTALS} FROM {DATED_LINES} JOIN dim_product USING (product_id)
      UNION ALL SELECT 'customer_summary', {_TOTALS} FROM fact_sales JOIN {CUSTOMERS_WITH_REGION} USING (customer_id)) e"""


def check_channel_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales lines whose quantity or discount is outside the allowed range for their channel."""
    return checks.check_channel_rules(
        load_star(spark, folder), standard_channel_rules(spark)
    )


CHECK_CHANNEL_RULES_SQL = """
SELECT transaction_id, channel_name, quantity, gross_revenue, discount_amt,
       CASE channel_name WHEN 'Wholesale' THEN units NOT BETWEEN 5 AND 50 WHEN 'Online' THEN units NOT BETWEEN 1 AND 4
            ELSE units NOT BETWEEN 1 AND 3 END AS bad_quantity,
       if(channel_name = 'Wholesale', abs(discount_amt) NOT BETWEEN round(gross * 0.080, 2) AND round(gross * 0.179, 2),
          abs(discount_amt) > round(gross * 0.059, 2)) AS bad_discount
FROM (SELECT *, abs(quantity::BIGINT) AS units, abs(gross_revenue)::DECIMAL(28,2) AS gross FROM fact_sales)
     JOIN dim_channel USING (channel_id)
WHERE bad_quantity OR bad_discount"""


def duplicate_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of sales lines that differ only by transaction ID, with the potentially double-counted revenue."""
    return checks.duplicate_bookings(load_table(spark, folder, "fact_sales"))


DUPLICATE_BOOKINGS_SQL = f"""
SELECT first_transaction_id, last_transaction_id, {", ".join(DIMENSION_BY_KEY)}, quantity, net_revenue, bookings,
       {cents("revenue - net_revenue")} AS surplus_revenue
FROM (SELECT * EXCLUDE (transaction_id), min(transaction_id) AS first_transaction_id,
             max(transaction_id) AS last_transaction_id, count(*) AS bookings, sum(net_revenue) AS revenue
      FROM fact_sales GROUP BY ALL HAVING bookings > 1)"""


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return every feed entry excluded from a load, with the exclusion reason."""
    quarantined = loading.quarantine_feed(
        spark, folder, create_scratch_folder(spark)
    ).read("entries_left_out")
    return quarantined.select(
        "entry_id", "transaction_id", "reason", "missing_columns", "deliveries"
    )


FEED_QUARANTINE_SQL = f"""
SELECT entry_id, transaction_id,
       CASE WHEN missing <> '' THEN 'missing_field'
            WHEN product_id NOT IN (SELECT product_id FROM dim_product) THEN 'unknown_product'
            ELSE 'superseded' END AS reason,
       nullif(missing, '') AS missing_columns, deliveries
FROM (SELECT entry_id, transaction_id, product_id, count(*) AS deliveries,
             concat_ws(',', if(transaction_id IS NULL, 'transaction_id', NULL),
                       if(sale_date IS NULL, 'sale_date', NULL),
                       if(product_id IS NULL, 'product_id', NULL), if(region_id IS NULL, 'region_id', NULL),
                       if(channel_id IS NULL, 'channel_id', NULL), if(customer_id IS NULL, 'customer_id', NULL),
                       if(quantity IS NULL, 'quantity', NULL)) AS missing
      FROM sales_feed GROUP BY ALL) ANTI JOIN {LATEST_ENTRIES} USING (entry_id)"""
