"""Jobs that load and maintain the star schema, each returning its output table."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.model import DIMENSION_BY_KEY, SCHEMAS
from tallystar.operators import dimensions
from tallystar.operators.stacking import union_with_source_label
from tallystar.plans import history, imports, incremental, loading
from tallystar.plans.merge import read_merged
from tallystar.queries.sql_parts import (
    CUSTOMERS_WITH_REGION,
    DATED_LINES,
    PRICED_ENTRIES,
    LATEST_ENTRIES,
    cents,
)
from tallystar.sources.scratch import create_scratch_folder
from tallystar.sources.tables import load_star, load_table, open_table


def star_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star schema from the sales feed and return the fact table."""
    return open_table(
        loading.rebuild_star(spark, folder, create_scratch_folder(spark)), "fact_sales"
    )


STAR_REBUILD_SQL = (
    f"SELECT * EXCLUDE (entry_id, received_at, sale_date) FROM {LATEST_ENTRIES}"
)


def fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's new and corrected rows and return the fact table with each row's merge status."""
    return read_merged(
        loading.upsert_fact(spark, folder, create_scratch_folder(spark)), "fact_sales"
    )


FACT_UPSERT_SQL = f"""
WITH winners AS ({STAR_REBUILD_SQL})
SELECT *, 'kept' AS origin FROM fact_sales ANTI JOIN winners USING (transaction_id)
UNION ALL
SELECT *, if(transaction_id IN (SELECT transaction_id FROM fact_sales), 'replaced', 'inserted') FROM winners"""


def fact_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each fact row with its validity interval and revenue delta."""
    history_df = history.record_history(
        spark, folder, create_scratch_folder(spark)
    ).read(history.HISTORY_TABLE)
    version_columns = [
        "transaction_id",
        "version_no",
        "entry_id",
        "valid_from",
        "valid_to",
    ]
    return history_df.select(
        *version_columns, "date_key", "net_revenue", "gross_profit", "revenue_change"
    )


FACT_VERSION_HISTORY_SQL = f"""
SELECT transaction_id, (row_number() OVER line)::INT AS version_no, entry_id, received_at AS valid_from,
       lead(received_at) OVER line AS valid_to, date_key, net_revenue, gross_profit,
       {cents("net_revenue::DECIMAL(28,2) - coalesce(lag(net_revenue) OVER line, 0)")} AS revenue_change
FROM (FROM fact_sales UNION ALL BY NAME FROM {PRICED_ENTRIES})
WINDOW line AS (PARTITION BY transaction_id ORDER BY received_at NULLS FIRST, entry_id)"""


def star_enforce_references(spark: SparkSession, folder: str) -> DataFrame:
    """Enforce referential integrity on the star schema and return the quarantined customer and fact rows."""
    published = loading.enforce_references(spark, folder, create_scratch_folder(spark))
    quarantined_sales_df = published.read("lines_set_aside").selectExpr(
        "transaction_id AS row_id", "broken_keys", "knock_on", "net_revenue"
    )
    quarantined_customers_df = published.read("customers_set_aside").selectExpr(
        "customer_id AS row_id", "broken_keys", "false AS knock_on"
    )
    return union_with_source_label(
        {"fact_sales": quarantined_sales_df, "dim_customer": quarantined_customers_df},
        "table_name",
    )


_BROKEN_KEYS = ", ".join(
    f"if({key} IN (SELECT {key} FROM {table.replace('dim_customer', CUSTOMERS_WITH_REGION)}), NULL, '{key}')"
    for key, table in DIMENSION_BY_KEY.items()
)
STAR_ENFORCE_REFERENCES_SQL = f"""
SELECT 'fact_sales' AS table_name, transaction_id AS row_id, broken_keys,
       broken_keys = 'customer_id' AND customer_id IN (SELECT customer_id FROM dim_customer) AS knock_on, net_revenue
FROM (SELECT *, concat_ws(',', {_BROKEN_KEYS}) AS broken_keys FROM fact_sales) WHERE broken_keys <> ''
UNION ALL
SELECT 'dim_customer', customer_id, 'region_id', false, NULL FROM dim_customer ANTI JOIN dim_region USING (region_id)"""


def incremental_extract_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the regional extract after applying the feed incrementally in monthly batches."""
    return incremental.refresh_regional_extract(
        spark, folder, create_scratch_folder(spark)
    ).read(incremental.EXTRACT_TABLE)


INCREMENTAL_EXTRACT_REFRESH_SQL = f"""
WITH winners AS {LATEST_ENTRIES}
SELECT region_name, year_month, count(*) AS transactions, {cents("sum(net_revenue)")} AS net_revenue,
       {cents("sum(gross_profit)")} AS gross_profit
FROM (SELECT region_id, year_month, net_revenue, gross_profit
      FROM {DATED_LINES} ANTI JOIN winners USING (transaction_id)
      UNION ALL SELECT region_id, strftime(sale_date, '%Y-%m'), net_revenue, gross_profit FROM winners)
     JOIN dim_region USING (region_id)
GROUP BY ALL"""


def csv_fact_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import raw CSV lines and return the typed fact table."""
    return open_table(
        imports.import_fact_csv(spark, folder, create_scratch_folder(spark)),
        "fact_sales",
    )


_FACT_FIELDS = ", ".join(
    f"try_cast(if(fields[{position}] = '', '0', fields[{position}]) AS {field.dataType.simpleString()}) AS {field.name}"
    for position, field in enumerate(SCHEMAS["fact_sales"], start=1)
)
_INTEGER = r'(-?\d+|"-?\d+")'
_AMOUNT = r'(-?\d+(\.\d+)?|"-?\d+(\.\d+)?")'
CSV_FACT_IMPORT_SQL = f"""
SELECT * EXCLUDE (file_name, line_no)
FROM (SELECT file_name, line_no, {_FACT_FIELDS}
      FROM (SELECT *, string_split(replace(raw_line, '"', ''), ',') AS fields FROM csv_lines)
      WHERE table_name = 'fact_sales' AND line_no <> 1
        AND regexp_full_match(raw_line, '({_INTEGER},){{7}}({_AMOUNT},){{3}}({_AMOUNT}|"")?(,{_AMOUNT}){{3}}'))
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name DESC, line_no DESC) = 1"""


def csv_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert customers from raw CSV lines and return the dimension with each row's merge status."""
    return read_merged(
        imports.upsert_customer_csv(spark, folder, create_scratch_folder(spark)),
        "dim_customer",
    )


_TEXT_PATTERN = '(?:([^",]+)|"((?:[^"]|"")+)")'
CSV_CUSTOMER_UPSERT_SQL = f"""
WITH matched AS (
    SELECT *, regexp_extract(raw_line, '^{_INTEGER},{_TEXT_PATTERN},{_TEXT_PATTERN},{_INTEGER}$',
                             ['id', 'name', 'quoted_name', 'segment', 'quoted_segment', 'region']) AS f
    FROM csv_lines WHERE table_name = 'dim_customer' AND line_no <> 1),
delivered AS (
    SELECT try_cast(trim(f.id, '"') AS BIGINT) AS customer_id,
           f.name || replace(f.quoted_name, '""', '"') AS customer_name,
           f.segment || replace(f.quoted_segment, '""', '"') AS segment,
           try_cast(trim(f.region, '"') AS BIGINT) AS region_id
    FROM matched WHERE customer_id IS NOT NULL AND region_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT *, 'kept' AS origin FROM dim_customer ANTI JOIN delivered USING (customer_id)
UNION ALL
SELECT d.*, CASE WHEN c.customer_id IS NULL THEN 'inserted' WHEN c = d THEN 'kept' ELSE 'updated' END
FROM delivered d LEFT JOIN dim_customer c ON c.customer_id = d.customer_id"""


def measures_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the fact table's net revenue, cost and profit, and return the rows that changed."""
    return loading.backfill_measures(spark, folder, create_scratch_folder(spark)).read(
        "corrected_lines"
    )


MEASURES_BACKFILL_SQL = """
SELECT transaction_id, net_revenue AS old_net_revenue, net AS net_revenue, total_cost AS old_total_cost,
       cost AS total_cost, gross_profit AS old_gross_profit, (net - cost)::DECIMAL(18,2) AS gross_profit
FROM (SELECT *, (gross_revenue - discount_amt)::DECIMAL(18,2) AS net,
             (quantity * unit_cost::DECIMAL(28,2))::DECIMAL(18,2) AS cost FROM fact_sales) f
WHERE f.net_revenue <> net OR f.total_cost <> cost OR f.gross_profit <> net - cost"""


def calendar_extend(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the date dimension to cover the feed and return the added dates."""
    return loading.extend_calendar(spark, folder, create_scratch_folder(spark)).read(
        "days_added"
    )


CALENDAR_EXTEND_SQL = """
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS full_date, day(d)::INT AS day, month(d)::INT AS month,
       monthname(d) AS month_name, quarter(d)::INT AS quarter, year(d)::INT AS year, year(d)::INT AS fiscal_year,
       strftime(d, '%Y-%m') AS year_month, (day(d + 1) = 1)::INT AS is_month_end
FROM (SELECT unnest(generate_series((SELECT max(full_date) + 1 FROM dim_date),
                                    (SELECT make_date(year(max(sale_date)), 12, 31) FROM sales_feed),
                                    INTERVAL 1 DAY))::DATE AS d)"""


def customer_dim_derive(spark: SparkSession, folder: str) -> DataFrame:
    """Return placeholder rows for customers who have transactions but are missing from the dimension."""
    return dimensions.build_placeholder_customers(
        load_star(spark, folder), load_table(spark, folder, "sales_feed")
    )


CUSTOMER_DIM_DERIVE_SQL = """
WITH unknown AS (
    SELECT customer_id, (SELECT list(region_id ORDER BY region_id) FROM dim_region) AS regions
    FROM (SELECT customer_id FROM fact_sales UNION SELECT customer_id FROM sales_feed WHERE customer_id IS NOT NULL
          EXCEPT SELECT customer_id FROM dim_customer))
SELECT customer_id, format('Customer {:03d}', customer_id) AS customer_name,
       if(customer_id % 5 = 0, 'Enterprise', if(customer_id % 2 = 0, 'SMB', 'Consumer')) AS segment,
       regions[1 + (customer_id % len(regions) - 1 + 2 * len(regions)) % len(regions)] AS region_id
FROM unknown"""
