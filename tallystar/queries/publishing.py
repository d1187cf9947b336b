"""Jobs that publish exports and the monthly reporting pack, each reading back and summarizing its output."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.model import SCHEMAS, STAR_TABLES
from tallystar.operators import controls
from tallystar.operators.stacking import union_with_source_label
from tallystar.plans import exports, pack
from tallystar.queries import extracts, kpis, reports
from tallystar.queries.defaults import PACK_MONTH, YEAR
from tallystar.queries.sql_parts import (
    CATEGORIES,
    DATED_LINES,
    cents,
    revenue_for_year,
    whole,
)
from tallystar.sources.scratch import create_scratch_folder

_REVENUE_COLUMNS = (
    "net_revenue",
    "month_revenue",
    "total_revenue",
    f"fy{YEAR}_revenue",
)
_REVENUE_TOTAL = cents(f"coalesce(sum(COLUMNS('^({'|'.join(_REVENUE_COLUMNS)})$')), 0)")
_EXTRACTS = {
    "monthly_kpis": extracts.MONTHLY_KPIS_SQL,
    "regional_monthly": extracts.REGIONAL_MONTHLY_SQL,
    "channel_monthly": extracts.CHANNEL_MONTHLY_SQL,
    "category_monthly": extracts.CATEGORY_MONTHLY_SQL,
    "customer_summary": extracts.CUSTOMER_SUMMARY_SQL,
}


def kpi_library_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ten KPIs and return the row count, null count and total revenue of each."""
    exported = exports.export_kpis(spark, folder, create_scratch_folder(spark), YEAR)
    return controls.table_controls(
        exported.read_all(), _REVENUE_COLUMNS
    ).withColumnRenamed("table_name", "kpi")


_KPIS = {
    "monthly_margin": kpis.MONTHLY_MARGIN_SQL,
    "revenue_growth": kpis.REVENUE_GROWTH_SQL,
    "ytd_revenue": kpis.YTD_REVENUE_SQL,
    "rolling_revenue": kpis.ROLLING_REVENUE_SQL,
    "region_yoy": kpis.REGION_YOY_SQL,
    "top_customers": kpis.TOP_CUSTOMERS_SQL,
    "category_mix": kpis.CATEGORY_MIX_SQL,
    "channel_mix": kpis.CHANNEL_MIX_SQL,
    "new_vs_repeat": kpis.NEW_VS_REPEAT_SQL,
    "revenue_anomalies": kpis.REVENUE_ANOMALIES_SQL,
}
KPI_LIBRARY_EXPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS kpi, count(*) AS row_count,
               (SELECT coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT
                FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ({sql}))) AS null_cells,
               {_REVENUE_TOTAL} AS revenue_total
        FROM ({sql}) result""" for name, sql in _KPIS.items()
)


def extracts_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five extracts and return the row count, revenue and profit of each."""
    return controls.extract_controls(
        exports.export_extracts(spark, folder, create_scratch_folder(spark)).read_all()
    )


EXTRACTS_EXPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS extract_name, count(*) AS row_count, {_REVENUE_TOTAL} AS net_revenue,
               {cents("NULL" if name == "channel_monthly" else "coalesce(sum(COLUMNS('profit')), 0)")} AS gross_profit
        FROM ({sql}) result"""
    for name, sql in _EXTRACTS.items()
)


def refresh_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the reporting pack and return the row count and total revenue of each of its thirteen tables."""
    published = pack.refresh_pack(
        spark, folder, create_scratch_folder(spark), PACK_MONTH
    )
    return controls.table_controls(
        published.read_all(pack.PACK_TABLES), _REVENUE_COLUMNS
    ).drop("null_cells")


PACK_TABLES_SQL = {
    **_EXTRACTS,
    **{name: getattr(reports, f"{name.upper()}_SQL") for name in pack.REPORTS},
    "revenue_anomalies": kpis.REVENUE_ANOMALIES_SQL,
}
REFRESH_PACK_SQL = (
    f"WITH closed AS (SELECT fact_sales.* FROM {DATED_LINES} WHERE year_month <= '{PACK_MONTH}')"
    + (
        " UNION ALL ".join(
            f"""SELECT '{name}' AS table_name, count(*) AS row_count, {_REVENUE_TOTAL} AS revenue_total
            FROM ({sql.replace("fact_sales", "closed")}) result"""
            for name, sql in PACK_TABLES_SQL.items()
        )
    )
)


def star_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return a control total for every column in the star schema after a CSV round trip."""
    return (
        exports.export_star(spark, folder, create_scratch_folder(spark))
        .read("control_totals")
        .drop("checksum")
    )


_CONTROL_EXPR_BY_TYPE = {"string": "length({})", "date": "{} - DATE '1970-01-01'"}
STAR_CSV_EXPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, 0::BIGINT AS null_count,
               coalesce(sum({_CONTROL_EXPR_BY_TYPE.get(field.dataType.typeName(), "{}").format(field.name)}), 0)::DECIMAL(28,2)
                   AS control_total
        FROM {table}"""
    for table in STAR_TABLES
    for field in SCHEMAS[table]
)


def dashboard_data_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the web dashboard's five datasets to JSON and read them back as one DataFrame."""
    dashboard_df = union_with_source_label(
        exports.export_dashboard(
            spark, folder, create_scratch_folder(spark), YEAR
        ).read_all(),
        "dataset",
    )
    return dashboard_df.select(
        "dataset",
        "list_position",
        "label",
        "home_region",
        "segment",
        "revenue",
        "prior_revenue",
        "profit",
    )


DASHBOARD_DATA_EXPORT_SQL = f"""
SELECT dataset,
       row_number() OVER (PARTITION BY dataset
                          ORDER BY if(dataset = 'monthly', 0, amount) DESC, customer_id, label)::INT
           AS list_position,
       label, home_region, segment, {whole("amount")} AS revenue, {whole("earlier")} AS prior_revenue,
       {whole("margin")} AS profit
FROM (SELECT 'monthly' AS dataset, year_month AS label, sum(net_revenue) AS amount, sum(gross_profit) AS margin
      FROM {DATED_LINES} GROUP BY ALL
      UNION ALL BY NAME
      SELECT 'regions' AS dataset, region_name AS label, {revenue_for_year(2025)} AS amount, {revenue_for_year(2024)} AS earlier
      FROM {DATED_LINES} JOIN dim_region USING (region_id) GROUP BY ALL
      UNION ALL BY NAME
      SELECT 'channels' AS dataset, channel_name AS label, sum(net_revenue) AS amount
      FROM {DATED_LINES} JOIN dim_channel USING (channel_id) WHERE year = 2025 GROUP BY ALL
      UNION ALL BY NAME
      SELECT 'categories' AS dataset, category AS label, sum(net_revenue) AS amount, sum(gross_profit) AS margin
      FROM fact_sales JOIN {CATEGORIES} USING (product_id) GROUP BY ALL
      UNION ALL BY NAME
      SELECT 'customers' AS dataset, customer_name AS label, total_revenue AS amount, customer_id,
             region_name AS home_region, segment
      FROM ({extracts.CUSTOMER_SUMMARY_SQL} LIMIT 10)) lists"""
