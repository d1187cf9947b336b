"""The five aggregate extracts used to build the monthly reporting pack. Amounts retain cent precision."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tallystar.model import BIGINT, INT, MONEY_TOTAL, TEXT, Star, build_schema
from tallystar.operators.view import (
    LINE_TOTALS,
    REVENUE_AND_PROFIT,
    roll_up,
    roll_up_each,
    summarize,
)

MONTHLY_GRAIN = (
    "year",
    "month",
    "year_month",
    "region_name",
    "channel_name",
    "category",
)
_AMOUNT_TYPES = dict.fromkeys(REVENUE_AND_PROFIT, MONEY_TOTAL)

EXTRACT_SCHEMAS = {
    "monthly_kpis": build_schema(
        year_month=TEXT, year=INT, month=INT, transactions=BIGINT, **_AMOUNT_TYPES
    ),
    "regional_monthly": build_schema(
        region_name=TEXT, year=INT, month=INT, year_month=TEXT, **_AMOUNT_TYPES
    ),
    "channel_monthly": build_schema(
        channel_name=TEXT, year=INT, year_month=TEXT, net_revenue=MONEY_TOTAL
    ),
    "category_monthly": build_schema(category=TEXT, year_month=TEXT, **_AMOUNT_TYPES),
    "customer_summary": build_schema(
        customer_id=BIGINT,
        customer_name=TEXT,
        segment=TEXT,
        region_name=TEXT,
        total_revenue=MONEY_TOTAL,
        total_gross_profit=MONEY_TOTAL,
    ),
}


def compute_monthly_totals(star: Star) -> DataFrame:
    """Return the `monthly_kpis` rows unsorted, for callers that apply their own ordering."""
    return summarize(star, ["year_month", "year", "month"], LINE_TOTALS)


def monthly_kpis(star: Star) -> DataFrame:
    """Return transaction count, revenue and profit per month."""
    return compute_monthly_totals(star).orderBy("year_month")


def regional_monthly(star: Star) -> DataFrame:
    """Return revenue and profit per sale region and month. Regions with the same name are grouped together."""
    totals = summarize(
        star, ["region_name", "year", "month", "year_month"], REVENUE_AND_PROFIT
    )
    return totals.orderBy("region_name", "year_month")


def channel_monthly(star: Star) -> DataFrame:
    """Return revenue per channel and month."""
    totals = summarize(star, ["channel_name", "year", "year_month"], ["net_revenue"])
    return totals.orderBy("year_month", "channel_name")


def category_monthly(star: Star) -> DataFrame:
    """Return revenue and profit per product category and month."""
    return summarize(star, ["category", "year_month"], REVENUE_AND_PROFIT).orderBy(
        "year_month", "category"
    )


def customer_summary(star: Star) -> DataFrame:
    """Return lifetime revenue, profit and home region for each known customer with sales, highest revenue first."""
    totals = summarize(
        star,
        ["customer_id", "customer_name", "segment", "customer_region"],
        REVENUE_AND_PROFIT,
    )
    return sort_by_revenue_desc(totals.toDF(*EXTRACT_SCHEMAS["customer_summary"].names))


def sort_by_revenue_desc(customers: DataFrame) -> DataFrame:
    """Sort customers by descending revenue, breaking ties by id so that top-N results are deterministic."""
    return customers.orderBy(desc("total_revenue"), "customer_id")


def roll_up_monthly(star: Star) -> Star:
    """Roll up the star schema by month, region, channel and category. Supports all but customer-level metrics."""
    return roll_up(star, MONTHLY_GRAIN, ["quantity", *REVENUE_AND_PROFIT])


def build_extracts(star: Star) -> dict[str, DataFrame]:
    """Build the five extracts, keyed by name, in a single pass over the fact table."""
    monthly_rollup, customer_rollup = roll_up_each(
        star, [MONTHLY_GRAIN, ["customer_id"]], REVENUE_AND_PROFIT
    )
    return {
        "monthly_kpis": monthly_kpis(monthly_rollup),
        "regional_monthly": regional_monthly(monthly_rollup),
        "channel_monthly": channel_monthly(monthly_rollup),
        "category_monthly": category_monthly(monthly_rollup),
        "customer_summary": customer_summary(customer_rollup),
    }
