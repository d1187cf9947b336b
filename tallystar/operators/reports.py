"""Tables for the monthly reporting pack, computed from the extracts alone.

Amounts keep cent precision. Columns ending in `_ratio` or `_share` are unrounded fractions, null if the divisor is 0.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tallystar.functions.money import growth_rate, ratio
from tallystar.functions.periods import revenue_column_name
from tallystar.operators.extracts import sort_by_revenue_desc
from tallystar.operators.ranking import with_rank
from tallystar.operators.series import share, with_trend, pivot_revenue_by_year
from tallystar.operators.view import REVENUE_AND_PROFIT, reaggregate_measures


def monthly_report(monthly_kpis: DataFrame) -> DataFrame:
    """Return revenue, profit, margin, growth, rolling average and year-to-date revenue for each month with sales."""
    trend = with_trend(monthly_kpis)
    return trend.select(
        "year_month",
        "transactions",
        *REVENUE_AND_PROFIT,
        ratio("gross_profit", "net_revenue").alias("margin_ratio"),
        growth_rate("net_revenue", "prior_revenue").alias("mom_ratio"),
        growth_rate("net_revenue", "last_year_revenue").alias("yoy_ratio"),
        ratio("rolling_total", "rolling_count").alias("rolling_3mo_avg"),
        "ytd_revenue",
    ).orderBy("year_month")


def latest_month_cards(monthly_kpis: DataFrame, as_of: str | None = None) -> DataFrame:
    """Return the KPI cards for the latest month up to `as_of` (YYYY-MM). Margin is blended over all months to date."""
    if as_of is not None:
        monthly_kpis = monthly_kpis.filter(col("year_month") <= as_of)
    blended_margin = ratio(
        "sum(gross_profit) OVER ()", "sum(net_revenue) OVER ()"
    ).alias("blended_margin_ratio")
    monthly = monthly_report(monthly_kpis)
    cards = monthly.select(
        "year_month",
        "net_revenue",
        "mom_ratio",
        "yoy_ratio",
        "ytd_revenue",
        blended_margin,
    )
    return cards.orderBy(desc("year_month")).limit(1)


def regional_report(
    regional_monthly: DataFrame, base_year: int, current_year: int
) -> DataFrame:
    """Return two years' revenue, growth and current-year share per sales region, then a total row with a null share."""
    base_col = revenue_column_name(base_year)
    current_col = revenue_column_name(current_year)
    share_col = f"fy{current_year}_share"
    regions = pivot_revenue_by_year(
        regional_monthly, ["region_name"], [base_year, current_year]
    )
    regions = regions.withColumns(
        {"is_total": lit(False), share_col: share(current_col)}
    )
    # Aggregate the total separately, because a rollup produces no total row for an empty extract.
    grand_total = pivot_revenue_by_year(regional_monthly, [], [base_year, current_year])
    grand_total = grand_total.selectExpr(
        "*", "'Total' AS region_name", "true AS is_total"
    )
    return (
        regions.unionByName(grand_total, allowMissingColumns=True)
        .select(
            "region_name",
            "is_total",
            base_col,
            current_col,
            growth_rate(current_col, base_col).alias("yoy_ratio"),
            share_col,
        )
        .orderBy("is_total", "region_name")
    )


def regional_detail(regional_monthly: DataFrame) -> DataFrame:
    """Return revenue per sales region and month for the regional trend chart."""
    return regional_monthly.select("region_name", "year_month", "net_revenue").orderBy(
        "region_name", "year_month"
    )


def channel_report(
    channel_monthly: DataFrame, base_year: int, current_year: int
) -> DataFrame:
    """Return two years' revenue, growth and each year's revenue share per channel."""
    base_col = revenue_column_name(base_year)
    current_col = revenue_column_name(current_year)
    channels = pivot_revenue_by_year(
        channel_monthly, ["channel_name"], [base_year, current_year]
    )
    return channels.withColumns(
        {
            "yoy_ratio": growth_rate(current_col, base_col),
            f"fy{base_year}_share": share(base_col),
            f"fy{current_year}_share": share(current_col),
        }
    ).orderBy("channel_name")


def category_report(category_monthly: DataFrame) -> DataFrame:
    """Return revenue, profit, margin and revenue share per category over all months. Shares sum to 1."""
    categories = category_monthly.groupBy("category").agg(
        *reaggregate_measures(REVENUE_AND_PROFIT)
    )
    return categories.withColumns(
        {
            "margin_ratio": ratio("gross_profit", "net_revenue"),
            "revenue_share": share("net_revenue"),
        }
    ).orderBy("category")


def customer_ranking(customer_summary: DataFrame) -> DataFrame:
    """Add each customer's revenue rank and margin, avoiding a single-partition window. Ties share a rank."""
    ranked = with_rank(
        customer_summary, "total_revenue", key="customer_id", name="revenue_rank"
    )
    return ranked.withColumn(
        "margin_ratio", ratio("total_gross_profit", "total_revenue")
    )


def customer_leaders(customer_summary: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` customers by revenue for the dashboard."""
    top_n = sort_by_revenue_desc(customer_summary).limit(n)
    return top_n.select("customer_id", "customer_name", "region_name", "total_revenue")


def build_reports(extracts: Mapping[str, DataFrame], year: int) -> dict[str, DataFrame]:
    """Build the seven report tables, keyed by name, comparing `year` with the previous year."""
    return {
        "monthly_report": monthly_report(extracts["monthly_kpis"]),
        "regional_report": regional_report(
            extracts["regional_monthly"], year - 1, year
        ),
        "channel_report": channel_report(extracts["channel_monthly"], year - 1, year),
        "category_report": category_report(extracts["category_monthly"]),
        "customer_ranking": customer_ranking(extracts["customer_summary"]),
        "latest_month_cards": latest_month_cards(extracts["monthly_kpis"]),
        "customer_leaders": customer_leaders(extracts["customer_summary"]),
    }
