"""The ten KPIs of the monthly review.

Amounts are rounded to whole units and percentages to one decimal, in both cases as a final step on exact sums.
Functions that accept `by` return one series per combination of those attributes instead of a company-wide series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, count, desc, expr

from tallystar.functions.money import (
    change_exceeds_threshold,
    ratio,
    rounded_percent,
    round_to_whole_units,
)
from tallystar.functions.periods import revenue_column_name
from tallystar.model import Star
from tallystar.operators.extracts import customer_summary, sort_by_revenue_desc
from tallystar.operators.series import over, with_trend, pivot_revenue_by_year
from tallystar.operators.view import LINE_TOTALS, REVENUE_AND_PROFIT, summarize

ALERT_THRESHOLD_PCT = 15


def _round_amounts(*amounts: str) -> list[Column]:
    return [round_to_whole_units(amount).alias(amount) for amount in amounts]


def _growth_pct(value: str, base: str) -> Column:
    return rounded_percent(f"{value} - {base}", base)


def _revenue_trend(star: Star, by: Sequence[str], rolling_months: int = 3) -> DataFrame:
    return with_trend(
        summarize(star, [*by, "year_month"], ["net_revenue"]), by, rolling_months
    )


def monthly_margin(star: Star) -> DataFrame:
    """Return the transaction count, revenue, profit and gross margin per month."""
    monthly = summarize(star, ["year_month"], LINE_TOTALS)
    return monthly.select(
        "year_month",
        "transactions",
        *_round_amounts(*REVENUE_AND_PROFIT),
        rounded_percent("gross_profit", "net_revenue").alias("gross_margin_pct"),
    ).orderBy("year_month")


def revenue_growth(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Return monthly revenue with growth over one and twelve months earlier, counting only months with sales."""
    trend = _revenue_trend(star, by)
    return trend.select(
        *by,
        "year_month",
        *_round_amounts("net_revenue"),
        round_to_whole_units("prior_revenue").alias("prior_month_revenue"),
        _growth_pct("net_revenue", "prior_revenue").alias("mom_growth_pct"),
        round_to_whole_units("last_year_revenue").alias("same_month_last_year"),
        _growth_pct("net_revenue", "last_year_revenue").alias("yoy_growth_pct"),
    ).orderBy(*by, "year_month")


def ytd_revenue(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Return monthly revenue with its year-to-date running total."""
    trend = with_trend(
        summarize(star, [*by, "year", "month", "year_month"], ["net_revenue"]), by
    )
    return trend.select(
        *by,
        "year",
        "month",
        round_to_whole_units("net_revenue").alias("month_revenue"),
        *_round_amounts("ytd_revenue"),
    ).orderBy(*by, "year", "month")


def rolling_revenue(star: Star, months: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Return monthly revenue with a rolling average over months with sales. The first rows use a partial window."""
    trend = _revenue_trend(star, by, months)
    return trend.select(
        *by,
        "year_month",
        *_round_amounts("net_revenue"),
        round_to_whole_units("rolling_total / rolling_count").alias(
            f"rolling_{months}mo_avg"
        ),
    ).orderBy(*by, "year_month")


def region_yoy(star: Star, base_year: int, current_year: int) -> DataFrame:
    """Compare two years' revenue per sales region, lowest growth first. Revenue is null for a year without sales."""
    base_col = revenue_column_name(base_year)
    current_col = revenue_column_name(current_year)
    yearly = summarize(star, ["region_name", "year"], ["net_revenue"])
    regions = pivot_revenue_by_year(
        yearly, ["region_name"], [base_year, current_year], missing_as_zero=False
    )
    return regions.select(
        "region_name",
        *_round_amounts(base_col, current_col),
        _growth_pct(current_col, base_col).alias("yoy_growth_pct"),
    ).orderBy(asc_nulls_first("yoy_growth_pct"), "region_name")


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """Return the top `n` customers by revenue. Ties share a rank, but the result never exceeds `n` rows."""
    top_n = customer_summary(star).limit(n)
    ranked = top_n.selectExpr(
        "*", "CAST(rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS revenue_rank"
    )
    return sort_by_revenue_desc(ranked).select(
        "revenue_rank",
        "customer_id",
        "customer_name",
        "segment",
        "region_name",
        *_round_amounts("total_revenue", "total_gross_profit"),
    )


def category_mix(star: Star) -> DataFrame:
    """Return units, revenue, margin and revenue share per category. The share denominator includes unknown products."""
    totals = summarize(
        star, ["category"], ["quantity", *LINE_TOTALS], keep_unknown=True
    )
    categories = totals.selectExpr(
        "*", "sum(net_revenue) OVER () AS company_revenue"
    ).filter("category IS NOT NULL")
    return categories.select(
        "category",
        expr("transactions AS units_sold_transactions"),
        expr("quantity AS total_units"),
        *_round_amounts(*REVENUE_AND_PROFIT),
        rounded_percent("gross_profit", "net_revenue").alias("gross_margin_pct"),
        rounded_percent("net_revenue", "company_revenue").alias("pct_of_total_revenue"),
    ).orderBy(desc("net_revenue"), "category")


def channel_mix(star: Star) -> DataFrame:
    """Return each channel's revenue and revenue share per year."""
    channels = summarize(star, ["year", "channel_name"], ["net_revenue"])
    channels = channels.selectExpr(
        "*", f"sum(net_revenue) {over(['year'])} AS year_revenue"
    )
    return channels.select(
        "year",
        "channel_name",
        *_round_amounts("net_revenue"),
        rounded_percent("net_revenue", "year_revenue").alias("pct_of_year_revenue"),
    ).orderBy("year", desc("net_revenue"), "channel_name")


def customer_type(first_month: str) -> Column:
    """Label purchases `New` in the customer's first month and `Repeat` afterwards."""
    return expr(f"if(year_month = {first_month}, 'New', 'Repeat')")


def new_vs_repeat(star: Star) -> DataFrame:
    """Return monthly revenue and customer counts, split into new and repeat business."""
    customer_months = summarize(star, ["customer_id", "year_month"], ["net_revenue"])
    return (
        customer_months.withColumn(
            "customer_type", customer_type(f"min(year_month) {over(['customer_id'])}")
        )
        .groupBy("year_month", "customer_type")
        .agg(
            round_to_whole_units("sum(net_revenue)").alias("net_revenue"),
            count("*").alias("distinct_customers"),
        )
        .orderBy("year_month", "customer_type")
    )


def compute_monthly_series(
    star: Star, by: Sequence[str] = (), threshold_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Compute monthly growth, rolling average, year-to-date revenue and the anomaly flag, unrounded and unsorted."""
    return _revenue_trend(star, by).select(
        *by,
        "year_month",
        "net_revenue",
        "prior_revenue",
        ratio("(net_revenue - prior_revenue) * 100", "prior_revenue").alias(
            "growth_pct"
        ),
        ratio("rolling_total", "rolling_count").alias("rolling_3mo_avg"),
        "ytd_revenue",
        change_exceeds_threshold("net_revenue", "prior_revenue", threshold_pct).alias(
            "flagged"
        ),
    )


def find_flagged_months(
    star: Star, threshold_pct: float = ALERT_THRESHOLD_PCT, by: Sequence[str] = ()
) -> DataFrame:
    """Return the months whose revenue changed by strictly more than the threshold, along with the prior revenue."""
    flagged = compute_monthly_series(star, by, threshold_pct).filter("flagged")
    return flagged.selectExpr(
        *by,
        "year_month",
        "net_revenue",
        "prior_revenue",
        "growth_pct AS mom_growth_pct",
    )


def revenue_anomalies(
    star: Star, threshold_pct: float = ALERT_THRESHOLD_PCT, by: Sequence[str] = ()
) -> DataFrame:
    """Return only the flagged months, unrounded. A first month or one with a prior revenue of 0 is never flagged."""
    return (
        find_flagged_months(star, threshold_pct, by)
        .drop("prior_revenue")
        .orderBy(*by, "year_month")
    )
