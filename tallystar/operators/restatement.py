"""Measure the impact of late-arriving lines and corrections on previously reported figures."""

from pyspark.sql import DataFrame

from tallystar.functions.money import ratio, sum_money, total, total_or_zero
from tallystar.model import Star
from tallystar.operators.feed import price_latest_entries
from tallystar.operators.keysets import build_key_bitmap, with_membership_flag
from tallystar.operators.series import over
from tallystar.operators.stacking import union_all
from tallystar.operators.view import sales_view, summarize
from tallystar.sources.scratch import materialize


def restatement_impact(star: Star, feed: DataFrame) -> DataFrame:
    """Return each calendar month's revenue before and after applying the feed, with the year-to-date change."""
    month_cols = ["year", "year_month"]
    latest_entries = materialize(
        price_latest_entries(feed, star["dim_product"]).select(
            "transaction_id", "date_key", "net_revenue"
        )
    )
    corrected_bitmap = build_key_bitmap(latest_entries, "transaction_id")
    reported = (
        with_membership_flag(
            sales_view(star, month_cols),
            corrected_bitmap,
            "transaction_id",
            "corrected",
        )
        .groupBy(*month_cols)
        .agg(
            sum_money("net_revenue").alias("reported"),
            sum_money("if(corrected, NULL, net_revenue)").alias("restated"),
        )
    )
    feed_totals = summarize(
        star.replace(fact_sales=latest_entries), month_cols, ["net_revenue"]
    )
    monthly = (
        union_all([reported, feed_totals.withColumnRenamed("net_revenue", "restated")])
        .groupBy(*month_cols)
        .agg(
            *[
                total_or_zero(f"sum({version})").alias(f"{version}_revenue")
                for version in ("reported", "restated")
            ]
        )
        .withColumn("revenue_change", total("restated_revenue - reported_revenue"))
    )
    return monthly.withColumns(
        {
            "ytd_change": total(f"sum(revenue_change) {over(['year'], 'year_month')}"),
            "change_ratio": ratio("revenue_change", "reported_revenue"),
        }
    ).drop("year")
