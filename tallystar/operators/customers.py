"""Customer analytics: cohort retention, revenue growth and revenue concentration.

Each analysis pre-aggregates fact rows per customer, so a high-volume customer cannot skew a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from tallystar.functions.money import ratio, sum_money, total, total_or_zero
from tallystar.functions.periods import month_label, revenue_column_name
from tallystar.model import Star
from tallystar.operators.ranking import with_position
from tallystar.operators.series import over, share
from tallystar.operators.view import sales_view, reaggregate_measures, summarize


def customer_cohorts(star: Star) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, defined by month of first purchase."""
    customer_months = summarize(star, ["customer_id", "month_index"], ["net_revenue"])
    cohort_months = (
        customer_months.selectExpr(
            "*", f"min(month_index) {over(['customer_id'])} AS cohort"
        )
        .groupBy("cohort", expr("month_index - cohort AS months_since"))
        .agg(
            count("*").alias("active_customers"), *reaggregate_measures(["net_revenue"])
        )
    )
    cumulative_window = over(["cohort"], "months_since")
    return cohort_months.selectExpr(
        "*", f"first(active_customers) {cumulative_window} AS cohort_customers"
    ).select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        "cohort_customers",
        "active_customers",
        ratio("active_customers", "cohort_customers").alias("retention_ratio"),
        "net_revenue",
        total(f"sum(net_revenue) {cumulative_window}").alias("cumulative_revenue"),
    )


def customer_revenue_bridge(star: Star, base_year: int, current_year: int) -> DataFrame:
    """Build a two-year revenue bridge per segment, split by new, returning, lost, grown, shrunk and flat customers."""
    base_column = revenue_column_name(base_year)
    current_column = revenue_column_name(current_year)
    customer_revenue = (
        sales_view(star, ["year"])
        .groupBy("customer_id")
        .agg(
            F.min("year").alias("first_year"),
            sum_money(f"if(year = {base_year:d}, net_revenue, NULL)").alias(
                "spent_before"
            ),
            sum_money(f"if(year = {current_year:d}, net_revenue, NULL)").alias(
                "spent_after"
            ),
        )
        .filter("spent_before IS NOT NULL OR spent_after IS NOT NULL")
    )
    movement = expr(f"""CASE WHEN spent_after IS NULL THEN 'lost'
                 WHEN spent_before IS NULL THEN if(first_year < {current_year:d}, 'returning', 'new')
                 WHEN spent_after > spent_before THEN 'grown'
                 WHEN spent_after < spent_before THEN 'shrunk'
                 ELSE 'flat' END AS movement""")
    return (
        customer_revenue.join(
            star["dim_customer"].select("customer_id", "segment"), "customer_id"
        )
        .groupBy("segment", movement)
        .agg(
            count("*").alias("customers"),
            total_or_zero("sum(spent_before)").alias(base_column),
            total_or_zero("sum(spent_after)").alias(current_column),
        )
        .withColumn("revenue_change", total(f"{current_column} - {base_column}"))
    )


def revenue_concentration(star: Star) -> DataFrame:
    """Group each year's customers into exact deciles by descending revenue and compute each decile's revenue share."""
    customer_revenue = summarize(star, ["year", "customer_id"], ["net_revenue"])
    deciles = (
        with_position(customer_revenue, ["year"], [desc("net_revenue"), "customer_id"])
        .groupBy(
            "year", expr("CAST(1 + position * 10 div group_size AS INT) AS decile")
        )
        .agg(
            count("*").alias("customers"),
            *reaggregate_measures(["net_revenue"]),
            F.min("net_revenue").alias("min_customer_revenue"),
        )
    )
    return deciles.withColumns(
        {
            "revenue_share": share("net_revenue", ["year"]),
            "cumulative_share": ratio(
                f"sum(net_revenue) {over(['year'], 'decile')}",
                f"sum(net_revenue) {over(['year'])}",
            ),
        }
    )


def cross_region_sales(star: Star) -> DataFrame:
    """Aggregate revenue by sale region and customer home region to reconcile the two ways reports assign a region."""
    customer_totals = summarize(
        star,
        ["region_name", "customer_id", "customer_region"],
        ["transactions", "net_revenue"],
    )
    region_pairs = customer_totals.groupBy(
        expr("region_name AS sale_region"), "customer_region"
    ).agg(
        *reaggregate_measures(["transactions"]),
        count("*").alias("customers"),
        *reaggregate_measures(["net_revenue"]),
    )
    return region_pairs.withColumns(
        {
            f"{column}_share": share("net_revenue", [column])
            for column in ("sale_region", "customer_region")
        }
    )
