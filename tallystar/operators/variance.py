"""Revenue variance analysis: attribute changes to dimension members and to volume and price effects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallystar.functions.money import (
    growth_rate,
    ratio,
    sum_money,
    total,
    total_or_zero,
)
from tallystar.functions.periods import revenue_column_name
from tallystar.model import Star
from tallystar.operators.joins import lookup_join
from tallystar.operators.kpis import ALERT_THRESHOLD_PCT, compute_monthly_series
from tallystar.operators.ranking import top_n_per_group
from tallystar.operators.series import over, share, pivot_revenue_by_year
from tallystar.operators.view import REVENUE_AND_PROFIT, sales_view, summarize
from tallystar.sources.scratch import materialize


def growth_drivers(star: Star, base_year: int, current_year: int) -> DataFrame:
    """Compare revenue growth by region, channel and category with the company's, flagging top gainers and decliners."""
    base_col = revenue_column_name(base_year)
    current_col = revenue_column_name(current_year)
    grain = ["year", "region_name", "channel_name", "category"]
    yearly_df = summarize(
        star,
        grain,
        ["net_revenue"],
        {"year": [base_year, current_year]},
        keep_unknown=True,
    )
    unpivoted_df = yearly_df.selectExpr(
        "year",
        "net_revenue",
        "stack(3, 'region', region_name, 'channel', channel_name, 'category', category) AS (dimension, member)",
    )
    # Each dimension only sums to the company total before unknown members are filtered out.
    dimension_window = over(["dimension"])
    members_df = (
        pivot_revenue_by_year(
            unpivoted_df, ["dimension", "member"], [base_year, current_year]
        )
        .withColumn("revenue_change", total(f"{current_col} - {base_col}"))
        .selectExpr(
            "*",
            f"sum({base_col}) {dimension_window} AS company_before",
            f"sum({current_col}) {dimension_window} AS company_after",
        )
        .filter("member IS NOT NULL")
    )
    return members_df.select(
        "dimension",
        "member",
        base_col,
        current_col,
        "revenue_change",
        growth_rate(current_col, base_col).alias("growth_ratio"),
        growth_rate("company_after", "company_before").alias("company_growth_ratio"),
        ratio("revenue_change", "company_before").alias("contribution_ratio"),
        F.expr(
            f"""CASE WHEN revenue_change > 0 AND revenue_change = max(revenue_change) {dimension_window} THEN 'top_gainer'
                     WHEN revenue_change < 0 AND revenue_change = min(revenue_change) {dimension_window} THEN 'top_decliner'
                END AS driver"""
        ),
    )


def anomaly_drivers(
    star: Star, threshold_pct: float = ALERT_THRESHOLD_PCT, n: int = 3
) -> DataFrame:
    """Return the top `n` regions, channels, products and customers driving each flagged month's rise or fall."""
    monthly_df = compute_monthly_series(star, threshold_pct=threshold_pct)
    flagged_df = monthly_df.selectExpr(
        "*", "lag(year_month) OVER (ORDER BY year_month) AS base_month"
    ).filter("flagged")
    # Weight the flagged month by +1 and its base month by -1, so the weighted sum is the revenue change.
    month_weights_df = materialize(
        flagged_df.selectExpr(
            "year_month AS flagged_month",
            "net_revenue - prior_revenue AS company_change",
            "stack(2, year_month, 1, base_month, -1) AS (line_month, direction)",
        ).withColumnRenamed("line_month", "year_month")
    )
    lines_df = lookup_join(
        sales_view(star, ["year_month"]),
        month_weights_df,
        ["year_month"],
        "left_semi",
        spread_by="transaction_id",
    )
    dimension_names = {
        "region_id": "region",
        "channel_id": "channel",
        "product_id": "product",
        "customer_id": "customer",
    }
    grains = [
        ["year_month", *keys]
        for keys in (["region_id", "channel_id"], ["product_id"], ["customer_id"])
    ]
    member_months_df = (
        lines_df.groupingSets(grains, "year_month", *dimension_names)
        .agg(sum_money("net_revenue").alias("net_revenue"))
        .withColumnsRenamed(dimension_names)
        .unpivot(
            ["year_month", "net_revenue"],
            list(dimension_names.values()),
            "dimension",
            "member_id",
        )
        .filter("member_id IS NOT NULL")
    )
    changes_df = (
        lookup_join(
            member_months_df, month_weights_df, ["year_month"], spread_by="member_id"
        )
        .groupBy(
            F.expr("flagged_month AS year_month"),
            "company_change",
            "dimension",
            "member_id",
        )
        .agg(total("sum(net_revenue * direction)").alias("revenue_change"))
        .filter("sign(revenue_change) = sign(company_change)")
    )
    order_by = [F.abs("revenue_change").desc(), "member_id"]
    top_drivers_df = top_n_per_group(
        changes_df, ["year_month", "dimension"], order_by, n, "driver_no"
    )
    return top_drivers_df.select(
        "year_month",
        "dimension",
        "driver_no",
        "member_id",
        "revenue_change",
        ratio("revenue_change", "company_change").alias("change_share"),
    )


def price_volume_bridge(star: Star, base_year: int, current_year: int) -> DataFrame:
    """Decompose each category's revenue change into additive volume, price, discount and range effects.

    The first three cover the products with positive net units in both years; the range effect covers the rest.
    """
    measure_aliases = {
        "quantity": "units",
        "gross_revenue": "gross",
        "net_revenue": "net",
    }
    yearly_df = summarize(
        star,
        ["category", "product_id", "year"],
        list(measure_aliases),
        {"year": [base_year, current_year]},
    )
    products_df = yearly_df.groupBy("category", "product_id").agg(
        *[
            F.expr(
                f"coalesce(max({measure}) FILTER (WHERE year = {year:d}), 0) AS {name}_{suffix}"
            )
            for measure, name in measure_aliases.items()
            for year, suffix in ((base_year, "before"), (current_year, "after"))
        ]
    )
    effects_df = products_df.withColumns(
        {
            "continuing": F.expr("units_before > 0 AND units_after > 0"),
            "volume": ratio(
                "(units_after - units_before) * gross_before", "units_before"
            ),
            # Use a common denominator so that an unchanged price gives exactly 0.
            "price": ratio(
                "gross_after * units_before - gross_before * units_after",
                "units_before",
            ),
            "discount": F.expr(
                "(net_after - net_before) - (gross_after - gross_before)"
            ),
        }
    )
    return effects_df.groupBy("category").agg(
        total("sum(net_before)").alias(revenue_column_name(base_year)),
        total("sum(net_after)").alias(revenue_column_name(current_year)),
        F.expr("sum(if(continuing, volume, 0D)) AS volume_effect"),
        F.expr("sum(if(continuing, price, 0D)) AS price_effect"),
        total_or_zero("sum(discount) FILTER (WHERE continuing)").alias(
            "discount_effect"
        ),
        total_or_zero(
            "sum(net_after - net_before) FILTER (WHERE NOT continuing)"
        ).alias("range_effect"),
    )


def compute_margin_bridge(
    star: Star, attribute: str, base_year: int, current_year: int
) -> DataFrame:
    """Decompose the change in gross margin into additive mix and rate effects per member of `attribute`.

    The mix effect comes from revenue share shifting to or from a member whose margin was above or below the
    company's; the rate effect comes from a change in its own margin. A member with no base-year revenue has only a
    rate effect, measured against the company margin. Both are fractions of revenue, null if a year has no revenue.
    """
    yearly_df = summarize(
        star,
        [attribute, "year"],
        REVENUE_AND_PROFIT,
        {"year": [base_year, current_year]},
    )
    pivot_exprs = {
        f"{name}_{suffix}": f"coalesce(max({measure}) FILTER (WHERE year = {year:d}), 0)"
        for name, measure in (("revenue", "net_revenue"), ("profit", "gross_profit"))
        for suffix, year in (("before", base_year), ("after", current_year))
    }
    members_df = yearly_df.groupBy(attribute).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in pivot_exprs.items()]
    )
    members_df = members_df.withColumns(
        {
            "share_before": share("revenue_before"),
            "share_after": share("revenue_after"),
            "margin_before": ratio("profit_before", "revenue_before"),
            "earned_before": ratio("profit_before", "sum(revenue_before) OVER ()"),
            "earned_after": ratio("profit_after", "sum(revenue_after) OVER ()"),
            "company_margin": ratio(
                "sum(profit_before) OVER ()", "sum(revenue_before) OVER ()"
            ),
        }
    )
    share_change = "(share_after - share_before)"
    baseline_margin = "coalesce(margin_before, company_margin)"
    return members_df.withColumn(
        "margin_after", ratio("profit_after", "revenue_after")
    ).selectExpr(
        attribute,
        f"share_before AS fy{base_year}_share",
        f"share_after AS fy{current_year}_share",
        f"margin_before AS fy{base_year}_margin_ratio",
        f"margin_after AS fy{current_year}_margin_ratio",
        f"{share_change} * ({baseline_margin} - company_margin) AS mix_effect",
        f"earned_after - earned_before - {share_change} * {baseline_margin} AS rate_effect",
    )


def gross_to_net(star: Star, group_cols: Sequence[str]) -> DataFrame:
    """Build the waterfall from gross sales through discounts and returns to net revenue, then through cost to profit.

    The two `unexplained` columns hold the residuals against the booked totals, so every row reconciles.
    """
    component_exprs = {
        "gross_sales": "if(quantity >= 0, gross_revenue, 0.00)",
        "discounts": "if(quantity >= 0, discount_amt, 0.00)",
        "returned_gross": "if(quantity < 0, gross_revenue, 0.00)",
        "returned_discounts": "if(quantity < 0, discount_amt, 0.00)",
        **{amount: amount for amount in ("net_revenue", "total_cost", "gross_profit")},
    }
    totals_df = (
        sales_view(star, group_cols)
        .groupBy(*group_cols)
        .agg(
            *[sum_money(amount).alias(name) for name, amount in component_exprs.items()]
        )
    )
    return totals_df.withColumn(
        "returns", total("returned_discounts - returned_gross")
    ).select(
        *group_cols,
        "gross_sales",
        "discounts",
        "returns",
        total("net_revenue - (gross_sales - discounts - returns)").alias(
            "unexplained_revenue"
        ),
        "net_revenue",
        "total_cost",
        total("gross_profit - (net_revenue - total_cost)").alias("unexplained_profit"),
        "gross_profit",
    )


def channel_shift_by_region(star: Star) -> DataFrame:
    """Return each channel's quarterly share of regional revenue, with prior-year share, discount ratio and margin."""
    grain = ["region_name", "channel_name", "year", "quarter"]
    quarterly_df = summarize(
        star, grain, ["net_revenue", "gross_profit", "gross_revenue", "discount_amt"]
    )
    prior_year_window = over(
        ["region_name", "channel_name", "quarter"],
        "year",
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING",
    )
    return quarterly_df.withColumn(
        "revenue_share", share("net_revenue", ["region_name", "year", "quarter"])
    ).select(
        *grain,
        "net_revenue",
        "revenue_share",
        F.expr(f"max(revenue_share) {prior_year_window} AS prior_year_share"),
        ratio("discount_amt", "gross_revenue").alias("discount_ratio"),
        ratio("gross_profit", "net_revenue").alias("margin_ratio"),
    )


def seasonality_index(star: Star) -> DataFrame:
    """Compute seasonal indices per category and calendar month, where 1 is the category's average month with sales."""
    monthly_df = summarize(
        star, ["category", "year", "month"], ["transactions", "net_revenue"]
    )
    seasonal_df = monthly_df.groupBy("category", "month").agg(
        count("*").alias("years_observed"),
        F.sum("transactions").alias("lines"),
        F.sum("net_revenue").alias("revenue"),
    )
    category_window = over(["category"])
    return seasonal_df.select(
        "category",
        "month",
        "years_observed",
        ratio("revenue", "years_observed").alias("avg_revenue"),
        *[
            ratio(
                f"{measure} * sum(years_observed) {category_window}",
                f"years_observed * sum({measure}) {category_window}",
            ).alias(name)
            for measure, name in (
                ("revenue", "revenue_index"),
                ("lines", "volume_index"),
            )
        ],
    )
