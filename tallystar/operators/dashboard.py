"""Datasets for the web dashboard and the interactive report page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tallystar.functions.money import (
    growth_rate,
    ratio,
    total_or_zero,
    round_to_whole_units,
)
from tallystar.functions.periods import revenue_column_name
from tallystar.model import Star
from tallystar.operators.extracts import customer_summary, roll_up_monthly
from tallystar.operators.measures import rank_customers_by_group
from tallystar.operators.ranking import top_n_with_ties
from tallystar.operators.series import pivot_revenue_by_year
from tallystar.operators.stacking import union_with_source_label, union_all
from tallystar.operators.view import (
    LINE_TOTALS,
    REVENUE_AND_PROFIT,
    Filters,
    roll_up,
    roll_up_each,
    summarize,
)


def year_scorecard(star: Star, year: int, channel: str = "Online") -> DataFrame:
    """Return one row of annual KPIs: revenue, growth, margin, transactions and `channel`'s share of known channels."""
    totals = summarize(
        star,
        ["year", "channel_name"],
        LINE_TOTALS,
        {"year": [year - 1, year]},
        keep_unknown=True,
    )

    def sum_expr(measure: str, in_year: int = year, where: str = "true") -> str:
        return (
            f"coalesce(sum({measure}) FILTER (WHERE year = {in_year:d} AND {where}), 0)"
        )

    revenue = sum_expr("net_revenue")
    scorecard = totals.withColumn("chosen", col("channel_name") == channel).agg(
        total_or_zero(revenue).alias("net_revenue"),
        growth_rate(revenue, sum_expr("net_revenue", in_year=year - 1)).alias(
            "yoy_ratio"
        ),
        ratio(sum_expr("gross_profit"), revenue).alias("margin_ratio"),
        expr(sum_expr("transactions")).alias("transactions"),
        ratio(
            sum_expr("net_revenue", where="chosen"),
            sum_expr("net_revenue", where="chosen IS NOT NULL"),
        ).alias(f"{'_'.join(channel.lower().split())}_share"),
    )
    return scorecard.selectExpr(f"{year:d} AS year", "*")


def _build_dashboard_list(
    df: DataFrame,
    order: str,
    label: str,
    amounts: dict[str, str],
    details: Sequence[str] = (),
) -> DataFrame:
    """Build a labelled dashboard list, with rows numbered by `order` and amounts rounded to whole units."""
    return df.select(
        expr(f"row_number() OVER (ORDER BY {order}) AS list_position"),
        expr(f"{label} AS label"),
        *map(expr, details),
        *[round_to_whole_units(amount).alias(name) for name, amount in amounts.items()],
    )


def build_dashboard_datasets(
    star: Star, year: int, top_n: int = 10
) -> dict[str, DataFrame]:
    """Build the web dashboard's five datasets, keyed by name, each in display order."""
    monthly_rollup = roll_up_monthly(star)
    prior_column = revenue_column_name(year - 1)
    current_column = revenue_column_name(year)
    amount_columns = {"revenue": "net_revenue", "profit": "gross_profit"}
    yearly_revenue = summarize(monthly_rollup, ["region_name", "year"], ["net_revenue"])
    return {
        "monthly": _build_dashboard_list(
            summarize(monthly_rollup, ["year_month"], REVENUE_AND_PROFIT),
            order="year_month",
            label="year_month",
            amounts=amount_columns,
        ),
        "regions": _build_dashboard_list(
            pivot_revenue_by_year(yearly_revenue, ["region_name"], [year - 1, year]),
            order=f"{current_column} DESC, region_name",
            label="region_name",
            amounts={"revenue": current_column, "prior_revenue": prior_column},
        ),
        "channels": _build_dashboard_list(
            summarize(
                monthly_rollup, ["channel_name"], ["net_revenue"], {"year": [year]}
            ),
            order="net_revenue DESC, channel_name",
            label="channel_name",
            amounts={"revenue": "net_revenue"},
        ),
        "categories": _build_dashboard_list(
            summarize(monthly_rollup, ["category"], REVENUE_AND_PROFIT),
            order="net_revenue DESC, category",
            label="category",
            amounts=amount_columns,
        ),
        "customers": _build_dashboard_list(
            customer_summary(star).limit(top_n),
            order="total_revenue DESC, customer_id",
            label="customer_name",
            amounts={"revenue": "total_revenue"},
            details=["region_name AS home_region", "segment"],
        ),
    }


def _unpivot_visual(
    df: DataFrame, visual: str, member: str, **measures: Column
) -> DataFrame:
    """Unpivot a visual's data to one row per member and measure."""
    wide_df = df.select(
        lit(visual).alias("visual"),
        expr(f"CAST({member} AS STRING) AS member"),
        *[amount.cast("double").alias(name) for name, amount in measures.items()],
    )
    return wide_df.unpivot(["visual", "member"], list(measures), "measure", "amount")


def _build_kpi_cards(monthly_df: DataFrame, year: int) -> DataFrame:
    """Build the five KPI cards. The page shows a full year, so the MoM baseline is that year shifted back one month."""

    def twelve_month_sum_expr(amount: str, lag_months: int = 0) -> str:
        start_month = year * 12 - lag_months
        return f"sum({amount}) FILTER (WHERE month_index BETWEEN {start_month} AND {start_month + 11})"

    totals = monthly_df.selectExpr(
        f"{twelve_month_sum_expr('net_revenue')} AS net_revenue",
        f"{twelve_month_sum_expr('gross_profit')} AS gross_profit",
        f"{twelve_month_sum_expr('net_revenue', lag_months=1)} AS month_before",
        f"{twelve_month_sum_expr('net_revenue', lag_months=12)} AS year_before",
    )
    return _unpivot_visual(
        totals,
        "cards",
        "'all'",
        revenue=col("net_revenue"),
        ytd=col("net_revenue"),
        margin=ratio("gross_profit", "net_revenue", otherwise=0),
        yoy_growth=growth_rate("coalesce(net_revenue, 0)", "year_before", otherwise=0),
        mom_growth=growth_rate("coalesce(net_revenue, 0)", "month_before", otherwise=0),
    )


def report_page(
    star: Star, year: int, slicers: Filters | None = None, top_n: int = 10
) -> DataFrame:
    """Return all report page visuals for one year in long format: visual, member, measure and amount."""
    slicers = slicers or {}
    page_filters = {"year": [year]}
    grain = ["year", "month_index", "year_month", "region_name", "channel_name"]
    filtered_rollup = roll_up(
        star, grain, REVENUE_AND_PROFIT, {**slicers, "year": [year - 1, year]}
    )
    revenue = col("net_revenue")
    trend = summarize(filtered_rollup, ["year_month"], REVENUE_AND_PROFIT, page_filters)
    regions = summarize(filtered_rollup, ["region_name"], ["net_revenue"], page_filters)
    channels = summarize(
        filtered_rollup, ["channel_name"], ["net_revenue"], page_filters
    )
    top_customers = rank_customers_by_group(
        star, filters={**slicers, **page_filters}, n=top_n
    )
    return union_all(
        [
            _build_kpi_cards(filtered_rollup.fact, year),
            _unpivot_visual(
                trend,
                "trend",
                "year_month",
                revenue=revenue,
                profit=col("gross_profit"),
            ),
            _unpivot_visual(regions, "region", "region_name", revenue=revenue),
            _unpivot_visual(channels, "channel", "channel_name", revenue=revenue),
            _unpivot_visual(
                top_customers, "customers", "customer_id", revenue=col("total_revenue")
            ),
        ]
    )


def sliced_visuals(
    star: Star, years: Sequence[int], slicers: Filters | None = None, top_n: int = 10
) -> DataFrame:
    """Compute two multi-year visuals in a single pass over the filtered fact rows.

    `region_by_year` contains revenue per sale region and year. `top_customers` ranks customers across all `years`,
    including ties, and shows each customer's home region whether or not the slicers select it.
    """
    grains = [["region_name", "year"], ["customer_id"]]
    region_rollup, customer_rollup = roll_up_each(
        star, grains, ["net_revenue"], {**(slicers or {}), "year": years}
    )
    customer_revenue = summarize(
        customer_rollup,
        ["customer_id", "customer_name", "customer_region"],
        ["net_revenue"],
    )
    top_customers = top_n_with_ties(
        customer_revenue, "net_revenue", "customer_id", "place", (), top_n
    )
    visuals = {
        "region_by_year": summarize(region_rollup, grains[0], ["net_revenue"]),
        "top_customers": top_customers.withColumnRenamed(
            "customer_region", "region_name"
        ),
    }
    return union_with_source_label(visuals, "visual").selectExpr(
        "visual",
        *grains[0],
        "customer_id",
        "customer_name",
        "CAST(place AS BIGINT) AS revenue_rank",
        "net_revenue AS total_revenue",
    )
