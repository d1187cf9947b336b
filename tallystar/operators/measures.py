"""Measures for the interactive report, at any grain and with any slicers applied.

They differ from the KPIs in two ways. Time comparisons follow the calendar, so a month without sales is never
replaced by an older one. A ratio with a null or zero denominator is 0 rather than null.

`filters` selects the lines to aggregate. `years` selects the periods to return, without excluding the earlier
periods they are compared with.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, expr, inline, struct

from tallystar.functions.money import growth_rate, ratio, sum_money, total
from tallystar.model import Star
from tallystar.operators.joins import broadcast_if_small
from tallystar.operators.ranking import top_n_with_ties
from tallystar.operators.series import over
from tallystar.operators.view import (
    ATTRIBUTES_BY_KEY,
    REVENUE_AND_PROFIT,
    Filters,
    sales_view,
    reaggregate_measures,
    summarize,
)
from tallystar.sources.scratch import materialize


def _add_lookback_filters(
    filters: Filters | None, years: Collection[int] | None, lookback_months: int
) -> Filters:
    """Extend `filters` to read `years` plus the `lookback_months` months before each."""
    filters = dict(filters or {})
    if date_attributes := sorted(filters.keys() & ATTRIBUTES_BY_KEY["date_key"]):
        raise ValueError(
            f"a filter on {', '.join(date_attributes)} would hide the base periods; pass `years` instead"
        )
    if years is not None:
        month_indexes = {
            index
            for year in years
            for index in range(year * 12 - lookback_months, year * 12 + 12)
        }
        filters.update(
            month_index=sorted(month_indexes),
            year=sorted({index // 12 for index in month_indexes}),
        )
    return filters


def _filter_years(
    df: DataFrame, year_expr: str, years: Collection[int] | None
) -> DataFrame:
    return df if years is None else df.filter(expr(year_expr).isin(list(years)))


def _select_measures(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    margin = ratio("gross_profit", "net_revenue", otherwise=0).alias("margin_ratio")
    return totals.select(
        *by,
        expr("net_revenue AS total_revenue"),
        expr("gross_profit AS total_gross_profit"),
        margin,
    )


def measure_totals(
    star: Star, by: Sequence[str] = (), filters: Filters | None = None
) -> DataFrame:
    """Return revenue, profit and margin at the grain given by `by`."""
    return _select_measures(summarize(star, by, REVENUE_AND_PROFIT, filters), by)


def build_measure_cube(
    star: Star, attributes: Sequence[str], filters: Filters | None = None
) -> DataFrame:
    """Compute `measure_totals` for every subset of `attributes`, labelled in `grain`, in one fact table scan.

    The cube is built from the finest-grain aggregates rather than individual lines. A line with an unknown key is
    excluded only from the grains that use that dimension.
    """
    base_totals = summarize(
        star, attributes, REVENUE_AND_PROFIT, filters, keep_unknown=True
    )
    grain_parts = ", ".join(
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in attributes
    )
    all_known = " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in attributes
    )
    cube = base_totals.cube(*attributes).agg(
        *reaggregate_measures(REVENUE_AND_PROFIT),
        expr(f"concat_ws(',', {grain_parts}) AS grain"),
        expr(f"{all_known} AS known"),
    )
    cube = cube.filter("known AND net_revenue IS NOT NULL").withColumn(
        "grain", expr("if(grain = '', 'all', grain)")
    )
    return _select_measures(cube, ["grain", *attributes])


def calendar_mom(
    star: Star,
    by: Sequence[str] = (),
    filters: Filters | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Compare the revenue of each month with sales against the previous calendar month."""
    monthly = summarize(
        star,
        [*by, "year_month", "month_index"],
        ["net_revenue"],
        _add_lookback_filters(filters, years, 1),
    )
    window = over(by, "month_index")
    prior_revenue = f"if(lag(month_index) {window} = month_index - 1, lag(net_revenue) {window}, NULL)"
    compared = monthly.selectExpr(
        "*", "net_revenue AS total_revenue", f"{prior_revenue} AS prior_month_revenue"
    )
    return _filter_years(compared, "month_index div 12", years).select(
        *by,
        "year_month",
        "total_revenue",
        "prior_month_revenue",
        growth_rate("total_revenue", "prior_month_revenue", otherwise=0).alias(
            "mom_ratio"
        ),
    )


class _Grain(NamedTuple):
    """A time grain: its required calendar columns, its label, and `slot`, the key that matches periods across years."""

    columns: tuple[str, ...]
    label: str
    slot: str


_GRAINS = {
    "day": _Grain(
        ("full_date",), "string(full_date)", "month(full_date) * 100 + day(full_date)"
    ),
    "month": _Grain(("month", "year_month"), "year_month", "month"),
    "quarter": _Grain(
        ("quarter",), "format_string('%04d-Q%d', year, quarter)", "-quarter"
    ),
    "year": _Grain((), "string(year)", "0"),
}


def calendar_yoy(
    star: Star,
    grains: Sequence[str] = ("month",),
    by: Sequence[str] = (),
    filters: Filters | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Compare the revenue of each day, month, quarter or year with sales against the same period a year earlier.

    29 February is compared with 28 February.
    """
    grain_specs = [_GRAINS[grain] for grain in grains]
    columns = dict.fromkeys(column for spec in grain_specs for column in spec.columns)
    sales = summarize(
        star,
        [*by, "year", *columns],
        ["net_revenue"],
        _add_lookback_filters(filters, years, 12),
    )
    period_structs = ", ".join(
        f"struct({spec.label} AS period_label, {spec.slot} AS slot)"
        for spec in grain_specs
    )
    periods = (
        sales.selectExpr("*", f"inline(array({period_structs}))")
        .groupBy(*by, "slot", "year", "period_label")
        .agg(total("sum(net_revenue)").alias("total_revenue"))
    )
    yoy_window = over(
        [*by, "if(slot = 229, 228, slot)"],
        "year",
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING",
    )
    compared = periods.selectExpr(
        "*",
        f"max(if(slot = 229, NULL, total_revenue)) {yoy_window} AS prior_year_revenue",
    )
    return _filter_years(compared, "year", years).select(
        *by,
        "period_label",
        "total_revenue",
        "prior_year_revenue",
        growth_rate("total_revenue", "prior_year_revenue", otherwise=0).alias(
            "yoy_ratio"
        ),
    )


def calendar_ytd(
    star: Star,
    grain: str = "day",
    by: Sequence[str] = (),
    filters: Filters | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """Return year-to-date revenue for every calendar day, month or quarter, forward-filling periods without sales.

    The value is null until a series' first sale of the year.
    """
    period_col = {"day": "full_date", "month": "year_month", "quarter": "year_quarter"}[
        grain
    ]
    calendar = _filter_years(star["dim_date"], "year", years).selectExpr(
        "full_date", "year", "year_month", f"{_GRAINS['quarter'].label} AS year_quarter"
    )
    daily_sales = summarize(
        star,
        [*by, "full_date"],
        ["net_revenue"],
        _add_lookback_filters(filters, years, 0),
    )

    # Fill date gaps: each sale date spans the days up to the next one, and the first extends to the calendar start.
    window = over(by, "full_date")
    first_day = calendar.agg(F.min("full_date")).scalar()
    last_day = calendar.agg(F.max("full_date")).scalar()
    date_ranges = daily_sales.select(
        *by,
        "net_revenue",
        expr("full_date AS sold_on"),
        coalesce(
            expr(f"nvl2(lag(full_date) {window}, full_date, NULL)"), first_day
        ).alias("since"),
        coalesce(expr(f"date_sub(lead(full_date) {window}, 1)"), last_day).alias(
            "until"
        ),
    )
    days = date_ranges.selectExpr("*", "explode(sequence(since, until)) AS full_date")
    revenue_col = f"{grain}_revenue"
    periods = (
        days.join(broadcast_if_small(calendar), "full_date")
        .groupBy(*by, "year", period_col)
        .agg(
            total("sum(net_revenue) FILTER (WHERE full_date = sold_on)").alias(
                revenue_col
            )
        )
    )
    running_total = total(f"sum({revenue_col}) {over([*by, 'year'], period_col)}")
    return periods.select(
        *by, period_col, revenue_col, running_total.alias("ytd_revenue")
    )


def period_comparisons(
    star: Star, by: Sequence[str] = (), filters: Filters | None = None
) -> DataFrame:
    """Return current, prior-month, prior-year and year-to-date revenue per series for every calendar day and quarter.

    Periods are shifted by whole months, so the second quarter's prior month is March to May, and a day missing from
    the earlier month is clamped to month end. Revenue is null for a period without sales, and compared as 0.
    """
    daily_sales = materialize(
        summarize(
            star,
            [*by, "full_date"],
            ["net_revenue"],
            _add_lookback_filters(filters, None, 0),
        )
    )
    quarter_start = "trunc(full_date, 'quarter')"
    periods = (
        star["dim_date"]
        .selectExpr(
            "year",
            f"""stack(2, 'day', {_GRAINS["day"].label}, full_date, 'quarter', {_GRAINS["quarter"].label}, {quarter_start})
            AS (grain, period_label, start)""",
        )
        .distinct()
    )
    period_cols = ["year", "grain", "period_label"]

    start_date = "add_months(start, -months_back)"
    end_date = (
        f"if(grain = 'day', {start_date}, last_day(add_months(start, 2 - months_back)))"
    )
    shifted = periods.selectExpr("*", "explode(array(0, 1, 12)) AS months_back")
    period_dates = shifted.selectExpr(
        *period_cols,
        "months_back",
        f"explode(sequence({start_date}, {end_date})) AS full_date",
    )
    period_sales = daily_sales.join(broadcast_if_small(period_dates), "full_date")
    all_periods = periods.agg(collect_list(struct(*period_cols))).scalar()
    period_spine = (
        daily_sales.select(*by)
        .distinct()
        .withColumn("periods", all_periods)
        .select(*by, inline("periods"))
    )

    month_offsets = {
        "total_revenue": 0,
        "prior_month_revenue": 1,
        "prior_year_revenue": 12,
    }
    sums = period_sales.unionByName(period_spine, allowMissingColumns=True).groupBy(
        *by, *period_cols
    )
    sums = sums.agg(
        *[
            total(f"sum(if(months_back = {n}, net_revenue, NULL))").alias(c)
            for c, n in month_offsets.items()
        ]
    )
    return sums.select(
        *by,
        "grain",
        "period_label",
        "total_revenue",
        "prior_month_revenue",
        growth_rate(
            "coalesce(total_revenue, 0)", "prior_month_revenue", otherwise=0
        ).alias("mom_ratio"),
        "prior_year_revenue",
        growth_rate(
            "coalesce(total_revenue, 0)", "prior_year_revenue", otherwise=0
        ).alias("yoy_ratio"),
        total(
            f"sum(total_revenue) {over([*by, 'grain', 'year'], 'period_label')}"
        ).alias("ytd_revenue"),
    )


def trailing_daily_avg(
    star: Star,
    months: int = 3,
    by: Sequence[str] = (),
    filters: Filters | None = None,
    years: Collection[int] | None = None,
) -> DataFrame:
    """For each month with sales, return the average revenue per selling day over the last `months` calendar months."""
    if months < 1:
        raise ValueError("a trailing average needs at least one month")
    grain = [*by, "year_month", "month_index"]
    # Use a day-of-month bitmask to count distinct days without grouping by day.
    distinct_days = expr("bit_count(bit_or(shiftleft(1L, day))) AS days")
    lines = sales_view(
        star, [*grain, "day"], _add_lookback_filters(filters, years, months - 1)
    )
    monthly = lines.groupBy(*grain).agg(
        sum_money("net_revenue").alias("net_revenue"), distinct_days
    )
    window = over(
        by, "month_index", f"RANGE BETWEEN {months - 1:d} PRECEDING AND CURRENT ROW"
    )
    trailing = monthly.withColumns(
        {
            "trailing_revenue": total(f"sum(net_revenue) {window}"),
            "selling_days": expr(f"sum(days) {window}"),
        }
    )
    return _filter_years(trailing, "month_index div 12", years).select(
        *by,
        "year_month",
        "trailing_revenue",
        "selling_days",
        ratio("trailing_revenue", "selling_days").alias("daily_avg"),
    )


def rank_customers_by_group(
    star: Star,
    by: Sequence[str] = (),
    filters: Filters | None = None,
    n: int | None = 10,
) -> DataFrame:
    """Return the top `n` known customers by revenue in each group, including ties, or all of them if `n` is None."""
    totals = summarize(
        star, [*by, "customer_id", "customer_name"], ["net_revenue"], filters
    )
    return top_n_with_ties(
        totals, "net_revenue", "customer_id", "place", by, n
    ).selectExpr(
        *by,
        "customer_id",
        "customer_name",
        "net_revenue AS total_revenue",
        "CAST(place AS BIGINT) AS revenue_rank",
    )
