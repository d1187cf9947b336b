"""Seasonal anomaly detection for monthly revenue, where a fixed growth threshold would flag every holiday.

The company baseline is its trend times a seasonal factor per calendar month. Each region and product is modelled
relative to that baseline, with its own trend and seasonality. All components are estimated with medians, so an
outlier month does not distort its own expected value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tallystar.functions.money import growth_rate, total
from tallystar.functions.periods import month_label
from tallystar.model import Star
from tallystar.operators.joins import broadcast_if_small, lookup_join
from tallystar.operators.series import over
from tallystar.operators.stacking import union_all
from tallystar.operators.view import sales_view, measure_aggregates
from tallystar.sources.scratch import materialize

SERIES_KEYS = ("dimension", "member")
# Weight of the pooled order size prior, in lines. A small sample does not show how large a series' orders can get.
POOLED_LINES = 100
# Line count at which a series' own seasonality and the company's are weighted equally.
SEASON_LINES = 120
# Minimum standard deviation as a fraction of expected revenue, so that even very large series have some tolerance.
MODEL_TOLERANCE = 0.05
# Monthly aggregates used to estimate the sampling variance of revenue.
ORDER_SIZE_AGGREGATES = {
    "lines": "count(*)",
    "magnitude": "sum(abs(CAST(net_revenue AS DOUBLE)))",
    "squares": "sum(CAST(net_revenue AS DOUBLE) * CAST(net_revenue AS DOUBLE))",
}


def detect_seasonal_anomalies(star: Star, min_score: float = 4.0) -> DataFrame:
    """Return the rows of `expected_revenue` that are at least `min_score` standard deviations from expected."""
    anomalies = expected_revenue(star).filter(F.abs("score") >= min_score)
    return anomalies.selectExpr("*", "if(score > 0, 'above', 'below') AS direction")


def expected_revenue(star: Star) -> DataFrame:
    """Return actual and expected monthly revenue and a `score` for the company, each sale region and each product.

    Each series runs from its first sale to the month after its last, so gaps and sudden stops are also detected. The
    score is a z-score based on the series' typical order sizes. Every series is scored, regardless of line count.
    `company_wide` is true when the company-level change in that month explains most of the deviation.
    """
    monthly_sales = materialize(_aggregate_monthly_series(star))
    baseline = _compute_company_baseline(monthly_sales.filter("dimension = 'company'"))
    monthly_df = _fill_missing_months(monthly_sales, SERIES_KEYS, trailing=1).join(
        broadcast_if_small(baseline), "month_index"
    )
    monthly_df = monthly_df.join(
        broadcast(_compute_pooled_dispersion(monthly_sales)), "dimension"
    )
    return _with_expected_revenue(monthly_df).select(
        *SERIES_KEYS,
        "label",
        month_label("month_index").alias("year_month"),
        total("net_revenue").alias("net_revenue"),
        F.round("expected", 2).alias("expected_revenue"),
        F.round(growth_rate("net_revenue", "expected"), 4).alias("deviation_ratio"),
        F.round(_z_score(), 2).alias("score"),
        F.expr(
            "2 * abs(net_revenue - expected * company_move) < abs(net_revenue - expected) AS company_wide"
        ),
    )


def _fill_missing_months(
    monthly_sales: DataFrame, by: Sequence[str], trailing: int
) -> DataFrame:
    """Zero-fill the missing months in each series, plus `trailing` months after its last sale."""
    next_sale_month = f"coalesce(lead(month_index) {over(by, 'month_index')}, month_index + {trailing + 1})"
    measure_cols = ("net_revenue", *ORDER_SIZE_AGGREGATES)
    return (
        monthly_sales.selectExpr(
            "*", "month_index AS sold_in", f"{next_sale_month} AS next_sold"
        )
        .withColumn("month_index", F.expr("explode(sequence(sold_in, next_sold - 1))"))
        .withColumns(
            {
                name: F.expr(f"if(month_index = sold_in, {name}, 0)")
                for name in measure_cols
            }
        )
        .drop("sold_in", "next_sold")
    )


def _with_expected_revenue(monthly_df: DataFrame) -> DataFrame:
    """Add `expected`, the company baseline (`usual`) times the series' local level and seasonal factor."""
    relative_df = monthly_df.selectExpr("*", "double(net_revenue) / usual AS relative")
    rolling_window = over(
        SERIES_KEYS, "month_index", "ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING"
    )
    # The median is zero when most months have no sales, so fall back to the mean of the window's other months.
    detrended = "relative / growth_curve"
    leave_one_out_mean = f"try_divide(sum({detrended}) {rolling_window} - {detrended}, count(*) {rolling_window} - 1)"
    level_df = _with_growth_curve(relative_df, SERIES_KEYS, "relative").selectExpr(
        "*",
        f"growth_curve * coalesce(nullif(percentile({detrended}, 0.5) {rolling_window}, 0), {leave_one_out_mean}, 0) AS level",
    )
    # A deviation is seasonal if most years share it. Pad an even number of years with a neutral 1 to break ties.
    yearly_ratios = f"collect_list(try_divide(relative, level)) {over([*SERIES_KEYS, 'month_index % 12'])} AS years"
    median = "sort_array(if(size(years) % 2 = 0, array_append(years, 1D), years))[size(years) div 2]"
    seasonal_weight = f"1 - {SEASON_LINES} / (sum(lines) {over(SERIES_KEYS)} + {SEASON_LINES}) AS trust"
    return level_df.selectExpr("*", yearly_ratios, seasonal_weight).selectExpr(
        "*",
        f"usual * level * if(size(years) < 2, 1, 1 + trust * ({median} - 1)) AS expected",
    )


def _compute_pooled_dispersion(monthly_sales: DataFrame) -> DataFrame:
    """Compute order size dispersion (mean square over squared mean), pooled across each dimension's series.

    The ratio is scale-invariant and equals 1 when all orders are the same size.
    """
    series_totals = monthly_sales.groupBy(*SERIES_KEYS).agg(
        *[F.sum(name).alias(name) for name in ORDER_SIZE_AGGREGATES]
    )
    dispersion = "coalesce(try_divide(lines * squares, magnitude * magnitude), 1)"
    return series_totals.groupBy("dimension").agg(
        F.expr(f"exp(sum(lines * ln({dispersion})) / sum(lines)) AS unevenness")
    )


def _z_score() -> Column:
    """Return the z-score of revenue, modelled as the sum of a random number of orders.

    Order sizes are estimated from the series' other months, so one huge order cannot mask itself by inflating the
    variance. They are shrunk towards a prior with the series' own mean and its dimension's pooled dispersion. The
    variance is increased for small samples, where that mean may be underestimated.
    """
    lines, magnitude, squares = (
        f"greatest(sum({name}) {over(SERIES_KEYS)} - {name}, 0)"
        for name in ORDER_SIZE_AGGREGATES
    )
    mean = f"coalesce(nullif(try_divide({magnitude}, {lines}), 0), try_divide(magnitude, lines))"
    prior_magnitude = f"{POOLED_LINES} * {mean}"
    order_size = f"try_divide({squares} + {prior_magnitude} * {mean} * unevenness, {magnitude} + {prior_magnitude})"
    small_sample_factor = f"(1 + (unevenness - 1) / greatest({lines}, 1))"
    variance = f"{small_sample_factor} * {order_size} * (abs(net_revenue) + abs(expected)) / 2 + pow({MODEL_TOLERANCE} * expected, 2)"
    return F.expr(f"coalesce(try_divide(net_revenue - expected, sqrt({variance})), 0)")


def _aggregate_monthly_series(star: Star) -> DataFrame:
    """Aggregate revenue and order sizes per month with sales, for the company and each known region and product."""
    totals_by_key = (
        sales_view(star, ["month_index"])
        .unpivot(
            ["month_index", "net_revenue"], ["region_id", "product_id"], "key", "id"
        )
        .groupBy("key", "id", "month_index")
        .agg(
            *measure_aggregates(["net_revenue"]),
            *[
                F.expr(f"{expr} AS {name}")
                for name, expr in ORDER_SIZE_AGGREGATES.items()
            ],
        )
    )
    member_lookup = union_all(
        [
            star["dim_region"].selectExpr(
                "'region_id' AS key",
                "region_id AS id",
                "region_name AS member",
                "region_name AS label",
            ),
            star["dim_product"].selectExpr(
                "'product_id' AS key",
                "product_id AS id",
                "string(product_id) AS member",
                "product_name AS label",
            ),
        ]
    )
    # Every line has one region id, matched or not, so the region totals sum to the company total.
    labelled_df = lookup_join(
        totals_by_key, member_lookup, ["key", "id"], "left", spread_by="month_index"
    ).selectExpr(
        "month_index",
        "net_revenue",
        *ORDER_SIZE_AGGREGATES,
        """stack(2, substring_index(key, '_', 1), member, label,
                    'company', if(key = 'region_id', 'all', NULL), 'Company')
           AS (dimension, member, label)""",
    )
    return (
        labelled_df.filter("member IS NOT NULL")
        .groupBy(*SERIES_KEYS, "label", "month_index")
        .agg(
            total("sum(net_revenue)").alias("net_revenue"),
            *[F.sum(name).alias(name) for name in ORDER_SIZE_AGGREGATES],
        )
    )


def _with_growth_curve(
    monthly_df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `growth_curve`, which compounds the series' median year-over-year growth."""
    prior_year_value = f"max({value_col}) {over(by, 'month_index', 'RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING')}"
    elapsed_years = f"(month_index - min(month_index) {over(by)}) / 12"
    return monthly_df.selectExpr(
        "*", f"ln({value_col}) - ln({prior_year_value}) AS log_growth"
    ).selectExpr(
        *monthly_df.columns,
        f"exp(coalesce(median(log_growth) {over(by)}, 0) * {elapsed_years}) AS growth_curve",
    )


def _compute_company_baseline(company_sales: DataFrame) -> DataFrame:
    """Compute the company baseline (`usual`) and actual-to-baseline ratio for each month from first to last sale."""
    monthly_df = _fill_missing_months(company_sales, (), trailing=0)
    monthly_df = monthly_df.selectExpr(
        "month_index", "if(net_revenue > 0, double(net_revenue), NULL) AS revenue"
    )
    detrended_median = "median(revenue / growth_curve)"
    baseline = _with_growth_curve(monthly_df, (), "revenue").selectExpr(
        "*",
        f"growth_curve * coalesce({detrended_median} {over(['month_index % 12'])}, {detrended_median} OVER (), 1) AS usual",
    )
    return baseline.selectExpr(
        "month_index", "usual", "coalesce(revenue, 0) / usual AS company_move"
    )
