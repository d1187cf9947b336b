"""Top-down monthly revenue forecasting for many series at once.

A single series is too noisy to estimate seasonality on its own, so the forecast has two factors:

* Company revenue: its recent monthly mean, times the ratio of the target months to that mean in earlier years.
* The series' share of company revenue: its recent share, adjusted for its trend and its own seasonal effect in that
  calendar month. Both adjustments are shrunk to zero unless they are significant relative to the series' noise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallystar.functions.money import ratio, total_or_zero
from tallystar.functions.periods import month_index, month_label
from tallystar.model import Star
from tallystar.operators.joins import broadcast_if_small
from tallystar.operators.series import over
from tallystar.operators.view import summarize
from tallystar.sources.scratch import materialize

# An estimate within this many standard errors of zero is treated as noise.
NOISE_LIMIT = 2


def _garrote_shrinkage(estimate: str, variance: str) -> str:
    """Build SQL for the non-negative garrote (Breiman, 1995): weak estimates become 0, strong ones barely shrink."""
    return f"coalesce({estimate} * greatest(0, 1 - try_divide({NOISE_LIMIT**2} * {variance}, pow({estimate}, 2))), 0)"


def revenue_forecast(
    star: Star, by: Sequence[str], through: str, horizon: int = 3, base_months: int = 9
) -> DataFrame:
    """Forecast the `horizon` months after `through` (YYYY-MM) for every series with sales in the last `base_months`.

    Data after `through` is excluded from training. `baseline_revenue` is the series' simple mean over the base months,
    and `actual_revenue` is the month's revenue in the star schema, or 0 if there is none.
    """
    if not 1 <= horizon <= 12 or not 1 <= base_months <= 12:
        raise ValueError("the horizon and the base must each be 1 to 12 months")
    origin = month_index(through)
    # `step` is the offset in months from the last training month (step 0).
    monthly_df = summarize(star, [*by, "month_index"], ["net_revenue"])
    monthly_df = materialize(
        monthly_df.selectExpr(*by, f"month_index - {origin} AS step", "net_revenue")
    )
    history = monthly_df.filter("step <= 0")
    company_sales = history.groupBy("step").agg(
        expr("CAST(sum(net_revenue) AS DOUBLE) AS company")
    )

    shares = _forecast_shares(
        _build_share_history(history, company_sales, by, base_months),
        by,
        horizon,
        base_months,
    )
    forecasts = shares.join(
        broadcast_if_small(
            _estimate_company_uplift(company_sales, horizon, base_months)
        ),
        "step",
        "left",
    )
    return forecasts.join(monthly_df, [*by, "step"], "left").select(
        *by,
        month_label(f"step + {origin}").alias("year_month"),
        expr(
            "round(base_revenue / trading_months * coalesce(uplift, 1) * share_change, 2) AS forecast_revenue"
        ),
        ratio("base_revenue", str(base_months)).alias("baseline_revenue"),
        total_or_zero("net_revenue").alias("actual_revenue"),
    )


def _estimate_company_uplift(
    company_sales: DataFrame, horizon: int, base_months: int
) -> DataFrame:
    """Estimate the ratio of company revenue to its base-period mean per forecast step, pooled over earlier years."""
    aligned_df = company_sales.selectExpr(
        "*", "explode(sequence(1, 1 + (0 - step) div 12)) AS years_back"
    ).withColumn("step", expr("CAST(step + 12 * years_back AS INT)"))
    base_mean = f"avg(if(step BETWEEN {1 - base_months} AND 0, company, NULL)) {over(['years_back'])} AS base"
    comparable_df = aligned_df.selectExpr("*", base_mean).filter(
        f"step BETWEEN 1 AND {horizon} AND base > 0"
    )
    return comparable_df.groupBy("step").agg(expr("sum(company) / sum(base) AS uplift"))


def _build_share_history(
    history: DataFrame, company_sales: DataFrame, by: Sequence[str], base_months: int
) -> DataFrame:
    """Return each series' revenue share for every company trading month from its first sale, including gaps.

    `level` is the share divided by the series' mean share, and `residual` is `level` minus its linear trend.
    `trading_months` counts the base months in which the company had sales.
    """
    series_window = over(by)
    trading_df = company_sales.selectExpr(
        "*", f"count_if(step > {-base_months}) OVER () AS trading_months"
    )
    shares = (
        history.selectExpr(
            *by,
            "net_revenue",
            "step AS sold",
            f"lead(step, 1, 1) {over(by, 'step')} AS next_sold",
        )
        .selectExpr("*", "explode(sequence(sold, next_sold - 1)) AS step")
        .join(broadcast_if_small(trading_df), "step")
        .withColumn("net_revenue", expr("if(step = sold, net_revenue, NULL)"))
        .withColumn("share", ratio("coalesce(net_revenue, 0)", "company"))
    )
    return shares.selectExpr(
        "*", f"try_divide(share, avg(share) {series_window}) AS level"
    ).selectExpr(
        "*",
        f"level - regr_intercept(level, step) {series_window} - step * regr_slope(level, step) {series_window} AS residual",
    )


def _forecast_shares(
    shares: DataFrame, by: Sequence[str], horizon: int, base_months: int
) -> DataFrame:
    """Return the base-period revenue and the predicted share multiplier for each series and forecast step."""
    in_base_period = f"step > {-base_months}"
    same_month_filter = "FILTER (WHERE (ahead - step) % 12 = 0)"
    estimates = (
        shares.selectExpr("*", f"explode(sequence(1, {horizon})) AS ahead")
        .groupBy(*by, "ahead", "trading_months")
        .agg(
            expr(f"sum(net_revenue) FILTER (WHERE {in_base_period}) AS base_revenue"),
            expr(f"avg(level) FILTER (WHERE {in_base_period}) AS base_level"),
            expr(f"avg(step) FILTER (WHERE {in_base_period}) AS base_step"),
            expr(
                f"avg(residual) {same_month_filter} - avg(residual) FILTER (WHERE {in_base_period}) AS season"
            ),
            expr(f"count(residual) {same_month_filter} AS seasons_seen"),
            expr("regr_slope(level, step) AS slope"),
            expr("regr_sxx(level, step) AS spread"),
            expr("if(count(residual) > 5, var_samp(residual), NULL) AS noise"),
        )
        .filter("base_revenue IS NOT NULL")
    )
    trend_effect = f"{_garrote_shrinkage('slope', 'try_divide(noise, spread)')} * (ahead - base_step)"
    seasonal_effect = _garrote_shrinkage(
        "season", "try_divide(noise, seasons_seen - 1)"
    )
    share_change = f"if(base_level > 0, greatest(0, 1 + ({trend_effect} + {seasonal_effect}) / base_level), 1) AS share_change"
    return estimates.selectExpr(
        *by, "ahead AS step", "base_revenue", "trading_months", share_change
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the totals, summed absolute error and error-to-actuals ratio (WAPE) for the forecast and the baseline."""
    predictions = forecasts.selectExpr(
        "stack(2, 'forecast', forecast_revenue, 'baseline', baseline_revenue) AS (method, predicted)",
        "actual_revenue",
    )
    absolute_error = "sum(abs(predicted - actual_revenue))"
    return predictions.groupBy("method").agg(
        F.sum("predicted").alias("predicted_total"),
        F.sum("actual_revenue").alias("actual_total"),
        expr(absolute_error).alias("absolute_error"),
        ratio(absolute_error, "sum(abs(actual_revenue))").alias("error_ratio"),
    )
