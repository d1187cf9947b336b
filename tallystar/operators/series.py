"""Period-over-period metrics for time series.

These windows run over monthly aggregates, never line items, so each window partition has at most one row per month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tallystar.functions.money import ratio, total, total_or_zero
from tallystar.functions.periods import revenue_column_name


def over(partition_by: Sequence[str] = (), order_by: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window expression."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} {f'ORDER BY {order_by}' if order_by else ''} {frame})"


def share(amount: str, partition_by: Sequence[str] = ()) -> Column:
    """Return `amount` as a fraction of its window partition's total, or null when that total is 0."""
    return ratio(amount, f"sum({amount}) {over(partition_by)}")


def with_trend(
    monthly_df: DataFrame, group_cols: Sequence[str] = (), rolling_months: int = 3
) -> DataFrame:
    """Add unrounded trend metrics to a DataFrame with one `net_revenue` per `year_month` and group.

    `prior_revenue` and `last_year_revenue` lag by one and twelve rows; `rolling_total` and `rolling_count` cover
    the last `rolling_months` rows. Offsets are row-based, so a month without sales shifts them; see `measures` for
    the calendar-based versions. `ytd_revenue` resets each year. Spark prunes any metrics that are not selected
    downstream.
    """
    if rolling_months < 1:
        raise ValueError("a rolling average needs at least one month")
    # Ordering by year first gives the same order, but lets the year-to-date window reuse the sort.
    ordered_window = over(group_cols, "_year, year_month")
    rolling_window = over(
        group_cols,
        "_year, year_month",
        f"ROWS BETWEEN {rolling_months - 1:d} PRECEDING AND CURRENT ROW",
    )
    return monthly_df.selectExpr(
        "*", "substring_index(year_month, '-', 1) AS _year"
    ).selectExpr(
        *monthly_df.columns,
        f"lag(net_revenue) {ordered_window} AS prior_revenue",
        f"lag(net_revenue, 12) {ordered_window} AS last_year_revenue",
        f"sum(net_revenue) {rolling_window} AS rolling_total",
        f"count(*) {rolling_window} AS rolling_count",
        f"CAST(sum(net_revenue) {over([*group_cols, '_year'], 'year_month')} AS DECIMAL(28,2)) AS ytd_revenue",
    )


def pivot_revenue_by_year(
    totals_df: DataFrame,
    group_cols: Sequence[str],
    years: Sequence[int],
    missing_as_zero: bool = True,
) -> DataFrame:
    """Pivot `net_revenue` into one column per year. Groups with no rows in `years` are retained."""
    total_fn = total_or_zero if missing_as_zero else total
    return totals_df.groupBy(*group_cols).agg(
        *[
            total_fn(f"sum(net_revenue) FILTER (WHERE year = {year:d})").alias(
                revenue_column_name(year)
            )
            for year in years
        ]
    )
