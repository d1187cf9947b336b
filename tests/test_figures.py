"""Tests for KPIs, reports and measures, using small datasets with hand-calculated expected results."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallystar.functions.money import rounded_percent, sum_money
from tallystar.model import MONEY, MONEY_TOTAL, build_schema
from tallystar.operators import (
    checks,
    dashboard,
    dimensions,
    extracts,
    keys,
    kpis,
    measures,
    reports,
    variance,
    view,
)
from tallystar.sources.literals import create_lookup_table
from tests.builders import make_calendar, line, money
from tests.compare import rows, sorted_rows

LARGEST_AMOUNT = Decimal("9999999999999999.99")
amounts = st.decimals(-LARGEST_AMOUNT, LARGEST_AMOUNT, places=2)


@settings(max_examples=10)
@given(st.lists(amounts, min_size=1, max_size=50))
@example([LARGEST_AMOUNT] * 200 + [Decimal("-0.01")])
def test_sum_money_is_exact(spark, values):
    df = create_lookup_table(
        spark, [(value,) for value in values], build_schema(amount=MONEY)
    )
    assert rows(df.agg(sum_money("amount"))) == [(sum(values),)]


@settings(max_examples=10)
@given(st.lists(st.tuples(amounts, amounts.filter(bool)), max_size=50))
@example(
    [
        (money(1), money(2000)),
        (money(-1), money(2000)),
        (money("4999999999.99"), money(10**13)),
    ]
)
def test_percentages_are_rounded_once_half_away_from_zero(spark, pairs):
    def expected_percent(part: Decimal, whole: Decimal) -> float:
        tenths = Fraction(part) / Fraction(whole) * 1000
        return int(tenths + Fraction(1 if tenths > 0 else -1, 2)) / 10

    df = create_lookup_table(
        spark, pairs, build_schema(part=MONEY_TOTAL, whole=MONEY_TOTAL)
    )
    assert rows(df.select(rounded_percent("part", "whole"))) == [
        (expected_percent(*pair),) for pair in pairs
    ]


def test_kpis_skip_months_without_sales_but_measures_use_calendar_months(star_of):
    star = star_of(
        line("2025-01-05", 10), line("2025-02-05", 20), line("2025-04-05", 40)
    )
    assert rows(kpis.revenue_growth(star))[-1] == ("2025-04", 40, 20, 100.0, None, None)
    assert rows(kpis.rolling_revenue(star), "rolling_3mo_avg") == [(10,), (15,), (23,)]
    assert rows(kpis.rolling_revenue(star, months=2), "rolling_2mo_avg") == [
        (10,),
        (15,),
        (30,),
    ]
    assert sorted_rows(measures.calendar_mom(star))[1:] == [
        ("2025-02", 20, 10, 1.0),
        ("2025-04", 40, None, 0.0),
    ]
    year_to_date = sorted_rows(measures.calendar_ytd(star, "month", years=[2025]))
    assert (len(year_to_date), year_to_date[2], year_to_date[-1]) == (
        12,
        ("2025-03", None, 30),
        ("2025-12", None, 70),
    )


def test_trailing_average_counts_only_days_with_sales(star_of):
    star = star_of(
        line("2025-01-01", 10),
        line("2025-01-31", 15),
        line("2025-01-31", 5),
        line("2025-02-01", 30),
    )
    assert sorted_rows(measures.trailing_daily_avg(star))[-1] == (
        "2025-02",
        60,
        3,
        20.0,
    )


def test_growth_from_zero_is_null_in_kpis_and_zero_in_measures(star_of):
    star = star_of(line("2025-01-05", 0), line("2025-02-05", 50))
    assert rows(kpis.revenue_growth(star), "mom_growth_pct") == [(None,), (None,)]
    assert rows(measures.calendar_mom(star), "mom_ratio") == [(0.0,), (0.0,)]
    assert rows(kpis.revenue_anomalies(star)) == []


def test_change_equal_to_threshold_is_not_flagged(star_of):
    star = star_of(
        line("2025-01-05", 100), line("2025-02-05", 115), line("2025-03-05", 133)
    )
    assert rows(kpis.revenue_anomalies(star), "year_month") == [("2025-03",)]
    assert rows(kpis.revenue_anomalies(star, threshold_pct=14.99), "year_month") == [
        ("2025-02",),
        ("2025-03",),
    ]


def test_time_series_kpis_are_computed_per_group(star_of):
    star = star_of(
        line("2025-01-05", 10),
        line("2025-02-05", 99, region_id=2),
        line("2025-03-05", 30),
    )
    growth_df = kpis.revenue_growth(star, by=["region_name"])
    assert rows(growth_df, "region_name", "mom_growth_pct") == [
        ("North", None),
        ("North", 200.0),
        ("South", None),
    ]
    assert rows(kpis.ytd_revenue(star, by=["region_name"]), "ytd_revenue") == [
        (10,),
        (40,),
        (99,),
    ]


def test_missing_year_is_null_in_kpi_and_zero_in_report(star_of):
    star = star_of(
        line("2024-01-05", 10),
        line("2025-01-05", 5),
        line("2025-01-05", 15, region_id=2),
    )
    assert rows(kpis.region_yoy(star, 2024, 2025)) == [
        ("South", None, 15, None),
        ("North", 10, 5, -50.0),
    ]
    assert rows(
        reports.regional_report(extracts.regional_monthly(star), 2024, 2025)
    ) == [
        ("North", False, 10, 5, -0.5, 0.25),
        ("South", False, 0, 15, None, 0.75),
        ("Total", True, 10, 20, 1.0, None),
    ]


def test_year_to_date_resets_without_january_sales(star_of):
    star = star_of(line("2024-12-05", 10, 5), line("2025-02-05", 5, 1))
    assert rows(kpis.ytd_revenue(star)) == [(2024, 12, 10, 10), (2025, 2, 5, 5)]
    monthly_df = extracts.monthly_kpis(star)
    assert rows(reports.latest_month_cards(monthly_df)) == [
        ("2025-02", 5, -0.5, None, 5, 0.4)
    ]
    assert rows(reports.latest_month_cards(monthly_df, as_of="2025-01")) == [
        ("2024-12", 10, None, None, 10, 0.5)
    ]


def test_ties_share_a_rank_and_only_the_measure_keeps_ties_beyond_top_n(star_of):
    star = star_of(
        *[
            line("2025-01-05", revenue, customer_id=key)
            for key, revenue in enumerate([90, 80, 80, 70], 1)
        ]
    )
    ranking_df = reports.customer_ranking(extracts.customer_summary(star))
    assert sorted_rows(ranking_df, "customer_id", "revenue_rank") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
    ]
    assert rows(kpis.top_customers(star, n=2), "customer_id") == [(1,), (2,)]
    assert sorted_rows(measures.rank_customers_by_group(star, n=2), "customer_id") == [
        (1,),
        (2,),
        (3,),
    ]
    full_ranking_df = measures.rank_customers_by_group(star, by=["year"], n=None)
    assert sorted_rows(full_ranking_df, "customer_id", "revenue_rank") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
    ]


def test_region_yoy_uses_sale_region_and_top_customers_uses_home_region(star_of):
    star = star_of(line("2025-01-05", 10, region_id=2))
    assert rows(kpis.region_yoy(star, 2024, 2025), "region_name") == [("South",)]
    assert rows(kpis.top_customers(star), "region_name") == [("North",)]


def test_year_filter_does_not_exclude_comparison_period(star_of):
    star = star_of(
        line("2024-03-05", 100),
        line("2024-12-31", 8),
        line("2025-01-01", 4),
        line("2025-03-05", 150),
    )
    assert sorted_rows(measures.calendar_yoy(star, years=[2025]))[-1] == (
        "2025-03",
        150,
        100,
        0.5,
    )
    assert sorted_rows(measures.calendar_mom(star, years=[2025]))[0] == (
        "2025-01",
        4,
        8,
        -0.5,
    )
    assert sorted_rows(measures.trailing_daily_avg(star, years=[2025]))[0] == (
        "2025-01",
        12,
        2,
        6.0,
    )
    with pytest.raises(ValueError, match="hide the base"):
        measures.calendar_yoy(star, filters={"year": [2025]})


def test_unknown_product_counts_only_in_company_total(star_of):
    star = star_of(line("2025-01-05", 75), line("2025-01-05", 25, product_id=99))
    assert rows(kpis.category_mix(star), "pct_of_total_revenue") == [(75.0,)]
    assert rows(
        reports.category_report(extracts.category_monthly(star)), "revenue_share"
    ) == [(1.0,)]
    orphans_df = checks.check_references(star).filter("orphan_rows > 0")
    assert rows(orphans_df) == [
        ("fact_sales", "product_id", "dim_product", 2, 1, 1, 25)
    ]


def test_check_keys_distinguishes_exact_duplicates_from_conflicts(star_of):
    regions = [
        (-1, "A", "X"),
        (-1, "A", "X"),
        (63, "B", None),
        (63, None, "B"),
        (63, "B", None),
        (64, "C", "X"),
    ]
    region_df = star_of(dim_region=[*regions, (None, "D", "X"), (None, "E", "X")])[
        "dim_region"
    ]
    assert sorted_rows(
        keys.check_keys({"dim_region": region_df}).drop("table_name")
    ) == [
        ("country", 8, 2, None, None, None),
        ("region_id", 8, 2, 2, 3, 1),
        ("region_name", 8, 1, None, None, None),
    ]


def test_measures_can_be_filtered_and_grouped_by_customer_attributes(star_of):
    customers = [(1, "A", "SMB", 1), (2, "B", "SMB", 2), (3, "C", "Consumer", 2)]
    fact_rows = [
        line("2025-01-05", 10 * key, key, customer_id=key) for key in (1, 2, 3, 4)
    ]
    star = star_of(*fact_rows, dim_customer=customers)
    assert sorted_rows(measures.measure_totals(star, ["segment"])) == [
        ("Consumer", 30, 3, 0.1),
        ("SMB", 30, 3, 0.1),
    ]
    assert rows(
        measures.measure_totals(star, filters={"customer_region": ["South"]})
    ) == [(50, 5, 0.1)]
    assert rows(view.slice_sales(star, {"channel_name": []})) == []
    with pytest.raises(ValueError, match="no attribute colour"):
        view.sales_view(star, ["colour"])


def test_unfiltered_report_page_includes_orphan_rows_in_cards(star_of):
    page_df = dashboard.report_page(
        star_of(line("2025-01-05", 10), line("2025-01-05", 5, region_id=99)), 2025
    )
    revenue_by_visual = dict(
        rows(page_df.filter("measure = 'revenue'"), "visual", "amount")
    )
    assert revenue_by_visual == {
        "cards": 15,
        "trend": 15,
        "region": 10,
        "channel": 15,
        "customers": 15,
    }


def test_mix_and_rate_effects_sum_to_margin_change(star_of):
    star = star_of(
        line("2024-01-05", 50, 30),
        line("2024-01-05", 50, 10, product_id=2),
        line("2025-01-05", 150, 90),
        line("2025-01-05", 50, 20, product_id=2),
    )
    bridge = sorted_rows(
        variance.compute_margin_bridge(star, "category", 2024, 2025),
        "category",
        "mix_effect",
        "rate_effect",
    )
    assert [effects for _, *effects in bridge] == [
        pytest.approx([0.05, 0]),
        pytest.approx([0.05, 0.05]),
    ]


def test_calendar_dim_handles_leap_year_and_empty_range(spark):
    calendar_df = dimensions.build_calendar_dim(
        spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    )
    assert [row.asDict() for row in calendar_df.collect()] == make_calendar(2024, 2024)
    assert (
        rows(
            dimensions.build_calendar_dim(
                spark, dt.date(2024, 1, 2), dt.date(2024, 1, 1)
            )
        )
        == []
    )


def test_day_and_quarter_comparisons_handle_short_months_and_leap_years(star_of):
    star = star_of(
        line("2023-02-28", 10),
        line("2024-02-28", 15),
        line("2024-02-29", 30),
        line("2025-02-28", 60),
    )
    yoy_df = measures.calendar_yoy(star, ["day", "quarter"], years=[2024, 2025])
    assert sorted_rows(yoy_df, "period_label", "prior_year_revenue") == [
        ("2024-02-28", 10),
        ("2024-02-29", 10),
        ("2024-Q1", 10),
        ("2025-02-28", 15),
        ("2025-Q1", 45),
    ]
    ytd_df = measures.calendar_ytd(star, "quarter", years=[2024])
    assert sorted_rows(ytd_df) == [
        ("2024-Q1", 45, 45),
        *[(f"2024-Q{quarter}", None, 45) for quarter in (2, 3, 4)],
    ]
    march_df = measures.period_comparisons(star).filter(
        "period_label BETWEEN '2024-03-27' AND '2024-04-01'"
    )
    comparisons = [
        row[1:]
        for row in sorted_rows(
            march_df, "period_label", "prior_month_revenue", "mom_ratio"
        )
    ]
    assert comparisons == [(None, 0), (15, -1), (30, -1), (30, -1), (30, -1), (None, 0)]
