"""Tests for the built-in queries on a small synthetic sales dataset. All expected rows were calculated by hand."""

from decimal import Decimal

import pytest

from tallystar.queries import all_queries
from tallystar.queries.defaults import PAGE_REGIONS
from tests.builders import feed_entry, line, money, write_folder
from tests.compare import sorted_rows

QUERIES = all_queries()
SOUTH = {"region_id": 2}
RETAIL = {"channel_id": 2}
LAMP = {"product_id": 2}
DISCOUNTED = {"quantity": 2, "gross_revenue": money(330), "discount_amt": money(30)}

# By default, a sales line is one kettle sold online to customer 1 in the North region.
LINES = [
    line("2023-12-10", 50, 10, transaction_id=1, customer_id=4),
    line("2024-01-10", 100, 40, transaction_id=2),
    line(
        "2024-01-20", 60, 30, transaction_id=3, customer_id=2, **SOUTH, **RETAIL, **LAMP
    ),
    line("2025-01-10", 300, 100, transaction_id=4, **DISCOUNTED),
    line("2025-01-15", 100, 20, transaction_id=5, customer_id=3, **RETAIL),
    line(
        "2025-02-05",
        20,
        5,
        transaction_id=6,
        customer_id=4,
        channel_id=9,
        **SOUTH,
        **LAMP
    ),
    line("2025-02-06", -20, -10, transaction_id=7, quantity=-1, **LAMP),
    line("2025-02-30", 7, 7, transaction_id=8, customer_id=35),
]
CUSTOMERS = [
    (1, "Ash", "SMB", 1),
    (2, "Ash", "SMB", 1),
    (3, "Cy", "Consumer", 2),
    (4, "Di", "SMB", 9),
]
FEED = [
    feed_entry(1, "2026-01-01", 5, "2025-01-15", quantity=9),
    feed_entry(
        2, "2026-01-01", 5, "2025-02-01", quantity=5, discount_rate=Decimal("0.100")
    ),
    *[feed_entry(3, "2026-01-03", 5, None, quantity=None)] * 2,
    feed_entry(4, "2026-01-04", 20, "2025-01-01", product_id=9, customer_id=-8),
    feed_entry(5, "2026-01-05", 21, "2026-01-01", customer_id=1001),
]

EXPECTED = {
    "monthly_margin": [
        ("2023-12", 1, 50, 10, 20.0),
        ("2024-01", 2, 160, 70, 43.8),
        ("2025-01", 2, 400, 120, 30.0),
        ("2025-02", 2, 0, -5, None),
    ],
    "channel_mix": [
        (2023, "Online", 50, 100.0),
        (2024, "Online", 100, 62.5),
        (2024, "Retail", 60, 37.5),
        (2025, "Online", 280, 73.7),
        (2025, "Retail", 100, 26.3),
    ],
    "new_vs_repeat": [
        ("2023-12", "New", 50, 1),
        ("2024-01", "New", 160, 2),
        ("2025-01", "New", 100, 1),
        ("2025-01", "Repeat", 300, 1),
        ("2025-02", "Repeat", 0, 2),
    ],
    "channel_monthly": [
        ("Online", 2023, "2023-12", 50),
        ("Online", 2024, "2024-01", 100),
        ("Online", 2025, "2025-01", 300),
        ("Online", 2025, "2025-02", -20),
        ("Retail", 2024, "2024-01", 60),
        ("Retail", 2025, "2025-01", 100),
    ],
    "channel_report": [
        ("Online", 100, 280, 1.8, 5 / 8, 28 / 38),
        ("Retail", 60, 100, 2 / 3, 3 / 8, 10 / 38),
    ],
    "customer_leaders": [
        (1, "Ash", "North", 380),
        (2, "Ash", "North", 60),
        (3, "Cy", "South", 100),
    ],
    "year_scorecard": [(2025, 400, 1.5, 115 / 400, 4, 28 / 38)],
    "growth_drivers": [
        ("category", "Kitchen", 100, 400, 300, 3.0, 1.5, 300 / 160, "top_gainer"),
        ("category", "Lighting", 60, 0, -60, -1.0, 1.5, -60 / 160, "top_decliner"),
        ("channel", "Online", 100, 280, 180, 1.8, 1.5, 180 / 160, "top_gainer"),
        ("channel", "Retail", 60, 100, 40, 2 / 3, 1.5, 40 / 160, None),
        ("region", "North", 100, 380, 280, 2.8, 1.5, 280 / 160, "top_gainer"),
        ("region", "South", 60, 20, -40, -2 / 3, 1.5, -40 / 160, "top_decliner"),
    ],
    "customer_monthly_series": [
        (1, "2024-01", 100, None, None, 100.0, 100, False),
        (1, "2025-01", 300, 100, 200.0, 200.0, 300, True),
        (1, "2025-02", -20, 300, -320 / 3, 380 / 3, 280, True),
        (2, "2024-01", 60, None, None, 60.0, 60, False),
        (3, "2025-01", 100, None, None, 100.0, 100, False),
        (4, "2023-12", 50, None, None, 50.0, 50, False),
        (4, "2025-02", 20, 50, -60.0, 35.0, 20, True),
    ],
    "customer_cohorts": [
        ("2023-12", 0, 1, 1, 1.0, 50, 50),
        ("2023-12", 14, 1, 1, 1.0, 20, 70),
        ("2024-01", 0, 2, 2, 1.0, 160, 160),
        ("2024-01", 12, 2, 1, 0.5, 300, 460),
        ("2024-01", 13, 2, 1, 0.5, -20, 440),
        ("2025-01", 0, 1, 1, 1.0, 100, 100),
    ],
    "customer_revenue_bridge": [
        ("Consumer", "new", 1, 0, 100, 100),
        ("SMB", "grown", 1, 100, 280, 180),
        ("SMB", "lost", 1, 60, 0, -60),
        ("SMB", "returning", 1, 0, 20, 20),
    ],
    # Kettles go from 1 unit at 100 to 3 units totaling 430, less a discount of 30. Lamps net to zero units in 2025.
    "price_volume_bridge": [
        ("Kitchen", 100, 400, 200.0, 130.0, -30, 0),
        ("Lighting", 60, 0, 0.0, 0.0, 0, -60),
    ],
    "revenue_concentration": [
        (2023, 1, 1, 50, 50, 1.0, 1.0),
        (2024, 1, 1, 100, 100, 5 / 8, 5 / 8),
        (2024, 6, 1, 60, 60, 3 / 8, 1.0),
        (2025, 1, 1, 280, 280, 0.7, 0.7),
        (2025, 4, 1, 100, 100, 0.25, 0.95),
        (2025, 7, 1, 20, 20, 0.05, 1.0),
    ],
    # Monthly averages: revenue of 550 / 3 and 4 / 3 lines for kettles; revenue of 30 and 1.5 lines for lamps.
    "seasonality_index": [
        ("Kitchen", 1, 2, 250.0, 750 / 550, 9 / 8),
        ("Kitchen", 12, 1, 50.0, 150 / 550, 3 / 4),
        ("Lighting", 1, 1, 60.0, 2.0, 2 / 3),
        ("Lighting", 2, 1, 0.0, 0.0, 4 / 3),
    ],
    "channel_shift_by_region": [
        ("North", "Online", 2023, 4, 50, 1.0, None, 0.0, 0.2),
        ("North", "Online", 2024, 1, 100, 1.0, None, 0.0, 0.4),
        ("North", "Online", 2025, 1, 280, 28 / 38, 1.0, 30 / 310, 90 / 280),
        ("North", "Retail", 2025, 1, 100, 10 / 38, None, 0.0, 0.2),
        ("South", "Retail", 2024, 1, 60, 1.0, None, 0.0, 0.5),
    ],
    "cross_region_sales": [
        ("North", "North", 3, 1, 380, 38 / 48, 38 / 44),
        ("North", "South", 1, 1, 100, 10 / 48, 1.0),
        ("South", "North", 1, 1, 60, 1.0, 6 / 44),
    ],
    # Transaction 5 is restated to February as 5 kettles at 10 each with a 10% discount.
    "restatement_impact": [
        ("2023-12", 50, 50, 0, 0, 0.0),
        ("2024-01", 160, 160, 0, 0, 0.0),
        ("2025-01", 400, 300, -100, -100, -0.25),
        ("2025-02", 0, 45, 45, -55, None),
    ],
    "reconcile_totals": [
        ("category_monthly", 7, 610, -1, -7, -7, False),
        ("channel_monthly", 6, 590, -2, -27, None, False),
        ("customer_summary", 5, 540, -3, -77, -22, False),
        ("monthly_kpis", 7, 610, -1, -7, -7, False),
        ("regional_monthly", 7, 610, -1, -7, -7, False),
    ],
    "feed_quarantine": [
        (1, 5, "superseded", None, 1),
        (3, 5, "missing_field", "sale_date,quantity", 2),
        (4, 20, "unknown_product", None, 1),
    ],
    "customer_dim_derive": [
        (-8, "Customer -08", "SMB", 2),
        (35, "Customer 035", "Enterprise", 1),
        (1001, "Customer 1001", "Consumer", 1),
    ],
    "dashboard_data_export": [
        ("categories", 1, "Kitchen", None, None, 557, None, 177),
        ("categories", 2, "Lighting", None, None, 60, None, 25),
        ("channels", 1, "Online", None, None, 280, None, None),
        ("channels", 2, "Retail", None, None, 100, None, None),
        ("customers", 1, "Ash", "North", "SMB", 380, None, None),
        ("customers", 2, "Cy", "South", "Consumer", 100, None, None),
        ("customers", 3, "Ash", "North", "SMB", 60, None, None),
        ("monthly", 1, "2023-12", None, None, 50, None, 10),
        ("monthly", 2, "2024-01", None, None, 160, None, 70),
        ("monthly", 3, "2025-01", None, None, 400, None, 120),
        ("monthly", 4, "2025-02", None, None, 0, None, -5),
        ("regions", 1, "North", None, None, 380, 100, None),
        ("regions", 2, "South", None, None, 20, 60, None),
    ],
    "star_enforce_references": [
        ("dim_customer", 4, "region_id", False, None),
        ("fact_sales", 1, "customer_id", True, 50),
        ("fact_sales", 6, "channel_id,customer_id", False, 20),
        ("fact_sales", 8, "date_key,customer_id", False, 7),
    ],
}

# For queries with large results: query name -> (filter condition, expected rows).
EXPECTED_FILTERED = {
    "measure_totals": (
        "grain IN ('all', 'channel_name') OR grain = 'year,category' AND year = 2025",
        [
            ("all", None, None, None, None, 617, 202, 202 / 617),
            ("channel_name", None, None, "Online", None, 437, 147, 147 / 437),
            ("channel_name", None, None, "Retail", None, 160, 50, 50 / 160),
            ("year,category", 2025, None, None, "Kitchen", 400, 120, 0.3),
            ("year,category", 2025, None, None, "Lighting", 0, -5, 0.0),
        ],
    ),
    # January 2025 is 240 above its January 2024 baseline. Dimension members whose revenue declined are excluded.
    "anomaly_drivers": (
        "year_month = '2025-01'",
        [
            ("2025-01", "channel", 1, 1, 200, 200 / 240),
            ("2025-01", "channel", 2, 2, 40, 40 / 240),
            ("2025-01", "customer", 1, 1, 200, 200 / 240),
            ("2025-01", "customer", 2, 3, 100, 100 / 240),
            ("2025-01", "product", 1, 1, 300, 300 / 240),
            ("2025-01", "region", 1, 1, 300, 300 / 240),
        ],
    ),
    "period_comparisons": (
        "region_name = 'North' AND period_label IN ('2023-Q3', '2024-01-10', '2025-01-10', '2025-Q1', '2025-Q2')",
        [
            ("North", "day", "2024-01-10", 100, 50, 1.0, None, 0.0, 100),
            ("North", "day", "2025-01-10", 300, None, 0.0, 100, 2.0, 300),
            ("North", "quarter", "2023-Q3", None, None, 0.0, None, 0.0, None),
            ("North", "quarter", "2025-Q1", 380, 380, 0.0, 100, 2.8, 380),
            ("North", "quarter", "2025-Q2", None, None, 0.0, None, 0.0, 380),
        ],
    ),
}


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("book"),
        fact_sales=LINES,
        dim_customer=CUSTOMERS,
        sales_feed=FEED,
    )


def assert_rows(df, expected: list[tuple]) -> None:
    approx_rows = [
        tuple(pytest.approx(val) if isinstance(val, float) else val for val in row)
        for row in expected
    ]
    assert sorted_rows(df) == approx_rows


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, book, name):
    assert_rows(QUERIES[name](spark, book), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_FILTERED)
def test_filtered_query_returns_expected_rows(spark, book, name):
    condition, expected = EXPECTED_FILTERED[name]
    assert_rows(QUERIES[name](spark, book).filter(condition), expected)


def test_extract_totals_reconcile_without_orphan_rows(spark, folder_of):
    reconciled_df = QUERIES["reconcile_totals"](spark, folder_of(fact_sales=LINES[:5]))
    assert_rows(
        reconciled_df.select("covered_lines", "extract_revenue", "balanced"),
        [(5, 610, True)] * 5,
    )


def test_gross_to_net_reports_returns_and_unexplained_variance(spark, folder_of):
    return_line = line(
        "2025-01-11",
        -45,
        -15,
        quantity=-1,
        gross_revenue=money(-50),
        discount_amt=money(-5),
    )
    inconsistent_line = {
        **line("2025-01-12", 10, 4),
        **dict.fromkeys(["net_revenue", "gross_profit"], money(0)),
    }
    bridge_df = QUERIES["gross_to_net"](
        spark, folder_of(fact_sales=[LINES[3], return_line, inconsistent_line])
    )
    assert_rows(bridge_df, [("2025-01", "Online", 340, 30, 45, -10, 255, 176, 6, 85)])


def test_duplicate_bookings_must_match_on_all_non_id_values(spark, folder_of):
    duplicates = [
        line("2025-01-05", 10, 4, transaction_id=transaction_id)
        for transaction_id in (7, 3, 9)
    ]
    folder = folder_of(
        fact_sales=[
            *duplicates,
            line("2025-01-05", 10, "4.01"),
            line("2025-01-06", 10, 4),
        ]
    )
    assert_rows(
        QUERIES["duplicate_bookings"](spark, folder),
        [(3, 9, 20250105, 1, 1, 1, 1, 1, 10, 3, 20)],
    )


def test_mix_includes_members_with_only_sales_or_only_weights(spark, folder_of):
    folder = folder_of(
        fact_sales=LINES,
        channel_weights=[(2025, 1, 3), (2025, 1, 3), (2025, 3, 2), (2025, 2, -1)],
    )
    assert_rows(
        QUERIES["mix_vs_weights"](spark, folder).filter(
            "kind = 'channel' AND year <> 2024"
        ),
        [
            ("channel", 2023, 1, 1, 0, 1.0, None),
            ("channel", 2025, 1, 2, 6, 0.5, 0.75),
            ("channel", 2025, 2, 1, 0, 0.25, 0.0),
            ("channel", 2025, 3, 0, 2, 0.0, 0.25),
            ("channel", 2025, 9, 1, 0, 0.25, 0.0),
        ],
    )


def test_calibrating_uniform_cells_yields_product_of_target_shares(spark, folder_of):
    folder = folder_of(
        fact_sales=[
            line("2025-01-05", 1, region_id=r, product_id=p)
            for r in (1, 2)
            for p in (1, 2, 3)
        ],
        month_weights=[(2025, 1, 5), (2025, 2, 5)],
        channel_weights=[(2025, 1, 7)],
        region_weights=[(2025, 1, 3), (2025, 2, 1)],
        product_weights=[(1, 1), (2, 2), (2, 2), (3, 0)],
    )
    fitted_df = QUERIES["mix_calibration"](spark, folder).select(
        "region_id", "product_id", "line_count", "fitted_lines"
    )
    assert_rows(
        fitted_df, [(1, 1, 1, 0.6), (1, 2, 1, 2.4), (2, 1, 1, 0.2), (2, 2, 1, 0.8)]
    )


def test_sliced_visuals_include_home_regions_outside_slicer_selection(spark, folder_of):
    selected_region = PAGE_REGIONS[0]
    folder = folder_of(
        fact_sales=[
            *LINES,
            line("2025-03-01", 100, customer_id=2),
            line("2025-03-01", 900, customer_id=4),
        ],
        dim_customer=CUSTOMERS,
        dim_region=[(1, selected_region, "Arvenia"), (2, "South", "Arvenia")],
    )
    assert_rows(
        QUERIES["sliced_visuals"](spark, folder),
        [
            ("region_by_year", selected_region, 2024, None, None, None, 100),
            ("region_by_year", selected_region, 2025, None, None, None, 1380),
            ("top_customers", selected_region, None, 1, "Ash", 1, 380),
            ("top_customers", selected_region, None, 2, "Ash", 2, 100),
            ("top_customers", "South", None, 3, "Cy", 2, 100),
        ],
    )
