"""Tests for batch jobs: side outputs, idempotency, recovery from interruption and handling of invalid data."""

from decimal import Decimal
from pathlib import Path

import pytest

from tallystar import Store, load_star, load_table
from tallystar.errors import DataCheckError
from tallystar.model import SCHEMAS
from tallystar.operators import extracts, reports
from tallystar.operators.changes import diff_metrics
from tallystar.operators.deliveries import parse_lines
from tallystar.plans import exports, history, incremental, loading, pack
from tallystar.plans.merge import read_merged
from tallystar.queries.checks import reconcile_totals
from tallystar.sources.store import label_of
from tests.builders import (
    DEFAULT_DIMENSIONS,
    make_calendar,
    make_csv_lines,
    feed_entry,
    line,
    money,
)
from tests.compare import rows, sorted_rows
from tests.stops import Stopped, stop_at_release


def read_store_contents(store: Store) -> dict[str, list]:
    return {name: sorted_rows(df) for name, df in store.read_all().items()}


def parts_by_label(store: Store, table_name: str) -> dict[str, str]:
    return {label_of(part): part for part in store.parts(table_name)}


def test_rebuild_fully_replaces_previous_star(spark, folder_of, target):
    loading.rebuild_star(
        spark,
        folder_of(sales_feed=[feed_entry(1, "2026-01-01", 7, "2021-06-01")]),
        target,
    )
    feed = [
        feed_entry(
            2,
            "2026-01-01",
            8,
            "2024-02-29",
            product_id=2,
            discount_rate=Decimal("0.005"),
        ),
        *[feed_entry(3, "2026-01-01", 9, None)] * 2,
    ]
    store = loading.rebuild_star(spark, folder_of(sales_feed=feed), target)
    star = load_star(spark, target)
    assert rows(star.fact, "transaction_id", "discount_amt", "net_revenue") == [
        (8, money(0.01), money(0.99))
    ]
    assert [
        row.asDict() for row in star["dim_date"].orderBy("date_key").collect()
    ] == make_calendar(2024, 2024)
    assert sorted_rows(star["dim_customer"]) == DEFAULT_DIMENSIONS["dim_customer"]
    assert rows(store.read("rejected_entries"), "entry_id", "missing_columns") == [
        (3, "sale_date")
    ]


@pytest.mark.parametrize(
    "channels, problem",
    [([(1, "A"), (1, "B")], "keys repeat"), ([(1, None)], "hold nulls")],
)
def test_rebuild_publishes_nothing_when_data_checks_fail(
    spark, folder_of, target, channels, problem
):
    with pytest.raises(DataCheckError, match=problem):
        loading.rebuild_star(spark, folder_of(dim_channel=channels), target)
    assert Store(spark, target).release == 0


def test_upsert_is_atomic_idempotent_and_handles_out_of_order_entries(
    spark, folder_of, target
):
    fact_rows = [
        line(f"2025-0{month}-05", 1, transaction_id=month) for month in (1, 2, 3)
    ]
    feed = [
        feed_entry(5, "2026-01-05", 1, "2025-01-06"),
        feed_entry(6, "2026-01-05", 4, "2026-01-02"),
        feed_entry(7, "2026-01-05", 5, None),
    ]
    source = folder_of(fact_sales=fact_rows, sales_feed=feed)
    first = loading.upsert_fact(spark, source, target)
    rerun = loading.upsert_fact(spark, source, target)
    assert rerun.parts("fact_sales") == first.parts(
        "fact_sales"
    ) and read_store_contents(rerun) == read_store_contents(first)

    stale = feed_entry(9, "2026-01-04", 1, "2025-01-06", quantity=99)
    redated = feed_entry(8, "2026-02-01", 2, "2026-01-03")
    next_source = folder_of(sales_feed=[stale, redated])
    with stop_at_release(3), pytest.raises(Stopped):
        loading.upsert_fact(spark, next_source, target)
    assert read_store_contents(Store(spark, target)) == read_store_contents(first)

    merged = loading.upsert_fact(spark, next_source, target)
    assert sorted_rows(
        read_merged(merged, "fact_sales"),
        "transaction_id",
        "date_key",
        "net_revenue",
        "origin",
    ) == [
        (1, 20250106, 10, "replaced"),
        (2, 20260103, 10, "replaced"),
        (3, 20250305, 1, "kept"),
        (4, 20260102, 10, "inserted"),
    ]
    unchanged_parts = first.parts("fact_sales", ["2025-01", "2025-03"])
    assert (
        merged.parts("fact_sales", ["2025-01", "2025-02", "2025-03"]) == unchanged_parts
    )


def test_first_upsert_rewrites_only_partitions_with_updated_rows(
    spark, folder_of, target
):
    fact_rows = [
        line(f"2025-0{month}-05", 1, transaction_id=key)
        for key, month in enumerate((1, 2, 2, 3))
    ]
    source = folder_of(
        fact_sales=fact_rows, sales_feed=[feed_entry(1, "2026-01-05", 1, "2025-02-06")]
    )
    parts = parts_by_label(loading.upsert_fact(spark, source, target), "fact_sales")
    write_dirs = {label: part.partition("/")[0] for label, part in parts.items()}
    assert write_dirs["2025-01"] == write_dirs["2025-03"] != write_dirs["2025-02"]
    assert (
        spark.read.parquet(f"{target}/fact_sales/{write_dirs['2025-02']}").count() == 2
    )


def test_enforce_references_is_lossless_idempotent_and_reconciles(
    spark, awkward_folder, tmp_path, target
):
    first = loading.enforce_references(spark, awkward_folder, target)
    all_sales_df = first.read("fact_sales").union(
        first.read("lines_set_aside").drop("broken_keys", "knock_on")
    )
    assert sorted_rows(all_sales_df) == sorted_rows(
        load_star(spark, awkward_folder).fact
    )
    assert rows(reconcile_totals(spark, target), "balanced") == [(True,)] * 5
    second = loading.enforce_references(spark, target, str(tmp_path / "again"))
    assert read_store_contents(second) == {
        **read_store_contents(first),
        "lines_set_aside": [],
        "customers_set_aside": [],
    }


def test_history_orders_late_arriving_entries_and_ignores_duplicates(
    spark, folder_of, target
):
    fact_rows = [
        line("2025-01-05", 7, transaction_id=1),
        line("2025-03-05", 1, transaction_id=2),
    ]
    source = folder_of(
        fact_sales=fact_rows,
        sales_feed=[feed_entry(9, "2026-03-01", 1, "2025-02-05", quantity=3)],
    )
    first = history.record_history(spark, source, target)
    assert history.record_history(spark, source, target).parts(
        "fact_history"
    ) == first.parts("fact_history")

    late_entries = [
        feed_entry(n, "2026-02-01", 1, "2025-01-05", quantity=n) for n in (2, 1, 2)
    ] + [feed_entry(3, "2026-02-01", 1, None)]
    updated = history.record_history(spark, folder_of(sales_feed=late_entries), target)
    versions_df = updated.read("fact_history").selectExpr(
        "transaction_id",
        "version_no",
        "entry_id",
        "month(valid_from)",
        "month(valid_to)",
        "revenue_change",
    )
    assert sorted_rows(versions_df) == [
        (1, 1, None, None, 2, 7),
        (1, 2, 1, 2, 2, 3),
        (1, 3, 2, 2, 3, 10),
        (1, 4, 9, 3, None, 10),
        (2, 1, None, None, None, 1),
    ]
    assert rows(updated.read("rejected_entries"), "entry_id") == [(3,)]
    assert updated.parts("fact_history", ["2025-03"]) == first.parts(
        "fact_history", ["2025-03"]
    )
    for as_of, revenue in {
        "2026-01-31 23:59:59": 7,
        "2026-02-01": 20,
        "2030-01-01": 30,
    }.items():
        snapshot_df = history.fact_as_known(spark, target, as_of)
        assert sorted_rows(snapshot_df, "transaction_id", "net_revenue") == [
            (1, revenue),
            (2, 1),
        ]


EXTRACT_FACT = [
    line(f"2025-0{month}-05", month, transaction_id=month) for month in (1, 2, 3)
]
EXTRACT_FEED = [
    feed_entry(1, "2026-01-10", 1, "2025-02-07", region_id=2),
    feed_entry(2, "2026-01-11", 50, "2026-01-07"),
    feed_entry(3, "2026-02-10", 50, "2026-02-07", quantity=2),
    feed_entry(4, "2026-03-10", 1, "2025-02-07", quantity=3),
]
EXPECTED_EXTRACT = [
    ("North", "2025-02", 2, 32, 18),
    ("North", "2025-03", 1, 3, 0),
    ("North", "2026-02", 1, 20, 12),
]


@pytest.mark.parametrize("release", [1, 2, 4])
def test_extract_refresh_resumes_after_interruption(spark, folder_of, target, release):
    source = folder_of(fact_sales=EXTRACT_FACT, sales_feed=EXTRACT_FEED)
    with stop_at_release(release), pytest.raises(Stopped):
        incremental.refresh_regional_extract(spark, source, target)
    store = incremental.refresh_regional_extract(spark, source, target)
    assert sorted_rows(store.read("regional_monthly")) == EXPECTED_EXTRACT
    assert sorted(store.notes["applied_runs"]) == ["2026-01", "2026-02", "2026-03"]
    assert parts_by_label(store, "regional_monthly")["2025-03"].startswith("00000001-")


@pytest.mark.parametrize(
    "deliveries", [[[0], [0, 1, 2], [0, 1, 2, 3]], [[2, 3], [0], [1]]]
)
def test_extract_refresh_handles_overlapping_and_out_of_order_batches(
    spark, folder_of, target, deliveries
):
    for batch in deliveries:
        source = folder_of(
            fact_sales=EXTRACT_FACT, sales_feed=[EXTRACT_FEED[index] for index in batch]
        )
        store = incremental.refresh_regional_extract(spark, source, target)
    assert sorted_rows(store.read("regional_monthly")) == EXPECTED_EXTRACT


def test_backfill_is_idempotent(spark, folder_of, target):
    valid_row = line("2025-01-05", 10, 4)
    placeholder_row = {
        **line("2025-01-06", 10, 4),
        "net_revenue": money(0),
        "gross_profit": money(0),
    }
    store = loading.backfill_measures(
        spark, folder_of(fact_sales=[valid_row, placeholder_row]), target
    )
    assert rows(store.read("fact_sales"), "net_revenue", "gross_profit") == [
        (10, 4),
        (10, 4),
    ]
    assert (
        rows(loading.backfill_measures(spark, target, target).read("corrected_lines"))
        == []
    )


def test_extend_calendar_preserves_existing_dates(spark, folder_of, target):
    for sale_date in ("2028-03-01", "2026-03-01"):
        loading.extend_calendar(
            spark,
            folder_of(sales_feed=[feed_entry(1, "2026-01-01", None, sale_date)]),
            target,
        )
    calendar_df = load_table(spark, target, "dim_date").orderBy("date_key")
    assert [row.asDict() for row in calendar_df.collect()] == make_calendar(2023, 2028)


# Synthetic, deliberately malformed CSV lines.
REJECT_REASON_BY_LINE = {
    "customer_id,customer_name,segment,region_id": "repeated_header",
    '1,"open,SMB,1': "bad_quoting",
    "1,Name,SMB": "wrong_field_count",
    '1,"",SMB,1': "empty_field",
    "one,Name,SMB,1": "unreadable_number",
    f"{2**63},Name,SMB,1": "out_of_range",
}


def test_malformed_csv_lines_are_rejected_with_a_reason(spark, folder_of):
    lines_df = load_table(
        spark,
        folder_of(
            csv_lines=make_csv_lines("a.csv", "dim_customer", *REJECT_REASON_BY_LINE)
        ),
        "csv_lines",
    )
    assert (
        dict(
            rows(
                parse_lines(lines_df, "dim_customer").filter("status = 'rejected'"),
                "raw_line",
                "reason",
            )
        )
        == REJECT_REASON_BY_LINE
    )


def test_export_writes_sorted_csv_with_header_and_replaces_previous_export(
    spark, folder_of, target
):
    exports.export_extracts(
        spark, folder_of(fact_sales=[line("2023-01-05", 9)]), target
    )
    fact_rows = [line("2025-02-05", 2.5, 1), line("2025-01-05", 1)]
    [export_dir] = exports.export_extracts(
        spark, folder_of(fact_sales=fact_rows), target
    ).paths("monthly_kpis")
    assert "".join(
        file.read_text() for file in sorted(Path(export_dir).glob("*.csv"))
    ).splitlines() == [
        "year_month,year,month,transactions,net_revenue,gross_profit",
        "2025-01,2025,1,1,1.00,0.00",
        "2025-02,2025,2,1,2.50,1.00",
    ]


def test_exported_kpis_round_trip(spark, awkward_folder, target):
    computed = exports.build_kpi_library(load_star(spark, awkward_folder), 2025)
    exported = exports.export_kpis(spark, awkward_folder, target, 2025)
    assert read_store_contents(exported) == {
        name: sorted_rows(df) for name, df in computed.items()
    }


def test_reports_from_csv_extracts_match_reports_from_star(
    spark, awkward_folder, tmp_path, target
):
    exports.export_extracts(spark, awkward_folder, str(tmp_path / "extracts"))
    actual = read_store_contents(
        pack.build_pack(spark, str(tmp_path / "extracts"), target, 2025)
    )
    star_extracts = extracts.build_extracts(load_star(spark, awkward_folder))
    expected = reports.build_reports(star_extracts, 2025)
    expected["regional_detail"] = reports.regional_detail(
        star_extracts["regional_monthly"]
    )
    assert {name: actual[name] for name in expected} == {
        name: sorted_rows(df) for name, df in expected.items()
    }


# Synthetic cases: a missing file, a wrong header, and an unparseable number in a column that no report uses.
@pytest.mark.parametrize(
    "text",
    [
        None,
        "region,year,month,year_month,a,b\n",
        "{header}\nNorth,2025,1,2025-01,1,n/a\n",
    ],
)
def test_build_pack_rejects_invalid_extracts(spark, tmp_path, target, text):
    for name, schema in extracts.EXTRACT_SCHEMAS.items():
        if content := (text if name == "regional_monthly" else "{header}\n"):
            (tmp_path / f"{name}.csv").write_text(
                content.format(header=",".join(schema.names))
            )
    with pytest.raises(
        Exception, match="holds no table|lacks required columns|unreadable number"
    ):
        pack.build_pack(spark, str(tmp_path), target, 2025)
    assert Store(spark, target).release == 0


def test_previous_pack_stays_published_until_refresh_succeeds(spark, folder_of, target):
    fact_rows = [
        line("2025-10-31", 10),
        line("2025-11-01", 20, product_id=99),
        line("2025-12-01", 40),
        line("2025-02-30", 80),
    ]
    source = folder_of(fact_sales=fact_rows)
    october_pack = pack.refresh_pack(spark, source, target, "2025-10")

    with stop_at_release(2), pytest.raises(Stopped):
        pack.refresh_pack(spark, source, target, "2025-11")
    duplicate_key_source = folder_of(
        fact_sales=fact_rows, dim_region=DEFAULT_DIMENSIONS["dim_region"] * 2
    )
    with pytest.raises(DataCheckError, match="regional_monthly"):
        pack.refresh_pack(spark, duplicate_key_source, target, "2025-11")
    assert Store(spark, target).tables == october_pack.tables
    assert rows(october_pack.read("monthly_kpis"), "net_revenue") == [(10,)]

    november_pack = pack.refresh_pack(spark, source, target, "2025-11")
    assert rows(november_pack.read("revenue_anomalies")) == [("2025-11", 20, 100.0)]
    orphans_df = november_pack.read("orphan_findings").filter("orphan_rows > 0")
    assert sorted_rows(orphans_df, "child_column", "orphan_revenue") == [
        ("date_key", 80),
        ("product_id", 20),
    ]
    assert november_pack.read("key_findings").filter(
        "table_name = 'fact_sales'"
    ).count() == len(SCHEMAS["fact_sales"])


def test_compare_packs_reports_changes_per_metric(spark, folder_of, tmp_path, target):
    source = folder_of(fact_sales=[line("2025-10-31", 10), line("2025-11-01", 20)])
    diff_dir = str(tmp_path / "changes")
    for month in ("2025-10", "2025-11"):
        pack.refresh_pack(spark, source, target, month)
    diff_df = pack.compare_packs(spark, target, target, diff_dir, old_release=1).read(
        "pack_changes"
    )
    revenue_df = diff_df.filter(
        "table_name RLIKE 'cards|leaders' AND column_name IN ('net_revenue', 'total_revenue')"
    )
    assert sorted_rows(revenue_df.drop("column_name")) == [
        ("customer_leaders", "1", "changed", 10, 30),
        ("latest_month_cards", "2025-10", "removed", 10, None),
        ("latest_month_cards", "2025-11", "added", None, 20),
    ]
    assert (
        rows(pack.compare_packs(spark, target, target, diff_dir).read("pack_changes"))
        == []
    )
    with pytest.raises(FileNotFoundError, match="monthly_kpis"):
        pack.compare_packs(spark, source, target, diff_dir)


def test_diff_metrics_applies_tolerance_only_to_doubles_and_rejects_duplicate_keys(
    spark,
):
    def make_tables(*row_literals: str) -> dict:
        return {
            "report": spark.sql(
                f"SELECT * FROM VALUES {', '.join(row_literals)} AS report(name, amount, share)"
            )
        }

    old = make_tables("('a', 1e20BD, 0.5D)", "('b', 1.00, 0.5D)")
    new = make_tables(
        "('a', 100000000000000000000.01, 0.5000000001D)", "('b', 1.00, 0.50001D)"
    )
    diff_df = diff_metrics(old, new, {"report": ["name"]})
    assert sorted_rows(diff_df, "row_key", "column_name") == [
        ("a", "amount"),
        ("b", "share"),
    ]
    with pytest.raises(DataCheckError, match="keys repeat"):
        diff_metrics(old, make_tables(*["('b', 1.00, 0.5D)"] * 2), {"report": ["name"]})


def test_report_page_rejects_duplicate_dimension_keys(spark, folder_of):
    with pytest.raises(DataCheckError, match="dim_channel"):
        pack.report_page(
            spark, folder_of(dim_channel=[(1, "Online"), (1, "Retail")]), 2025
        )


def test_refresh_pack_rejects_invalid_year_month(spark, folder_of, target):
    with pytest.raises(ValueError, match="YYYY-MM"):
        pack.refresh_pack(spark, folder_of(), target, "2025-13")
