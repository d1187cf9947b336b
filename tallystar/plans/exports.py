"""Jobs that export results as CSV or JSON for downstream tools.

Each run publishes a complete new release that replaces the previous one. Use `Store.paths` to locate its files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallystar.model import Star
from tallystar.operators import checks, controls, dashboard, extracts, kpis
from tallystar.session import run_concurrently
from tallystar.sources.scratch import checkpoint
from tallystar.sources.store import Store
from tallystar.sources.tables import load_star


def build_kpi_library(star: Star, year: int) -> dict[str, DataFrame]:
    """Build the ten KPIs, keyed by name, comparing `year` with the prior year. Eight share one fact table scan."""
    monthly_star = extracts.roll_up_monthly(star)
    return {
        "top_customers": kpis.top_customers(star),
        "new_vs_repeat": kpis.new_vs_repeat(star),
        "monthly_margin": kpis.monthly_margin(monthly_star),
        "revenue_growth": kpis.revenue_growth(monthly_star),
        "ytd_revenue": kpis.ytd_revenue(monthly_star),
        "rolling_revenue": kpis.rolling_revenue(monthly_star),
        "region_yoy": kpis.region_yoy(monthly_star, year - 1, year),
        "category_mix": kpis.category_mix(monthly_star),
        "channel_mix": kpis.channel_mix(monthly_star),
        "revenue_anomalies": kpis.revenue_anomalies(monthly_star),
    }


def export_kpis(spark: SparkSession, source: str, target: str, year: int) -> Store:
    """Export the ten KPIs as sorted CSV with headers."""
    store = Store(spark, target)
    store.write_all(build_kpi_library(load_star(spark, source), year), "csv")
    store.publish()
    return store


def export_extracts(spark: SparkSession, source: str, target: str) -> Store:
    """Export the five extracts as sorted CSV with headers, publishing only if they reconcile with their source lines."""
    star = load_star(spark, source)
    store = Store(spark, target)
    key_match_totals_df, _ = run_concurrently(
        spark,
        lambda: checkpoint(checks.aggregate_by_key_match(star)),
        lambda: store.write_all(extracts.build_extracts(star), "csv"),
    )
    checks.require_reconciled(
        key_match_totals_df, store.read_all(extracts.EXTRACT_SCHEMAS)
    )
    store.publish()
    return store


def export_star(spark: SparkSession, source: str, target: str) -> Store:
    """Export the six tables as CSV for a BI tool, publishing only if they round-trip unchanged.

    `control_totals` lets the consumer verify its own import in the same way.
    """
    source_tables = load_star(spark, source).tables()
    store = Store(spark, target)
    store.write_all(source_tables, "csv")
    expected_df, _ = run_concurrently(
        spark,
        lambda: checkpoint(controls.column_checksums(source_tables)),
        lambda: store.write(
            "control_totals",
            controls.column_controls(store.read_all(source_tables)),
            "csv",
        ),
    )
    actual_df = store.read("control_totals").select(*expected_df.columns)
    checks.require_none(
        expected_df.exceptAll(actual_df), "columns changed on their way through CSV"
    )
    store.publish()
    return store


def export_dashboard(spark: SparkSession, source: str, target: str, year: int) -> Store:
    """Export the web dashboard's five datasets as JSON Lines."""
    store = Store(spark, target)
    store.write_all(
        dashboard.build_dashboard_datasets(load_star(spark, source), year), "json"
    )
    store.publish()
    return store
