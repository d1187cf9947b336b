"""Jobs that produce the monthly reporting pack and the report page."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallystar.functions.periods import month_index
from tallystar.model import DIMENSION_BY_KEY, Star
from tallystar.operators import (
    checks,
    controls,
    dashboard,
    extracts,
    keys,
    kpis,
    reports,
)
from tallystar.operators.changes import diff_metrics
from tallystar.operators.joins import lookup_join
from tallystar.operators.view import Filters
from tallystar.session import run_concurrently
from tallystar.sources.scratch import checkpoint
from tallystar.sources.store import Store
from tallystar.sources.tables import load_star, open_table

REPORTS = (
    "monthly_report",
    "regional_report",
    "channel_report",
    "category_report",
    "customer_ranking",
    "latest_month_cards",
    "customer_leaders",
)
# Key columns of each table in the reporting pack.
PACK_KEYS = {
    "monthly_kpis": ("year_month",),
    "regional_monthly": ("region_name", "year_month"),
    "channel_monthly": ("channel_name", "year_month"),
    "category_monthly": ("category", "year_month"),
    "customer_summary": ("customer_id",),
    "monthly_report": ("year_month",),
    "regional_report": ("region_name", "is_total"),
    "channel_report": ("channel_name",),
    "category_report": ("category",),
    "customer_ranking": ("customer_id",),
    "latest_month_cards": ("year_month",),
    "customer_leaders": ("customer_id",),
    "revenue_anomalies": ("year_month",),
}
PACK_TABLES = tuple(PACK_KEYS)


def build_pack(spark: SparkSession, source: str, target: str, year: int) -> Store:
    """Build the seven report tables and the regional detail from the five extracts in `source`, without a fact scan."""
    source_store = Store(spark, source)
    output = Store(spark, target)
    # Reports read only some columns. Write the full extracts so that an invalid value in any column fails the job.
    output.write_all(
        {
            name: open_table(source_store, name, schema)
            for name, schema in extracts.EXTRACT_SCHEMAS.items()
        }
    )
    stored_extracts = output.read_all(extracts.EXTRACT_SCHEMAS)
    detail = reports.regional_detail(stored_extracts["regional_monthly"])
    output.write_all(
        {**reports.build_reports(stored_extracts, year), "regional_detail": detail}
    )
    output.publish()
    return output


def refresh_pack(spark: SparkSession, source: str, target: str, as_of: str) -> Store:
    """Publish extracts, reports and anomalies for lines with a matching `dim_date` row, through `as_of` (YYYY-MM).

    `key_findings` and `orphan_findings` cover the full source star schema. Orphans do not fail the job, but an
    extract that does not reconcile with the fact table does. Publishing is atomic, so readers never see a partial pack.
    """
    return publish_pack(load_star(spark, source), Store(spark, target), as_of)


def publish_pack(star: Star, output: Store, as_of: str) -> Store:
    """Publish a pack from an already loaded star schema. See `refresh_pack`.

    The fact table is scanned three times: for the extracts, independently for orphans, nulls and totals, and for IDs.
    """
    year, month = divmod(month_index(as_of), 12)
    period_filter = f"date_key <= {year}{month + 1:02d}31"
    date_keys = star["dim_date"].select("date_key")
    lines = lookup_join(
        star.fact.filter(period_filter),
        date_keys,
        ["date_key"],
        "left_semi",
        spread_by="transaction_id",
    )
    period_star = star.replace(fact_sales=lines)

    def write_pack() -> None:
        output.write_all(extracts.build_extracts(period_star))
        stored_extracts = output.read_all(extracts.EXTRACT_SCHEMAS)
        anomalies = kpis.revenue_anomalies(
            period_star.replace(fact_sales=stored_extracts["monthly_kpis"])
        )
        output.write_all(
            {
                **reports.build_reports(stored_extracts, year),
                "revenue_anomalies": anomalies,
            }
        )

    def write_findings() -> DataFrame:
        flagged_lines = controls.with_null_bits(star.fact).withColumn(
            "in_period", expr(period_filter)
        )
        match_totals = checkpoint(
            checks.aggregate_by_key_match(
                star.replace(fact_sales=flagged_lines), by=["in_period", "null_bits"]
            )
        )
        dimension_null_counts = controls.null_counts(
            {name: star[name] for name in DIMENSION_BY_KEY.values()}
        )
        null_counts = controls.null_counts_of_lines(
            match_totals, star.fact.columns
        ).union(dimension_null_counts)
        run_concurrently(
            output.spark,
            lambda: output.write(
                "orphan_findings", checks.check_references(star, match_totals)
            ),
            lambda: output.write(
                "key_findings", keys.check_keys(star.tables(), null_counts)
            ),
        )
        return match_totals

    _, match_totals = run_concurrently(output.spark, write_pack, write_findings)
    checks.require_reconciled(
        match_totals.filter("in_period AND known_date_key"),
        output.read_all(extracts.EXTRACT_SCHEMAS),
    )
    output.notes["as_of"] = as_of
    output.publish()
    return output


def compare_packs(
    spark: SparkSession, old: str, new: str, target: str, old_release: int | None = None
) -> Store:
    """Write every metric that differs between two published packs to `pack_changes`.

    To see what the last refresh changed, pass the same folder as `old` and `new` and specify `old_release`.
    """
    old_tables = Store(spark, old, old_release).read_all(PACK_KEYS)
    new_tables = Store(spark, new).read_all(PACK_KEYS)
    output = Store(spark, target)
    output.write("pack_changes", diff_metrics(old_tables, new_tables, PACK_KEYS))
    output.publish()
    return output


def report_page(
    spark: SparkSession,
    source: str,
    year: int,
    regions: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Return the data for every visual on the report page for a year. An omitted slicer applies no filter."""
    star = load_star(spark, source)
    return _render_with_slicers(
        star,
        regions,
        channels,
        lambda slicers: dashboard.report_page(star, year, slicers),
    )


def sliced_visuals(
    spark: SparkSession,
    source: str,
    years: Sequence[int],
    regions: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Return yearly revenue by region and the top ten customers across `years`. Slicers work as in `report_page`."""
    star = load_star(spark, source)
    return _render_with_slicers(
        star,
        regions,
        channels,
        lambda slicers: dashboard.sliced_visuals(star, years, slicers),
    )


def _render_with_slicers(
    star: Star,
    regions: Sequence[str] | None,
    channels: Sequence[str] | None,
    render: Callable[[Filters], DataFrame],
) -> DataFrame:
    selections = {"region_name": regions, "channel_name": channels}
    slicers = {
        name: values for name, values in selections.items() if values is not None
    }
    # A duplicate dimension key would fan out the join and double-count fact rows.
    dimensions = {
        name: star[name]
        for name in ("dim_date", "dim_region", "dim_channel", "dim_customer")
    }
    _, page = run_concurrently(
        star.fact.sparkSession,
        lambda: keys.require_unique_keys(dimensions),
        lambda: render(slicers),
    )
    return page
