"""Incremental refresh of the stored regional extract from the feed, without re-aggregating the whole fact table.

The feed is applied in one *run* per month of receipt. A refresh first computes the deltas of all new runs in one
fact table scan and publishes them as `line_versions` and `run_differences`. It then applies the runs to
`regional_monthly` in order, publishing each as a release and recording it in that release's `notes` metadata.
An interrupted refresh resumes at the next unapplied run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallystar.functions.periods import year_month
from tallystar.model import Star
from tallystar.operators.feed import (
    ENTRY_VERSION_COLUMNS,
    compute_booking_deltas,
    get_latest_versions,
    filter_valid_entries,
)
from tallystar.operators.keysets import prefilter_by_keys
from tallystar.operators.pricing import price_lines
from tallystar.operators.view import (
    LINE_TOTALS,
    sales_view,
    reaggregate_measures,
    summarize,
)
from tallystar.session import run_concurrently
from tallystar.sources.scratch import materialize
from tallystar.sources.store import PARTITION_COLUMN, Store
from tallystar.sources.tables import load_star, load_table

EXTRACT_TABLE = "regional_monthly"
VERSIONS_TABLE = "line_versions"
RUN_DELTAS_TABLE = "run_differences"
GRAIN = ("region_name", "year_month")
# The extract has one row per region and month regardless of fact table size, so a few write tasks are enough.
EXTRACT_WRITE_PARTITIONS = 8

# A line version's contribution to the extract.
BOOKING_STRUCT = "struct(region_id, year_month, net_revenue, gross_profit)"


def refresh_regional_extract(spark: SparkSession, source: str, target: str) -> Store:
    """Apply pending feed runs to the extract in `target`, initializing it from the fact table if it does not exist.

    A run is reprocessed if its month of receipt has new rows; versions that were already applied are skipped.
    The fact table in `source` must not change after the extract is initialized.
    """
    star = load_star(spark, source)
    feed_df = load_table(spark, source, "sales_feed")
    store = Store(spark, target)
    _apply_staged_runs(store)

    def initialize_extract() -> None:
        if EXTRACT_TABLE not in store:
            store.write(
                EXTRACT_TABLE,
                _repartition_by_month(summarize(star, GRAIN, LINE_TOTALS)),
            )

    run_concurrently(
        spark, initialize_extract, lambda: _stage_run_deltas(star, feed_df, store)
    )
    store.publish()
    _apply_staged_runs(store)
    return store


def _repartition_by_month(totals_df: DataFrame) -> DataFrame:
    return totals_df.repartition(EXTRACT_WRITE_PARTITIONS, "year_month").withColumn(
        PARTITION_COLUMN, col("year_month")
    )


def _stage_run_deltas(star: Star, feed_df: DataFrame, store: Store) -> None:
    """Stage the deltas per region and month for each run that is new or has new rows."""
    feed_df = feed_df.withColumn("run", year_month("received_at"))
    applied_runs = store.notes.setdefault("applied_runs", {})
    # Safe to collect: one row per month of receipt.
    run_stats = feed_df.groupBy("run").agg(count("*"), F.max("entry_id")).collect()
    received_runs = {
        run: {"rows": row_count, "last_entry": last_entry}
        for run, row_count, last_entry in run_stats
    }
    store.notes["prepared_runs"] = pending_runs = {
        run: stats
        for run, stats in received_runs.items()
        if applied_runs.get(run) != stats
    }
    if pending_runs:
        versions_df = _get_effective_versions(
            star, feed_df.filter(col("run").isin(list(pending_runs))), store
        )
        booking_deltas_df = compute_booking_deltas(
            store.read(VERSIONS_TABLE, store.append(VERSIONS_TABLE, versions_df)),
            keep=["run"],
        )
        run_deltas_df = summarize(
            star.replace(fact_sales=booking_deltas_df), ["run", *GRAIN], LINE_TOTALS
        )
        store.write(
            RUN_DELTAS_TABLE,
            run_deltas_df.filter(
                " OR ".join(f"{measure} <> 0" for measure in LINE_TOTALS)
            ),
        )


def _get_effective_versions(
    star: Star, entries_df: DataFrame, store: Store
) -> DataFrame:
    """Return the latest version per line and run, if newer than the stored ones, with the booking it supersedes."""
    products_df = star["dim_product"]
    latest_entries_df = get_latest_versions(
        filter_valid_entries(entries_df, products_df),
        ["transaction_id", "run"],
        ENTRY_VERSION_COLUMNS,
    )
    versions_df = materialize(
        price_lines(latest_entries_df, products_df)
        .withColumn("year_month", year_month("sale_date"))
        .selectExpr(
            "transaction_id",
            "run",
            f"struct({', '.join(ENTRY_VERSION_COLUMNS)}) AS version",
            f"{BOOKING_STRUCT} AS booking",
        )
    )
    original_df = prefilter_by_keys(
        sales_view(star, ["year_month"]), versions_df, "transaction_id"
    )
    stored_df = (
        prefilter_by_keys(store.read(VERSIONS_TABLE), versions_df, "transaction_id")
        if VERSIONS_TABLE in store
        else versions_df.limit(0)
    )
    latest_stored_df = get_latest_versions(
        stored_df.select("transaction_id", "version", "booking"),
        ["transaction_id"],
        ["version"],
    )
    previous_booking_sql = (
        "lag(booking) OVER (PARTITION BY transaction_id ORDER BY run)"
    )
    return (
        versions_df.join(
            original_df.selectExpr("transaction_id", f"{BOOKING_STRUCT} AS original"),
            "transaction_id",
            "left",
        )
        .join(
            latest_stored_df.toDF("transaction_id", "standing_version", "standing"),
            "transaction_id",
            "left",
        )
        .filter("standing_version IS NULL OR version > standing_version")
        .selectExpr(
            *versions_df.columns,
            f"coalesce({previous_booking_sql}, standing, original) AS displaced",
        )
    )


def _apply_staged_runs(store: Store) -> None:
    """Apply staged runs in order, rewriting the affected month partitions and publishing after each run."""
    staged_runs = store.notes.get("prepared_runs")
    if not staged_runs:
        return
    run_deltas_df = store.read(RUN_DELTAS_TABLE)
    # Safe to collect: one row per run and month of sale.
    affected_months = run_deltas_df.select("run", "year_month").distinct().collect()
    for run in sorted(staged_runs):
        parts = store.parts(
            EXTRACT_TABLE, {row.year_month for row in affected_months if row.run == run}
        )
        combined_df = store.read(EXTRACT_TABLE, parts).unionByName(
            run_deltas_df.filter(col("run") == run).drop("run")
        )
        updated_df = (
            _repartition_by_month(combined_df)
            .groupBy(*GRAIN, PARTITION_COLUMN)
            .agg(*reaggregate_measures(LINE_TOTALS))
        )
        store.append(
            EXTRACT_TABLE, updated_df.filter("transactions > 0"), replacing=parts
        )
        store.notes["applied_runs"][run] = staged_runs.pop(run)
        store.publish()
