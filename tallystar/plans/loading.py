"""Jobs that build and maintain the stored star schema.

Each job reads the `source` folder, publishes one new release to the `target` folder, and returns the target store.
Readers see the previous release until validation passes, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.errors import DataCheckError
from tallystar.model import STAR_TABLES, Star
from tallystar.operators import checks, dimensions, feed, keys, mix, pricing, references
from tallystar.operators.rules import standard_channel_rules
from tallystar.operators.stacking import union_all
from tallystar.operators.view import measure_aggregates
from tallystar.plans.merge import append_new_rows, upsert_newer
from tallystar.session import clone_session, run_concurrently
from tallystar.sources.scratch import materialize
from tallystar.sources.store import Store
from tallystar.sources.tables import (
    bootstrap_table,
    load_planned_mix,
    load_star,
    load_table,
    open_table,
    sale_month_partition,
    write_star,
)

DEFAULT_SEED = 42

# Expanding a key into a fact row increases its size more than tenfold, so use smaller shuffle partitions than usual.
KEY_EXPANSION_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def _compute_line_totals(lines: DataFrame) -> dict:
    return (
        lines.agg(*measure_aggregates(["transactions", "net_revenue"])).first().asDict()
    )


def rebuild_star(spark: SparkSession, source: str, target: str) -> Store:
    """Rebuild the star schema from the sales feed and the four source dimensions, replacing any existing one.

    The date dimension covers the loaded lines in full calendar years. Invalid entries go to `rejected_entries`.
    """
    source_star = load_star(spark, source)
    entries = load_table(spark, source, "sales_feed")
    output = Store(spark, target)
    products = source_star["dim_product"]
    lines, _ = run_concurrently(
        spark,
        lambda: materialize(feed.price_latest_entries(entries, products)),
        lambda: output.write(
            "rejected_entries", feed.find_invalid_entries(entries, products)
        ),
    )
    calendar = dimensions.build_covering_calendar(lines, year="date_key div 10000")
    write_star(source_star.replace(fact_sales=lines, dim_date=calendar), output)

    stored_tables = output.read_all(STAR_TABLES)
    priced_totals, stored_totals, *_ = run_concurrently(
        spark,
        partial(_compute_line_totals, lines),
        partial(_compute_line_totals, stored_tables["fact_sales"]),
        partial(keys.require_unique_keys, stored_tables),
        partial(keys.require_filled, stored_tables),
    )
    if stored_totals != priced_totals:
        raise DataCheckError(f"priced {priced_totals} but stored {stored_totals}")
    output.publish()
    return output


def upsert_fact(spark: SparkSession, source: str, target: str) -> Store:
    """Upsert the feed's new and corrected lines into the fact table in `target`.

    A missing target table is bootstrapped from the source, partitioned by month. Only partitions with updated rows
    are rewritten. The upsert is idempotent. Invalid entries are appended to `rejected_entries`.
    """
    entries = load_table(spark, source, "sales_feed")
    products = load_table(spark, source, "dim_product")
    output = Store(spark, target)
    lines, *_ = run_concurrently(
        spark,
        lambda: materialize(feed.price_latest_entries(entries, products)),
        lambda: append_new_rows(
            output,
            "rejected_entries",
            feed.find_invalid_entries(entries, products),
            ["entry_id"],
        ),
        lambda: bootstrap_table(output, "fact_sales", fallback=source),
    )
    upsert_newer(
        output,
        "fact_sales",
        lines,
        feed.ENTRY_VERSION_COLUMNS,
        part_label=sale_month_partition(),
    )
    keys.require_unique_keys({"fact_sales": output.read("fact_sales")})
    output.publish()
    return output


def enforce_references(spark: SparkSession, source: str, target: str) -> Store:
    """Publish the star schema without orphan rows, so that every extract reconciles to the same total.

    Orphans are quarantined in `customers_set_aside` and `lines_set_aside`, with the foreign keys they violate.
    """
    source_star = load_star(spark, source)
    output = Store(spark, target)
    valid_star, orphan_customers, orphan_lines = references.quarantine_orphans(
        source_star
    )
    run_concurrently(
        spark,
        partial(write_star, valid_star, output),
        partial(
            output.write_all,
            {"customers_set_aside": orphan_customers, "lines_set_aside": orphan_lines},
        ),
    )

    stored_star = Star.of(**output.read_all(STAR_TABLES))
    violations = checks.check_references(stored_star).filter("orphan_rows > 0")
    all_lines = union_all([stored_star.fact, output.read("lines_set_aside")])
    all_customers = union_all(
        [stored_star["dim_customer"], output.read("customers_set_aside")]
    )
    _, source_totals, output_totals = run_concurrently(
        spark,
        partial(checks.require_none, violations, "orphans remain"),
        lambda: {
            **_compute_line_totals(source_star.fact),
            "customers": source_star["dim_customer"].count(),
        },
        lambda: {**_compute_line_totals(all_lines), "customers": all_customers.count()},
    )
    if output_totals != source_totals:
        raise DataCheckError(
            f"read {source_totals} but published or set aside {output_totals}"
        )
    output.publish()
    return output


def quarantine_feed(spark: SparkSession, source: str, target: str) -> Store:
    """Write every feed entry excluded from a load to `entries_left_out`, with its values and the exclusion reason."""
    entries = load_table(spark, source, "sales_feed")
    products = load_table(spark, source, "dim_product")
    output = Store(spark, target)
    output.write("entries_left_out", feed.entries_left_out(entries, products))
    output.publish()
    return output


def backfill_measures(spark: SparkSession, source: str, target: str) -> Store:
    """Write the fact table with net revenue, cost and profit recomputed, and record the changes in `corrected_lines`.

    Rows are rewritten within their input partitions, without a shuffle.
    """
    source_store = Store(spark, source)
    output = Store(spark, target)
    # Read a published table with its stored schema to preserve the version columns added by upserts.
    lines = (
        source_store.read("fact_sales")
        if "fact_sales" in source_store
        else open_table(source_store, "fact_sales")
    )
    output.write_all(
        {
            "fact_sales": pricing.with_derived_amounts(lines),
            "corrected_lines": pricing.find_amount_mismatches(lines),
        }
    )
    input_count, output_count = run_concurrently(
        spark, lines.count, output.read("fact_sales").count
    )
    if input_count != output_count:
        raise DataCheckError(f"read {input_count} lines but stored {output_count}")
    output.publish()
    return output


def extend_calendar(spark: SparkSession, source: str, target: str) -> Store:
    """Extend `dim_date` in `target` by full years to cover the feed, and record the new dates in `days_added`.

    A missing target date dimension is bootstrapped from the source.
    """
    output = Store(spark, target)
    bootstrap_table(output, "dim_date", fallback=source)
    calendar = output.read("dim_date")
    output.write(
        "days_added",
        dimensions.build_calendar_extension(
            calendar, load_table(spark, source, "sales_feed")
        ),
    )
    output.append("dim_date", output.read("days_added"))
    output.publish()
    return output


def build_planned_fact(
    spark: SparkSession, source: str, target: str, seed: int = DEFAULT_SEED
) -> Store:
    """Store a fact table that follows the planned mix, with exactly one line for each transaction id of the feed.

    If the weights allow no line at all, the table is empty.
    """
    session = clone_session(spark, KEY_EXPANSION_SETTINGS)
    output = Store(spark, target)
    ids = load_table(session, source, "sales_feed").select("transaction_id").dropna()
    planned_mix = load_planned_mix(session, source)
    star = load_star(session, source)
    output.write(
        "fact_sales",
        mix.build_fact(
            ids.distinct(), planned_mix, standard_channel_rules(session), star, seed
        ),
    )
    lines = output.read("fact_sales")
    if not lines.isEmpty() or mix.can_generate_lines(planned_mix, star):
        keys.require_one_row_per_key(
            lines, ids, "transaction_id", "not every key got exactly one line"
        )
    output.publish()
    return output
