"""Streaming queries over the sales feed. Results are independent of arrival order, batch size and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.periods import year_month
from tallystar.operators.feed import (
    ENTRY_VERSION_COLUMNS,
    compute_booking_deltas,
    deduplicate_entries,
    get_latest_versions,
    filter_valid_entries,
    with_rejection_reason,
)
from tallystar.operators.pricing import price_lines
from tallystar.operators.stacking import union_all
from tallystar.operators.view import LINE_TOTALS, reaggregate_measures
from tallystar.session import run_concurrently
from tallystar.sources.scratch import cached
from tallystar.sources.store import Store
from tallystar.sources.tables import load_table
from tallystar.streaming.journal import Journal, union_with_stored_totals
from tallystar.streaming.runner import Inbox, start


def ingest_feed(
    spark: SparkSession, inbox: Inbox, source: str, target: str
) -> StreamingQuery:
    """Append each entry exactly once: to `ledger` with prices if valid, or to `rejected_entries` with a reason.

    Duplicates are dropped however late they arrive. Corrections are separate entries. Prices come from `source`.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        products = load_table(batch_df.sparkSession, source, "dim_product")
        ledger = Journal(store, "ledger", "entry_id")
        rejected = Journal(store, "rejected_entries", "entry_id")
        with cached(batch_df.distinct()) as entries:
            valid_df = filter_valid_entries(entries, products).select(*batch_df.columns)
            invalid_df = with_rejection_reason(entries, products).filter(
                "reason IS NOT NULL"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: ledger.add(
                    price_lines(ledger.unseen(valid_df), products, spread_by="entry_id")
                ),
                lambda: rejected.add(rejected.unseen(invalid_df)),
            )

    return start(inbox.read(spark, "sales_feed"), inbox, target, process_batch)


def track_monthly_kpis(
    spark: SparkSession, inbox: Inbox, source: str, target: str
) -> StreamingQuery:
    """Maintain `monthly_kpis`: transaction count, revenue and profit by sale month, using the latest versions.

    `line_versions` records each applied version with the booking it supersedes. That booking is retracted from the
    totals, even if it belongs to a different month.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        products = load_table(batch_df.sparkSession, source, "dim_product")
        journal = Journal(
            store, "line_versions", "transaction_id", condense=_get_current_versions
        )
        latest_df = get_latest_versions(
            filter_valid_entries(batch_df, products),
            ["transaction_id"],
            ENTRY_VERSION_COLUMNS,
        )
        booking = struct(
            year_month("sale_date").alias("year_month"), "net_revenue", "gross_profit"
        ).alias("booking")
        version = struct(*ENTRY_VERSION_COLUMNS).alias("version")
        with cached(
            price_lines(latest_df, products).select("transaction_id", version, booking)
        ) as incoming_df:
            applied_df = journal.add(
                _get_newer_versions(incoming_df, journal.matching(incoming_df))
            )

        changes = union_with_stored_totals(
            compute_booking_deltas(applied_df), store, "monthly_kpis"
        )
        monthly_totals = changes.groupBy("year_month").agg(
            *reaggregate_measures(LINE_TOTALS)
        )
        store.write("monthly_kpis", monthly_totals.filter("transactions > 0"))

    return start(inbox.read(spark, "sales_feed"), inbox, target, process_batch)


def _get_current_versions(versions: DataFrame) -> DataFrame:
    return get_latest_versions(versions, ["transaction_id"], ["version"])


def _get_newer_versions(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return incoming versions newer than all stored ones for their transaction, with the booking each supersedes."""
    current_df = _get_current_versions(stored_df).toDF(
        "transaction_id", "standing", "displaced"
    )
    joined_df = incoming_df.join(current_df, "transaction_id", "left")
    return joined_df.filter("standing IS NULL OR version > standing").drop("standing")


def monitor_deliveries(
    spark: SparkSession, inbox: Inbox, target: str
) -> StreamingQuery:
    """Maintain `delivery_monitor`: redeliveries and undated, future-dated and late entries by received date.

    An entry is late if its sale date falls in an earlier calendar month than its received date.
    """
    count_conditions = {
        "entries": "true",
        "undated_entries": "sale_date IS NULL",
        "future_entries": "sale_date > received_date",
        "late_entries": "sale_date < trunc(received_date, 'month')",
    }

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        journal = Journal(store, "entries_seen", "entry_id")
        entry_dates = batch_df.selectExpr(
            "entry_id", "CAST(received_at AS DATE) AS received_date", "sale_date"
        )
        with cached(deduplicate_entries(entry_dates)) as incoming_df:
            new_entries = journal.add(journal.unseen(incoming_df.drop("deliveries")))
            entry_metrics = new_entries.selectExpr(
                "received_date",
                *[
                    f"if({condition}, 1L, 0L) AS {name}"
                    for name, condition in count_conditions.items()
                ],
                "datediff(received_date, sale_date) AS max_delay_days",
            )
            changes = union_all(
                [incoming_df.select("received_date", "deliveries"), entry_metrics]
            )
            sums = [
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("deliveries", *count_conditions)
            ]
            by_date = union_with_stored_totals(
                changes, store, "delivery_monitor"
            ).groupBy("received_date")
            store.write(
                "delivery_monitor",
                by_date.agg(*sums, F.max("max_delay_days").alias("max_delay_days")),
            )

    return start(inbox.read(spark, "sales_feed"), inbox, target, process_batch)
