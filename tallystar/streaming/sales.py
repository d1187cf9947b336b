"""Streaming aggregations over sales facts. Results are independent of arrival order, batch size and restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.periods import month_label
from tallystar.operators.kpis import ALERT_THRESHOLD_PCT, find_flagged_months
from tallystar.operators.series import over
from tallystar.operators.stacking import union_all
from tallystar.operators.view import measure_aggregates, reaggregate_measures, summarize
from tallystar.sources.scratch import cached, materialize
from tallystar.sources.store import Store
from tallystar.sources.tables import load_star
from tallystar.streaming.journal import Journal, union_with_stored_totals
from tallystar.streaming.runner import Inbox, start

MEASURES = ("transactions", "net_revenue")


def track_revenue_alerts(
    spark: SparkSession,
    inbox: Inbox,
    source: str,
    target: str,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
) -> StreamingQuery:
    """Maintain `revenue_alerts`: the sale regions and months whose revenue changed by more than the threshold.

    Alerts are recomputed from the running totals after each batch, so any invalidated by late data are removed.
    """
    running_totals = (
        inbox.read(spark, "fact_sales")
        .groupBy("region_id", "date_key")
        .agg(*measure_aggregates(MEASURES))
    )

    def apply_batch(totals: DataFrame, output: Store) -> None:
        with cached(totals):
            # Force full evaluation: Spark commits aggregation state only if all rows are read, and a join may skip some.
            totals.count()
            star = load_star(totals.sparkSession, source).replace(fact_sales=totals)
            output.write(
                "revenue_alerts",
                find_flagged_months(star, threshold_pct, by=["region_name"]),
            )

    return start(running_totals, inbox, target, apply_batch, output_mode="complete")


def track_new_vs_repeat(
    spark: SparkSession, inbox: Inbox, source: str, target: str
) -> StreamingQuery:
    """Maintain `new_vs_repeat`: monthly transactions, revenue and distinct customers by customer type (New or Repeat).

    `customer_months` records the months in which each customer purchased, and is read only for the batch's months.
    `first_months` holds each customer's totals in their earliest month. Each batch retracts its customers' first-month
    totals and reclassifies them with the incoming rows, so a late-arriving earlier purchase changes a New month to Repeat.
    """

    def apply_batch(batch: DataFrame, output: Store) -> None:
        star = load_star(batch.sparkSession, source).replace(fact_sales=batch)
        customer_months = Journal(
            output, "customer_months", "month_index", "customer_id"
        )
        first_months = Journal(
            output, "first_months", "customer_id", condense=_get_earliest_months
        )
        batch_totals = materialize(
            summarize(star, ["customer_id", "month_index"], MEASURES)
        )
        new_customer_months = customer_months.add(
            customer_months.unseen(batch_totals.select(*customer_months.keys))
        )
        previous_first_months = _get_earliest_months(
            first_months.matching(batch_totals)
        )
        monthly_rows = union_all(
            [
                batch_totals.selectExpr(
                    "*", "0L AS distinct_customers", "'arrived' AS kind"
                ),
                new_customer_months.selectExpr("*", "1L AS distinct_customers"),
                previous_first_months.selectExpr(
                    "*", "1L AS distinct_customers", "'stood' AS kind"
                ),
            ]
        )
        is_earliest_expr = (
            f"month_index = min(month_index) {over(['customer_id'])} AS earliest"
        )
        with cached(monthly_rows.selectExpr("*", is_earliest_expr)) as classified:
            combined = union_with_stored_totals(
                _compute_split_deltas(classified), output, "new_vs_repeat"
            )
            totals = combined.groupBy("year_month", "customer_type")
            totals = totals.agg(
                *reaggregate_measures(MEASURES),
                F.sum("distinct_customers").alias("distinct_customers"),
            )
            output.write("new_vs_repeat", totals.filter("transactions > 0"))
            first_months.add(
                classified.filter("kind = 'arrived' AND earliest").select(
                    *batch_totals.columns
                )
            )

    return start(inbox.read(spark, "fact_sales"), inbox, target, apply_batch)


def _get_earliest_months(recorded: DataFrame) -> DataFrame:
    """Return each customer's earliest recorded month with its aggregated measures."""
    monthly_totals = recorded.groupBy("customer_id", "month_index").agg(
        *reaggregate_measures(MEASURES)
    )
    earliest = monthly_totals.groupBy("customer_id").agg(
        F.min(struct("month_index", *MEASURES)).alias("earliest")
    )
    return earliest.select("customer_id", "earliest.*")


def _compute_split_deltas(classified: DataFrame) -> DataFrame:
    """Return a New or Repeat delta for each row, plus a retraction from New for each previously stored first month."""
    deltas = classified.selectExpr(
        "month_index",
        """stack(2, if(earliest, 'New', 'Repeat'), transactions, net_revenue, distinct_customers,
                    if(kind = 'stood', 'New', NULL), -transactions, CAST(-net_revenue AS DECIMAL(28,2)), -1L)
           AS (customer_type, transactions, net_revenue, distinct_customers)""",
    )
    labelled_deltas = deltas.filter("customer_type IS NOT NULL").withColumn(
        "year_month", month_label("month_index")
    )
    return labelled_deltas.drop("month_index")
