"""SCD Type 2 history of sales lines: every version with its validity interval, for point-in-time reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallystar.functions.money import total
from tallystar.model import FACT_COLUMNS
from tallystar.operators import feed
from tallystar.operators.joins import lookup_join
from tallystar.operators.ranking import with_position
from tallystar.plans.merge import append_new_rows, replace_rows
from tallystar.session import run_concurrently
from tallystar.sources.scratch import materialize
from tallystar.sources.store import Store, partition_by_label
from tallystar.sources.tables import load_table, sale_month_partition

HISTORY_TABLE = "fact_history"
VERSION_COLUMNS = (*FACT_COLUMNS, "entry_id", "valid_from")


def record_history(spark: SparkSession, source: str, target: str) -> Store:
    """Merge valid feed entries into `fact_history` as line versions, and append invalid ones to `rejected_entries`.

    If the target has no history, it is initialized from the source fact table with a null (unbounded) `valid_from`.
    Late-arriving entries are inserted in version order, and entries that are already stored are skipped. Only the
    month partitions containing a version of an affected line are rewritten.
    """
    entries_df = load_table(spark, source, "sales_feed")
    products_df = load_table(spark, source, "dim_product")
    store = Store(spark, target)
    key_cols = ["transaction_id"]

    def initialize_history() -> None:
        if HISTORY_TABLE not in store:
            store.write(
                HISTORY_TABLE,
                partition_by_label(
                    _as_initial_versions(load_table(spark, source, "fact_sales")),
                    sale_month_partition(),
                ),
            )

    incoming_df, *_ = run_concurrently(
        spark,
        lambda: materialize(
            feed.price_all_entries(entries_df, products_df).withColumnRenamed(
                "received_at", "valid_from"
            )
        ),
        lambda: append_new_rows(
            store,
            "rejected_entries",
            feed.find_invalid_entries(entries_df, products_df),
            ["entry_id"],
        ),
        initialize_history,
    )
    history_df = store.read(HISTORY_TABLE).select(*VERSION_COLUMNS)
    matched_df = materialize(
        lookup_join(
            history_df,
            materialize(incoming_df.select(*key_cols).distinct()),
            key_cols,
            "left_semi",
        )
    )
    new_versions_df = materialize(
        incoming_df.join(
            matched_df.select("entry_id").dropna(), "entry_id", "left_anti"
        )
    )
    if not new_versions_df.isEmpty():
        stale_df = lookup_join(
            matched_df,
            materialize(new_versions_df.select(*key_cols).distinct()),
            key_cols,
            "left_semi",
        )
        versions_df = number_versions(stale_df.unionByName(new_versions_df))
        replace_rows(
            store,
            HISTORY_TABLE,
            *key_cols,
            stale_df.withColumn("label", sale_month_partition()),
            versions_df,
            sale_month_partition()
        )
    store.publish()
    return store


def fact_as_known(spark: SparkSession, source: str, at: str) -> DataFrame:
    """Reconstruct the fact table from its history as of a UTC timestamp, such as "2026-03-31 18:00"."""
    as_of = lit(at).cast("timestamp_ntz")
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return (
        Store(spark, source)
        .read(HISTORY_TABLE)
        .filter(has_started & not_expired)
        .select(*FACT_COLUMNS)
    )


def number_versions(versions_df: DataFrame) -> DataFrame:
    """Add `version_no`, `valid_to` and `revenue_change`. The input must include every version of its lines.

    Adjacent versions are matched by self-joins on version number rather than a window, to avoid skew when a line
    has many corrections.
    """
    numbered_df = with_position(
        versions_df, ["transaction_id"], ["valid_from", "entry_id"]
    )
    numbered_df = materialize(
        numbered_df.selectExpr(*VERSION_COLUMNS, "int(position) + 1 AS version_no")
    )
    next_df = numbered_df.selectExpr(
        "transaction_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    previous_df = numbered_df.selectExpr(
        "transaction_id",
        "version_no + 1 AS version_no",
        "net_revenue AS earlier_revenue",
    )
    join_keys = ["transaction_id", "version_no"]
    revenue_change = total("net_revenue - coalesce(earlier_revenue, 0)").alias(
        "revenue_change"
    )
    joined_df = numbered_df.join(next_df, join_keys, "left").join(
        previous_df, join_keys, "left"
    )
    return joined_df.select(*VERSION_COLUMNS, "version_no", "valid_to", revenue_change)


def _as_initial_versions(lines_df: DataFrame) -> DataFrame:
    null_timestamp = lit(None).cast("timestamp_ntz")
    return lines_df.withColumns(
        {
            "entry_id": lit(None).cast("long"),
            "valid_from": null_timestamp,
            "version_no": lit(1),
            "valid_to": null_timestamp,
            "revenue_change": total("net_revenue"),
        }
    )
