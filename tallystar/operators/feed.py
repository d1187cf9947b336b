"""Transform the raw sales feed into fact rows.

The feed may deliver an entry more than once, and a later entry with the same transaction id corrects an earlier
one. Both are resolved by aggregation, so even large volumes of duplicates or corrections are reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tallystar.functions.periods import date_key
from tallystar.model import FACT_COLUMNS
from tallystar.operators.joins import lookup_join
from tallystar.operators.pricing import price_lines

REQUIRED_COLUMNS = (
    "transaction_id",
    "sale_date",
    "product_id",
    "region_id",
    "channel_id",
    "customer_id",
    "quantity",
)
# Ordering columns for entries of the same transaction: the highest values identify the latest version.
ENTRY_VERSION_COLUMNS = ("received_at", "entry_id")


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as determined by `version_columns`."""
    struct_columns = [
        *version_columns,
        *[column for column in df.columns if column not in (*keys, *version_columns)],
    ]
    latest_df = df.groupBy(*keys).agg(
        expr(f"max(struct({', '.join(struct_columns)})) AS latest")
    )
    return latest_df.selectExpr(
        *[column if column in keys else f"latest.{column}" for column in df.columns]
    )


def deduplicate_entries(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by `entry_id`, recording each entry's occurrence count in `deliveries`."""
    first_value_exprs = [
        expr(f"first({column}) AS {column}")
        for column in feed.columns
        if column != "entry_id"
    ]
    return feed.groupBy("entry_id").agg(
        *first_value_exprs, count("*").alias("deliveries")
    )


def filter_valid_entries(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows that can be priced: those with a known product and no nulls in required columns."""
    complete_df = feed.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS)
    )
    return lookup_join(
        complete_df,
        products.select("product_id"),
        ["product_id"],
        "left_semi",
        spread_by="entry_id",
    )


def with_rejection_reason(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Add a rejection `reason` (null for valid rows) and `missing_columns`, which lists any null required columns."""
    missing_columns_sql = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in REQUIRED_COLUMNS
    )
    product_keys = products.selectExpr("product_id", "true AS known_product")
    joined_df = lookup_join(
        feed, product_keys, ["product_id"], "left", spread_by="entry_id"
    )
    return joined_df.withColumn(
        "missing_columns", expr(f"nullif(concat_ws(',', {missing_columns_sql}), '')")
    ).selectExpr(
        *feed.columns,
        """CASE WHEN missing_columns IS NOT NULL THEN 'missing_field'
                WHEN known_product IS NULL THEN 'unknown_product' END AS reason""",
        "missing_columns",
    )


def find_invalid_entries(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct invalid entries, with their original values and the `with_rejection_reason` columns."""
    return with_rejection_reason(feed, products).filter("reason IS NOT NULL").distinct()


def price_latest_entries(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Price each transaction's latest valid entry, returning the fact columns followed by `ENTRY_VERSION_COLUMNS`."""
    return _to_fact_rows(
        get_latest_versions(
            filter_valid_entries(feed, products),
            ["transaction_id"],
            ENTRY_VERSION_COLUMNS,
        ),
        products,
    )


def price_all_entries(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Price every distinct valid entry, including superseded versions. The schema matches `price_latest_entries`."""
    return _to_fact_rows(filter_valid_entries(feed, products).distinct(), products)


def _to_fact_rows(entries: DataFrame, products: DataFrame) -> DataFrame:
    priced_df = price_lines(entries, products, spread_by="entry_id").withColumn(
        "date_key", date_key("sale_date")
    )
    return priced_df.select(*FACT_COLUMNS, *ENTRY_VERSION_COLUMNS)


def entries_left_out(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Return the entries that `price_latest_entries` excludes as invalid or `superseded` by a later version."""
    versions = filter_valid_entries(feed, products).select(
        "transaction_id", *ENTRY_VERSION_COLUMNS
    )
    loaded_ids = get_latest_versions(
        versions, ["transaction_id"], ENTRY_VERSION_COLUMNS
    ).select("entry_id")
    # Join on `entry_id` rather than `transaction_id` to avoid skew when one transaction has many corrections.
    excluded_df = deduplicate_entries(feed).join(loaded_ids, "entry_id", "left_anti")
    return with_rejection_reason(excluded_df, products).fillna({"reason": "superseded"})


def compute_booking_deltas(versions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return deltas to add to stored totals: each version's `booking` and a reversal of any `displaced` booking.

    Both columns are structs of `net_revenue`, `gross_profit` and the grouping columns of the totals.
    """
    signed_df = versions.selectExpr(
        *keep, "stack(2, 1L, booking, -1L, displaced) AS (transactions, line)"
    )
    deltas = signed_df.filter("line IS NOT NULL").select(
        *keep, "transactions", "line.*"
    )
    return deltas.withColumns(
        {
            amount: expr(f"transactions * {amount}")
            for amount in ("net_revenue", "gross_profit")
        }
    )
