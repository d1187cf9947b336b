"""Cross-table data quality checks: referential integrity, extract reconciliation, channel rules and duplicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from tallystar.errors import DataCheckError
from tallystar.functions.money import total
from tallystar.model import DIMENSION_BY_KEY, Star
from tallystar.operators.controls import extract_controls
from tallystar.operators.joins import lookup_join
from tallystar.operators.keysets import prefilter_by_keys
from tallystar.operators.rules import with_rule
from tallystar.operators.stacking import aggregate_to_rows
from tallystar.operators.view import (
    LINE_TOTALS,
    REVENUE_AND_PROFIT,
    measure_aggregates,
    reaggregate_measures,
)
from tallystar.sources.scratch import materialize

# Predicates on the output of `aggregate_by_key_match` that select the fact rows each extract covers.
EXTRACT_COVERAGE_FILTERS = {
    "monthly_kpis": "known_date_key",
    "regional_monthly": "known_date_key AND known_region_id",
    "channel_monthly": "known_date_key AND known_channel_id",
    "category_monthly": "known_date_key AND known_product_id",
    "customer_summary": "known_home_region",
}


def require_none(faults: DataFrame, problem: str) -> None:
    """Raise `DataCheckError` with a few sample rows if `faults` is not empty."""
    if examples := faults.take(5):
        raise DataCheckError(f"{problem}: {[row.asDict() for row in examples]}")


def get_dimension_keys(star: Star, key: str) -> DataFrame:
    """Return a dimension's distinct keys, so that duplicate dimension rows cannot fan out a join."""
    return (
        star[DIMENSION_BY_KEY[key]]
        .select(key)
        .distinct()
        .selectExpr(key, f"true AS known_{key}")
    )


def aggregate_by_key_match(star: Star, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the fact table by foreign key match status and by the fact columns in `by`.

    For each foreign key, `known_<key>` is true or null, and the key value is kept only when it is unmatched.
    `known_home_region` flags the customer's home region in the same way. Fully matched rows collapse into a single
    row per `by` group.
    """
    non_customer_keys = [key for key in DIMENSION_BY_KEY if key != "customer_id"]

    def key_match_columns(key: str) -> list[Column | str]:
        return [f"known_{key}", expr(f"if(known_{key}, NULL, {key}) AS {key}")]

    fact_df = star.fact
    for key in non_customer_keys:
        fact_df = lookup_join(
            fact_df,
            get_dimension_keys(star, key),
            [key],
            "left",
            spread_by="transaction_id",
        )
    customer_totals = fact_df.groupBy(
        *by,
        "customer_id",
        *[column for key in non_customer_keys for column in key_match_columns(key)],
    )
    customer_totals = customer_totals.agg(*measure_aggregates(LINE_TOTALS))

    region_keys = get_dimension_keys(star, "region_id")
    customer_regions = lookup_join(
        star["dim_customer"],
        region_keys,
        ["region_id"],
        "left",
        spread_by="customer_id",
    )
    customer_flags = customer_regions.groupBy("customer_id").agg(
        expr("true AS known_customer_id"),
        expr("max(known_region_id) AS known_home_region"),
    )
    return (
        customer_totals.join(customer_flags, "customer_id", "left")
        .groupBy(
            *by,
            *non_customer_keys,
            *[f"known_{key}" for key in (*non_customer_keys, "home_region")],
            *key_match_columns("customer_id"),
        )
        .agg(*reaggregate_measures(LINE_TOTALS))
    )


def check_references(star: Star, match_totals: DataFrame | None = None) -> DataFrame:
    """Report orphan rows, distinct orphan keys and revenue at risk for each of the six foreign keys.

    Pass the result of `aggregate_by_key_match` as `match_totals` to avoid recomputing it.
    """
    match_totals = (
        aggregate_by_key_match(star) if match_totals is None else match_totals
    )
    customer_counts = star["dim_customer"].groupBy("region_id").count()
    region_matches = customer_counts.join(
        get_dimension_keys(star, "region_id"), "region_id", "left"
    )
    fact_checks = [
        _orphan_check_exprs("fact_sales", key, "transactions", "net_revenue")
        for key in DIMENSION_BY_KEY
    ]
    customer_checks = [_orphan_check_exprs("dim_customer", "region_id", "count")]
    return aggregate_to_rows(match_totals, fact_checks).union(
        aggregate_to_rows(region_matches, customer_checks)
    )


def _orphan_check_exprs(
    child_table: str, key: str, count_column: str, revenue_column: str | None = None
) -> dict[str, str]:
    orphan_filter = f"FILTER (WHERE known_{key} IS NULL)"
    orphan_revenue = (
        f"coalesce(sum({revenue_column}) {orphan_filter}, 0)"
        if revenue_column
        else "NULL"
    )
    return {
        "child_table": f"'{child_table}'",
        "child_column": f"'{key}'",
        "parent_table": f"'{DIMENSION_BY_KEY[key]}'",
        "child_rows": f"coalesce(sum({count_column}), 0)",
        "orphan_rows": f"coalesce(sum({count_column}) {orphan_filter}, 0)",
        "orphan_keys": f"count(DISTINCT {key}) {orphan_filter}",
        "orphan_revenue": f"CAST({orphan_revenue} AS DECIMAL(28,2))",
    }


def _compare_extract_totals(
    match_totals: DataFrame, extracts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each extract's totals alongside those of the fact rows it should cover and of the whole fact table."""

    def fact_total_exprs(name: str) -> dict[str, str]:
        coverage_filter = f"FILTER (WHERE {EXTRACT_COVERAGE_FILTERS[name]})"
        return {
            "extract_name": f"'{name}'",
            **{
                f"covered_{measure}": f"coalesce(sum({measure}) {coverage_filter}, 0)"
                for measure in LINE_TOTALS
            },
            **{
                f"all_{measure}": f"coalesce(sum({measure}), 0)"
                for measure in LINE_TOTALS
            },
        }

    return aggregate_to_rows(match_totals, map(fact_total_exprs, extracts)).join(
        extract_controls(extracts), "extract_name"
    )


def reconcile_totals(star: Star, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each extract's difference from the whole fact table in rows covered, revenue and profit, to the cent."""
    differences = _compare_extract_totals(
        aggregate_by_key_match(star), extracts
    ).select(
        "extract_name",
        expr("covered_transactions AS covered_lines"),
        expr("net_revenue AS extract_revenue"),
        expr("covered_transactions - all_transactions AS line_diff"),
        total("net_revenue - all_net_revenue").alias("revenue_diff"),
        total("gross_profit - all_gross_profit").alias("profit_diff"),
    )
    return differences.selectExpr(
        "*",
        "line_diff = 0 AND revenue_diff = 0 AND coalesce(profit_diff, 0) = 0 AS balanced",
    )


def require_reconciled(
    match_totals: DataFrame, extracts: Mapping[str, DataFrame]
) -> None:
    """Raise `DataCheckError` unless each extract reconciles with the `aggregate_by_key_match` totals it covers."""
    comparison_df = _compare_extract_totals(match_totals, extracts).drop(
        *[f"all_{measure}" for measure in LINE_TOTALS]
    )
    mismatch_condition = " OR ".join(
        f"{amount} <> covered_{amount}" for amount in REVENUE_AND_PROFIT
    )
    require_none(
        comparison_df.filter(mismatch_condition),
        "extracts do not add up to the lines they cover",
    )


def check_channel_rules(star: Star, rules: DataFrame) -> DataFrame:
    """Find fact rows with a quantity or discount outside their channel's limits, using absolute values for returns."""
    discount_limit_template = "round(abs(gross_revenue) * discount_rate_{}, 2)"
    channel_rules = with_rule(star["dim_channel"], rules, "channel_name").select(
        "channel_id", "channel_name", "rule.*"
    )
    flagged_df = lookup_join(
        star.fact, channel_rules, ["channel_id"], spread_by="transaction_id"
    ).selectExpr(
        "transaction_id",
        "channel_name",
        "quantity",
        "gross_revenue",
        "discount_amt",
        "abs(CAST(quantity AS BIGINT)) NOT BETWEEN quantity_min AND quantity_max AS bad_quantity",
        f"""abs(discount_amt) NOT BETWEEN {discount_limit_template.format("min")} AND {discount_limit_template.format("max")}
            AS bad_discount""",
    )
    return flagged_df.filter("bad_quantity OR bad_discount")


def duplicate_bookings(fact_df: DataFrame) -> DataFrame:
    """Find potential duplicate bookings: groups of rows that are identical except for `transaction_id`.

    `surplus_revenue` is the group's revenue in excess of a single row. A high-volume customer can legitimately
    repeat a purchase on the same day, so the results are candidates for review rather than errors.

    The first pass shuffles only a hash of each row. Rows with a duplicate hash are then compared column by column.
    """
    compare_columns = [
        column for column in fact_df.columns if column != "transaction_id"
    ]
    hashed_df = fact_df.withColumn("line_hash", xxhash64(*compare_columns))
    duplicate_hashes = materialize(
        hashed_df.groupBy("line_hash").count().filter("count > 1").select("line_hash")
    )
    candidates = prefilter_by_keys(hashed_df, duplicate_hashes, "line_hash")
    groups = candidates.groupBy(*compare_columns).agg(
        count("*").alias("bookings"),
        F.min("transaction_id").alias("first_transaction_id"),
        F.max("transaction_id").alias("last_transaction_id"),
    )
    return groups.filter("bookings > 1").select(
        "first_transaction_id",
        "last_transaction_id",
        *DIMENSION_BY_KEY,
        "quantity",
        "net_revenue",
        "bookings",
        total("(bookings - 1) * net_revenue").alias("surplus_revenue"),
    )
