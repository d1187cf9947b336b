"""Enforce referential integrity in the star schema by quarantining rows that violate a foreign key."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tallystar.model import DIMENSION_BY_KEY, Star
from tallystar.operators.checks import get_dimension_keys
from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize


class OrphanSplit(NamedTuple):
    """A star schema without orphans, and the quarantined rows with their `broken_keys`."""

    sound: Star
    customers: DataFrame
    lines: DataFrame


def quarantine_orphans(star: Star) -> OrphanSplit:
    """Quarantine customers with an unknown home region, then lines that reference an unknown or quarantined member.

    A line is flagged `knock_on` if its only violation is that its customer was quarantined. Lines are joined to the
    few invalid customer ids rather than the full customer dimension, so they rarely need a shuffle.
    """
    dim_customer = star["dim_customer"]
    fact_cols = star.fact.columns
    customers = lookup_join(
        dim_customer,
        get_dimension_keys(star, "region_id"),
        ["region_id"],
        "left",
        spread_by="customer_id",
    )
    customer_flags = customers.selectExpr(
        "customer_id", "known_region_id AS housed", "true AS listed"
    )
    fact_customers = (
        star.fact.select("customer_id")
        .distinct()
        .join(customer_flags, "customer_id", "left")
    )
    invalid_customers = materialize(
        fact_customers.filter("housed IS NULL").selectExpr(
            "customer_id", "listed IS NOT NULL AS taken_out"
        )
    )

    lines = lookup_join(
        star.fact,
        invalid_customers,
        ["customer_id"],
        "left",
        spread_by="transaction_id",
    )
    lines = lines.selectExpr(
        "*", "customer_id IS NOT NULL AND taken_out IS NULL AS known_customer_id"
    )
    for key in DIMENSION_BY_KEY:
        if key != "customer_id":
            lines = lookup_join(
                lines,
                get_dimension_keys(star, key),
                [key],
                "left",
                spread_by="transaction_id",
            )
    violation_exprs = ", ".join(
        f"if(known_{key}, NULL, '{key}')" for key in DIMENSION_BY_KEY
    )
    lines = lines.selectExpr(
        *fact_cols, f"concat_ws(',', {violation_exprs}) AS broken_keys", "taken_out"
    )

    cascade_flag = "broken_keys = 'customer_id' AND taken_out IS TRUE AS knock_on"
    return OrphanSplit(
        star.replace(
            fact_sales=lines.filter("broken_keys = ''").select(*fact_cols),
            dim_customer=customers.filter("known_region_id").select(
                *dim_customer.columns
            ),
        ),
        customers.filter("known_region_id IS NULL").selectExpr(
            *dim_customer.columns, "'region_id' AS broken_keys"
        ),
        lines.filter("broken_keys <> ''").selectExpr(
            *fact_cols, "broken_keys", cascade_flag
        ),
    )
