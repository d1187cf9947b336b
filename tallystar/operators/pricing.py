"""Compute transaction line amounts from quantity, product and discount rate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallystar.operators.joins import lookup_join

# SQL formulas for the amounts derived from a line's other columns.
DERIVED_AMOUNTS = {
    "net_revenue": "gross_revenue - discount_amt",
    "total_cost": "quantity * unit_cost",
    "gross_profit": "gross_revenue - discount_amt - quantity * unit_cost",
}


def _cast_to_money(expression: str) -> str:
    return f"CAST({expression} AS DECIMAL(18,2))"


def price_lines(
    lines: DataFrame, products: DataFrame, spread_by: str = "transaction_id"
) -> DataFrame:
    """Price lines from their `product_id`, `quantity` and `discount_rate`, dropping those with an unknown product.

    Only the discount needs rounding: to cents, half away from zero. A null rate means no discount.
    """
    prices = products.select("product_id", "unit_price", "unit_cost")
    return with_derived_amounts(
        lookup_join(lines, prices, ["product_id"], spread_by=spread_by)
        .withColumn("gross_revenue", expr(_cast_to_money("quantity * unit_price")))
        .withColumn(
            "discount_amt",
            expr(
                _cast_to_money(
                    "round(gross_revenue * coalesce(discount_rate, 0.000), 2)"
                )
            ),
        )
    )


def with_derived_amounts(lines: DataFrame) -> DataFrame:
    """Set net revenue, cost and profit from each line's own quantity, unit cost, gross revenue and discount."""
    return lines.withColumns(
        {
            name: expr(_cast_to_money(formula))
            for name, formula in DERIVED_AMOUNTS.items()
        }
    )


def find_amount_mismatches(lines: DataFrame) -> DataFrame:
    """Return the lines that `with_derived_amounts` would change, with both stored and recomputed amounts."""
    has_mismatch = " OR ".join(
        f"{name} IS DISTINCT FROM {formula}"
        for name, formula in DERIVED_AMOUNTS.items()
    )
    pairs = [
        (f"{name} AS old_{name}", f"{_cast_to_money(formula)} AS {name}")
        for name, formula in DERIVED_AMOUNTS.items()
    ]
    return lines.filter(has_mismatch).selectExpr(
        "transaction_id", *[column for pair in pairs for column in pair]
    )
