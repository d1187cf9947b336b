"""DuckDB SQL fragments shared by multiple queries."""

DATED_LINES = "fact_sales JOIN dim_date USING (date_key)"
CATEGORIES = "(SELECT product_id, product_name, category FROM dim_product)"
CUSTOMERS_WITH_REGION = """(
    SELECT customer_id, customer_name, segment, region_name AS customer_region
    FROM dim_customer JOIN dim_region USING (region_id))"""

PRICED_ENTRIES = """(
    SELECT DISTINCT entry_id, received_at, sale_date, transaction_id, strftime(sale_date, '%Y%m%d')::BIGINT AS date_key,
           product_id, region_id, channel_id, customer_id, quantity, unit_price, unit_cost,
           (quantity * unit_price::DECIMAL(28,2))::DECIMAL(18,2) AS gross_revenue,
           round(gross_revenue::DECIMAL(28,2) * coalesce(discount_rate, 0), 2)::DECIMAL(18,2) AS discount_amt,
           (gross_revenue - discount_amt)::DECIMAL(18,2) AS net_revenue,
           (quantity * unit_cost::DECIMAL(28,2))::DECIMAL(18,2) AS total_cost,
           (net_revenue - total_cost)::DECIMAL(18,2) AS gross_profit
    FROM sales_feed JOIN dim_product USING (product_id)
    WHERE transaction_id IS NOT NULL AND sale_date IS NOT NULL AND region_id IS NOT NULL AND channel_id IS NOT NULL
      AND customer_id IS NOT NULL AND quantity IS NOT NULL)"""

LATEST_ENTRIES = f"""(
    SELECT * FROM {PRICED_ENTRIES}
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, entry_id DESC) = 1)"""


def cents(amount: str) -> str:
    """Return SQL that casts an amount to an exact decimal with two decimal places."""
    return f"({amount})::DECIMAL(28,2)"


def whole(amount: str) -> str:
    """Return SQL that rounds an amount to whole units."""
    return f"round({amount})::DECIMAL(28,0)"


def fraction(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that is null when the denominator is zero."""
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE)"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half away from zero to one decimal place, using integer arithmetic."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    return f"(sign({dividend}) * sign({divisor}) * ((abs({dividend}) * 2000 + abs({divisor})) // (2 * abs({divisor}))) / 10)"


def revenue_for_year(year: int) -> str:
    """Return SQL for a year's total net revenue, or 0 if the year has no sales."""
    return cents(f"coalesce(sum(net_revenue) FILTER (year = {year}), 0)")
