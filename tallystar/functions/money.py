"""Exact arithmetic on monetary amounts. Arguments are column names or SQL expressions.

Amounts stay decimal until the last step, so results do not depend on Spark's aggregation order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sum_money(amount: str) -> Column:
    """Return the exact sum of a decimal(18,2) amount as decimal(28,2).

    Whole units and remaining cents are summed separately. Each fits a 64-bit accumulator, which Spark aggregates
    much faster than the wide decimal that a plain sum needs. Supports totals up to 9e18 units.
    """
    units = f"CAST({amount} AS BIGINT)"
    cents = f"CAST(({amount}) - CAST({units} AS DECIMAL(18,2)) AS DECIMAL(8,2))"
    return total(f"sum({units}) + sum({cents})")


def total(amount: str) -> Column:
    """Cast an amount to decimal(28,2), the type used for all reported totals."""
    return expr(f"CAST({amount} AS DECIMAL(28,2))")


def total_or_zero(amount: str) -> Column:
    """Cast an amount with `total`, replacing null with 0."""
    return total(f"coalesce({amount}, 0)")


def round_to_whole_units(amount: str) -> Column:
    """Round an amount to whole currency units, with ties rounded away from zero."""
    return expr(f"CAST(round({amount}, 0) AS DECIMAL(28,0))")


def ratio(numerator: str, denominator: str, otherwise: float | None = None) -> Column:
    """Return the unrounded ratio, or `otherwise` when the denominator is 0 or either operand is null."""
    # Adding zero normalizes the -0.0 that a negative denominator can produce to 0.0.
    quotient = (
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE)) + 0D"
    )
    return expr(
        quotient if otherwise is None else f"coalesce({quotient}, {float(otherwise)}D)"
    )


def growth_rate(value: str, base: str, otherwise: float | None = None) -> Column:
    """Return the change from `base` to `value` as a fraction of `base`. A negative base keeps its sign."""
    return ratio(f"({value}) - ({base})", base, otherwise)


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return a percentage rounded to one decimal place, ties away from zero, or null when the denominator is 0.

    The percentage is first truncated exactly to two decimal places. Dividing directly would cause double rounding,
    which could round up a value just below the midpoint.
    """
    scaled = f"({numerator}) * 10000"
    basis_points = (
        f"try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator})"
    )
    return expr(f"CAST(round({basis_points} / 100, 1) AS DOUBLE)")


def change_exceeds_threshold(value: str, base: str, threshold_pct: float) -> Column:
    """Check whether `value` differs from `base` by more than `threshold_pct` percent. False for a null or 0 base."""
    threshold = f"{Decimal(str(threshold_pct)):f}"
    return expr(
        f"coalesce(({base}) <> 0 AND abs(({value}) - ({base})) * 100 > abs({base}) * {threshold}, false)"
    )
