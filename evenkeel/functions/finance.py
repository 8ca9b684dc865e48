"""Financial calculations. Amounts and limits are exact decimals; only ratios and shares are doubles.

The affordability rules reference the standard case columns by name: ``net_income``, ``basic_expense``,
``total_debt``, ``current_installment`` and ``capacity``.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from evenkeel.policy import BAND_LIMITS, BANDS
from evenkeel.schema import MONEY, MONEY_TOTAL


def sum_money(amount: Column | str) -> Column:
    """Aggregate ``amount`` into an exact sum, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def to_cents(amount: Column, precision: int = 18) -> Column:
    """Convert an amount to whole cents with at most ``precision`` digits."""
    return (amount * 100).cast(f"decimal({precision},0)")


def from_cents(cents: Column) -> Column:
    """Convert whole cents to a monetary amount."""
    return (cents * lit(Decimal("0.01"))).cast(MONEY)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, avoiding the intermediate rounding of decimal division."""
    return call_function("div", dividend, divisor)


def protected_income(floor: Column | Decimal) -> Column:
    """Return the income protected from creditors: the greater of the declared expense and ``floor``."""
    return greatest("basic_expense", lit(floor).cast(MONEY))


def payment_capacity(floor: Column | Decimal) -> Column:
    """Return net income minus protected income, clamped at zero. Current instalments are not subtracted."""
    return greatest(col("net_income") - protected_income(floor), lit(0)).cast(MONEY)


def income_burden() -> Column:
    """Return current instalments as an unrounded percentage of income. The result may exceed 100."""
    return try_divide(
        col("current_installment").cast("double") * 100,
        col("net_income").cast("double"),
    )


def is_within_burden_limit(installment: Column, limit_pct: int) -> Column:
    """Return whether ``installment`` is at most ``limit_pct`` per cent of income.

    Compares decimals to avoid floating-point error: with doubles, 256.04 / 1280.20 is just above 20%.
    """
    return installment * 100 <= col("net_income") * limit_pct


def burden_band() -> Column:
    """Return the lowest band whose upper limit the income burden does not exceed."""
    band_matches = [
        when(is_within_burden_limit(col("current_installment"), limit), band)
        for limit, band in zip(BAND_LIMITS, BANDS)
    ]
    return coalesce(*band_matches, lit(BANDS[-1]))


def proposal() -> Column:
    """Return a case's proposed monthly payment across all creditors: its capacity, capped at its total debt."""
    return least("capacity", "total_debt").cast(MONEY)


def allocation() -> Column:
    """Return the unrounded pro rata share of the proposal, weighted by ``balance`` over total debt."""
    weighted = proposal().cast("double") * col("balance").cast("double")
    return try_divide(weighted, col("total_debt").cast("double"))
