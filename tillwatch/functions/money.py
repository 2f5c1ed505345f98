"""Exact monetary aggregates, and ratios that are safe for empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"


def total_amount(amount: Column | str = "transaction_amount") -> Column:
    """Return the exact sum of `amount`, ignoring nulls, or 0 if there are no values."""
    return F.zeroifnull(F.sum(amount)).cast(TOTAL_TYPE)


def fraud_amount(only: Column | None = None) -> Column:
    """Sum the amounts of fraud rows, optionally filtered by the `only` condition."""
    amount = F.expr("CASE WHEN label = 1 THEN transaction_amount END")
    return total_amount(amount if only is None else F.when(only, amount))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either value is null."""
    return F.zeroifnull(F.try_divide(numerator, denominator))


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide and round to an integer using half-even rounding; return null for a zero divisor.

    Rounding uses the remainder, because an already rounded quotient can look like an exact tie.
    """
    abs_dividend = F.abs(dividend).cast("decimal(36,2)")
    abs_divisor = F.nullifzero(F.abs(divisor))
    quotient = F.call_function("div", abs_dividend, abs_divisor)
    midpoint_diff = abs_dividend % abs_divisor * 2 - abs_divisor
    rounds_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 == 1))
    return (quotient + rounds_up.cast("long")) * (
        F.sign(dividend) * F.sign(divisor)
    ).cast("long")
