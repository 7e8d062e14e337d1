"""Exact decimal arithmetic for amounts and ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import LINE_TOTAL, MONEY

# Maximum amount for a loaded order line: the largest value that fits decimal(10,2).
MAX_LINE_AMOUNT = Decimal("99999999.99")
_CENT = Decimal("0.01")


def line_total(
    quantity: str = "quantity_ordered", price: str = "product_price"
) -> Column:
    """Return quantity times price in a type wide enough to avoid overflow, or null if either is null."""
    return (F.col(quantity) * F.col(price)).cast(LINE_TOTAL)


def over_line_limit(amount: Column | str) -> Column:
    """Check whether an amount is too large to load, e.g. because a barcode was entered as the quantity."""
    return F.abs(amount) > MAX_LINE_AMOUNT


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two amounts or counts, rounding half away from zero to two decimal places.

    Returns null if either operand is null or the divisor is zero. Spark rounds a high-precision decimal quotient
    to six places, so 0.0049999 becomes 0.005 and then 0.01. This double rounding is detected by multiplying
    the result by the divisor, and then corrected.
    """
    dividend = dividend.cast(MONEY)
    divisor = divisor.cast(MONEY)
    rounded = F.try_divide(dividend, divisor).cast(MONEY)
    # Compare in half cents, because Spark compares decimals of this precision at a scale of 2.
    is_over_rounded = (F.abs(rounded) * 200 - 1) * F.abs(divisor) > F.abs(
        dividend
    ) * 200
    correction = F.when((dividend > 0) == (divisor > 0), -_CENT).otherwise(_CENT)
    return F.when(is_over_rounded, rounded + correction).otherwise(rounded)


def percent_of(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places."""
    return ratio(part.cast(MONEY) * 100, total)


def percent_change(value: Column, base: Column) -> Column:
    """Return the signed percentage change from `base` to `value`, rounded to two decimal places."""
    return percent_of(value - base, base)


def percent_above_mean(value: Column, total: Column, count: Column) -> Column:
    """Return the percentage by which `value` exceeds the unrounded mean `total / count`."""
    return percent_change(value.cast(MONEY) * count, total)
