"""Monetary arithmetic that is deterministic regardless of partitioning.

Amounts are doubles, and floating-point sums depend on the order of their terms unless those are
whole numbers. Amounts are therefore summed in cents, which is exact for totals of up to 90 trillion
and several times faster than decimals. Larger totals and fractional cents are not rejected or
rounded; they fall back to ordinary floating-point precision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount_col: str) -> Column:
    """Convert an amount to cents, removing the floating-point error from multiplying by 100."""
    amount = F.col(amount_col)
    cents = amount * 100
    rounded_cents = F.rint(cents)
    return F.when(rounded_cents / 100 == amount, rounded_cents).otherwise(cents)


def size(amount_col: str = "amount") -> Column:
    """Return the absolute value of an amount in cents."""
    return F.abs(to_cents(amount_col))


def spend(amount_col: str = "amount") -> Column:
    """Return the absolute value in cents if the amount is negative, otherwise null."""
    return F.when(F.col(amount_col) < 0, -to_cents(amount_col))


def income_cents(amount_col: str = "amount") -> Column:
    """Return the amount in cents if it is positive, otherwise null."""
    return F.when(F.col(amount_col) > 0, to_cents(amount_col))


def to_amount(cents: Column | str) -> Column:
    """Convert a total in cents to currency units, treating null as 0."""
    return F.coalesce(cents, F.lit(0.0)) / 100


def to_rounded_amount(cents: Column | str) -> Column:
    """Round to whole cents, then convert with `to_amount`."""
    return to_amount(F.round(cents))


def total(cents: Column | str) -> Column:
    """Sum a column of cents and convert to currency units, returning 0 if there are no values."""
    return to_amount(F.sum(cents))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since sources use both to represent a missing number."""
    return F.when(~F.isnan(value), value)
