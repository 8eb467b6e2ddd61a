"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"
REVENUE_TOTAL_TYPE = "decimal(38,4)"


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0, using a tinyint literal to avoid widening decimal types."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def sum_or_zero(amount: Column | str, data_type: str = MONEY_TOTAL_TYPE) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return null_to_zero(F.sum(amount)).cast(data_type)


def apply_discount(amount: Column, discount: Column | str) -> Column:
    """Apply a fractional discount without rounding. A null discount is treated as 0."""
    return amount * (1 - null_to_zero(discount))


def from_cents(cents: Column) -> Column:
    """Convert bigint cents to an amount with two decimal places."""
    return cents.cast("decimal(19,0)") * F.expr("0.01BD")


def double_to_decimal(value: Column, precision: int) -> Column:
    """Round a double's printed value to two decimal places; null if non-finite or out of range.

    Spark's cast round-trips every double through a string. Most stored amounts are already whole
    cents, so they take an arithmetic fast path instead.
    """
    data_type = f"decimal({precision},2)"
    cents = F.rint(value * 100)
    is_whole_cents = (F.abs(cents) < 10 ** min(precision, 15)) & (cents / 100 == value)
    exact_amount = from_cents(cents.cast("bigint")).cast(data_type)
    return F.when(is_whole_cents, exact_amount).otherwise(value.try_cast(data_type))
