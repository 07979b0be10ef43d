"""Exact decimal arithmetic for money. Casts to a smaller scale round half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from guildhall.schemas import AMOUNT, PRICE

# The platform's commission on every order.
COMMISSION_RATE = Decimal("0.10")


def amount_or_zero(value: Column | str) -> Column:
    """Cast a value to ``AMOUNT``, replacing null with 0."""
    return coalesce(value, lit(0)).cast(AMOUNT)


def total(prices: Column | str) -> Column:
    """Sum the non-null prices in a group, returning 0 if there are none."""
    return amount_or_zero(F.sum(prices))


def platform_income(revenue: Column | str) -> Column:
    """Return the platform's commission on ``revenue``, rounded to the cent."""
    return (amount_or_zero(revenue) * lit(COMMISSION_RATE)).cast(AMOUNT)


def mean_price(revenue: Column | str, priced_order_count: Column | str) -> Column:
    """Return revenue per priced order, rounded to the cent, or 0 if no order has a price."""
    mean = try_divide(amount_or_zero(revenue), priced_order_count)
    return coalesce(mean.cast(PRICE), lit(0).cast(PRICE))
