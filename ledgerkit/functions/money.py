"""Exact decimal arithmetic for money.

Stored amounts are ``decimal(23,8)`` and rates ``decimal(14,8)``.  Multiplying
the two gives an exact ``decimal(38,16)``; casting back to ``decimal(23,8)``
rounds half away from zero.  Sums must be cast back to ``decimal(23,8)``
before a multiplication, otherwise Spark shrinks the product's scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)


def money(c: Column) -> Column:
    """Cast to the stored money type (rounds half away from zero to 8 places)."""
    return c.cast(MONEY)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def unit_rate() -> Column:
    """The fallback rate 1, typed as a rate so products keep 16 decimals."""
    return F.lit(1).cast(RATE)


def to_roubles(amount: Column, rate: Column) -> Column:
    """amount x rate rounded to 8 places; a missing or NULL rate counts as 1."""
    return (amount.cast(MONEY) * F.coalesce(rate.cast(RATE), unit_rate())).cast(MONEY)


def or_zero(c: Column) -> Column:
    return F.coalesce(c.cast(MONEY), zero())


def round_half_away(c: Column, scale: int) -> Column:
    """Decimal rounding; Spark's ``round`` on decimals is half away from zero."""
    return F.round(c, scale)
