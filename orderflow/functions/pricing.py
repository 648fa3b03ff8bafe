"""Sale pricing rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Discount rates: below the break point, and from the break point upwards.
DISCOUNT_BREAK = 2000
DISCOUNT_LOW_RATE = 0.10
DISCOUNT_HIGH_RATE = 0.20
# Spend tiers: above 2500 ExtraPrime, 1000 to 2500 inclusive Prime, else NonPrime.
EXTRA_PRIME_ABOVE = 2500
PRIME_FROM = 1000
TAX_AMOUNT = 200
SURCHARGE = 50


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tiered_discount(amount: str | Column) -> Column:
    """Discount of a sale: 10% below the break point, 20% from it upwards; null stays null."""
    a = _col(amount)
    return F.when(a < DISCOUNT_BREAK, a * DISCOUNT_LOW_RATE).otherwise(a * DISCOUNT_HIGH_RATE)


def spend_tier(amount: str | Column) -> Column:
    """Spend tier of a sale: ExtraPrime above 2500, Prime from 1000 to 2500, otherwise NonPrime."""
    a = _col(amount)
    return (
        F.when(a > EXTRA_PRIME_ABOVE, F.lit("ExtraPrime"))
        .when(a.between(PRIME_FROM, EXTRA_PRIME_ABOVE), F.lit("Prime"))
        .otherwise(F.lit("NonPrime"))
    )


def with_tax(amount: str | Column) -> Column:
    """Amount plus the flat tax."""
    return _col(amount) + TAX_AMOUNT


def plus_surcharge(amount: str | Column) -> Column:
    """Amount plus the flat surcharge."""
    return _col(amount) + SURCHARGE
