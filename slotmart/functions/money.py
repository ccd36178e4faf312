"""Exact money arithmetic and rounding.

Money is DECIMAL, never double. Averages are computed from integer sums and
counts and rounded half up with integer arithmetic, so a mean such as 201/200
rounds to 1.01 exactly, whatever the count.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotmart.schemas import MONEY_MAX

COMMISSION_RATE = Decimal("0.10")


def exact_mean(total: Column, count: Column, places: int) -> Column:
    """Mean of non-negative integers, ``total / count``, rounded half up.

    NULL when ``count`` is 0. Returns DECIMAL(38, places).
    """
    k = 10**places
    twice = total.cast("decimal(38,0)") * F.lit(2 * k) + count
    # Whole-number division: a decimal quotient would be rounded before it is cut.
    whole = F.when(count > 0, F.call_function("div", twice, count.cast("decimal(20,0)") * F.lit(2)))
    return (whole.cast("decimal(38,0)") / F.lit(k)).cast(f"decimal(38,{places})")


def commission_of(total_sales: Column) -> Column:
    """Ten per cent of the sales, rounded half up to cents."""
    return F.round(total_sales * F.lit(COMMISSION_RATE), 2)


def fits_money(amount: Column, max_value: str = MONEY_MAX) -> Column:
    """True when the amount fits a DECIMAL(10,2) column (or the given maximum)."""
    return amount <= F.lit(Decimal(max_value))


def money_text(amount: Column) -> Column:
    """The amount written with two decimals and no grouping, e.g. ``0.00``."""
    return amount.cast("decimal(38,2)").cast("string")
