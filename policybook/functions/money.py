"""Exact commission arithmetic.

A commission rate is a whole percent.  Dividing the integer by 100 would produce a
double, so the rate is multiplied by the decimal 0.01 instead: the product of a
decimal(12,2) amount and a whole percent is exact at four decimal places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from policybook.schema import COMMISSION_TYPE, TOTAL_AMOUNT_TYPE, TOTAL_COMMISSION_TYPE


def commission(rate: Column | str, amount: Column | str) -> Column:
    """``rate`` percent of ``amount``, exact, as decimal(26,4)."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    amount = F.col(amount) if isinstance(amount, str) else amount
    return (rate.cast("decimal(10,0)") * amount * F.lit(Decimal("0.01"))).cast(COMMISSION_TYPE)


def total_commission(c: Column | str) -> Column:
    """Exact sum of commissions as decimal(36,4)."""
    return F.sum(c).cast(TOTAL_COMMISSION_TYPE)


def total_amount(c: Column | str) -> Column:
    """Exact sum of amounts as decimal(22,2)."""
    return F.sum(c).cast(TOTAL_AMOUNT_TYPE)
