"""Exact money arithmetic.

Prices are decimal(12,4) and quantities decimal(10,0); their product is an
exact decimal(23,4).  Totals are summed exactly and rounded half away from
zero to cents once, at the end, into decimal(18,2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import MONEY


def line_amount(price="unit_price", quantity="quantity") -> Column:
    """Exact price x quantity of one line; null if either side is null."""
    return F.col(price) * F.col(quantity) if isinstance(price, str) else price * quantity


def round_money(value: Column) -> Column:
    """Round half away from zero to cents and type as decimal(18,2)."""
    return F.round(value, 2).cast(MONEY)


def money_sum(price="unit_price", quantity="quantity") -> Column:
    """Exact sum of price x quantity rounded once to cents; nulls add nothing."""
    return round_money(F.sum(line_amount(price, quantity)))


def unit_sum(quantity="quantity") -> Column:
    """Sum of whole quantities as a 64-bit integer; nulls add nothing."""
    return F.sum(F.col(quantity)).cast("bigint")
