"""Exact money arithmetic on decimal columns.

Amounts are ``decimal(12,2)``.  Spark's ``avg`` of a decimal keeps six places,
and rounding that again to cents can add a cent, so means are computed as an
exact decimal division of the sum by the count and rounded half up once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.schemas import MONEY


def mean_to_cents(total: Column, count: Column) -> Column:
    """Round ``total / count`` half up to cents; NULL when ``count`` is 0.

    A sum of sums has a wider decimal type, whose quotient would keep fewer places
    and be rounded twice, so the total gets the width of a single sum again.
    """
    return F.round(F.try_divide(total.cast("decimal(22,2)"), count), 2).cast(MONEY)


def rounded_mean(amount: str | Column) -> Column:
    """Aggregate: exact mean of the non-NULL amounts, rounded half up to cents."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return mean_to_cents(F.sum(col), F.count(col))
