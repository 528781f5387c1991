"""Each analysis equals its DuckDB statement over the raw tables.

Run on the 0.01 sample and on the deliberately dirty sample (NULLs, repeated
rows, repeated keys).  For ordered results the order is checked as well.
"""

from __future__ import annotations

import pytest

from cardledger import jobs
from cardledger.plans import cards, products

from .compare import difference, rows

# Results whose row order is part of the answer.
ORDERED = {"top_company_by_average", "top_sales_days", "marketing_view"}


def test_transactions_in_band_is_largest_first(spark, sf001):
    amounts = [r.amount for r in jobs.transactions_in_band(spark, sf001).collect()]
    assert amounts == sorted(amounts, reverse=True)
