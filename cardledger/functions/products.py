"""The comma-separated product list of a transaction.

A list such as ``'1, 11 ,2'`` names products by id.  Its tokens are the text
with every space character removed (tabs and other white space stay), split on
commas, empty tokens dropped; a token matches a product only when it equals the
product id exactly, so ``'1'`` never matches ``'11'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def product_tokens(product_ids: str | Column) -> Column:
    """Array of the list's tokens; NULL for a NULL list, empty for an empty one."""
    col = F.col(product_ids) if isinstance(product_ids, str) else product_ids
    parts = F.split(F.replace(col, F.lit(" "), F.lit("")), ",")
    return F.filter(parts, lambda token: token != F.lit(""))


def lists_product(product_ids: str | Column, product_id: str) -> Column:
    """True when the list names ``product_id`` as one of its tokens."""
    return F.coalesce(F.array_contains(product_tokens(product_ids), F.lit(product_id)), F.lit(False))
