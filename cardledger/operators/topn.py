"""The latest N rows of every key.

``row_number`` over a window filtered by a literal N lets Catalyst insert a
``WindowGroupLimit`` on both sides of the shuffle: every map task keeps only
its N best rows per key before exchanging them, so a key that owns a large
share of the table ships at most N rows per task instead of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_n_per_key(
    df: DataFrame, key: str, order: Sequence[Column], n: int, position: str = "position"
) -> DataFrame:
    """Rows ranked 1..n within ``key`` by ``order``, with the rank in ``position``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    window = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(position, F.row_number().over(window)).where(F.col(position) <= F.lit(n))
