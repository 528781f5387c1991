"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows(records) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in records]


def same_rows(got, want) -> bool:
    return Counter(rows(got)) == Counter(rows(want))


def difference(got, want, limit: int = 5) -> str:
    g, w = Counter(rows(got)), Counter(rows(want))
    return f"unexpected {list((g - w).items())[:limit]}; missing {list((w - g).items())[:limit]}"
