"""Referring to columns by name, whatever characters the names hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """The name in back quotes, so that a dot in it does not mean a field."""
    return "`" + name.replace("`", "``") + "`"


def all_columns(df: DataFrame) -> list[Column]:
    """Every column of ``df``, in order."""
    return [F.col(quoted(name)) for name in df.columns]
