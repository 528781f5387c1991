"""A description of every column: how full it is, how many different values it holds, and between which bounds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.operators.columns import quoted
from cardledger.operators.integrity import union_all

#: 2 to this power registers estimate distinct values with a standard error of 0.8 %.
SKETCH_SIZE = 14


def _described(name: str, kind: T.DataType) -> Column:
    value, is_text = F.col(quoted(name)), isinstance(kind, T.StringType)
    # The sketch passes over empty texts, so every value gets a character in front.
    text = F.concat(F.lit("="), value.cast("string"))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("nulls"),
        (F.count_if(F.trim(value) == "") if is_text else F.lit(0).cast("long")).alias("blanks"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(text, F.lit(SKETCH_SIZE))), F.lit(0).cast("long")).alias("distinct_values"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
        (F.max(F.length(value)) if is_text else F.lit(None).cast("int")).alias("longest"),
    )


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column.  Every table is read once, and each task sends one row of totals.

    ``distinct_values`` is estimated.  ``blanks`` (texts of spaces only) and ``longest`` (characters) are about texts.
    """
    parts = []
    for name, table in tables.items():
        described = table.agg(F.array(*(_described(f.name, f.dataType) for f in table.schema)).alias("columns"))
        parts.append(described.select(F.lit(name).alias("table_name"), F.explode("columns").alias("c")).select("table_name", "c.*"))
    return union_all(parts)
