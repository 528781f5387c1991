"""Rows whose key is, or is not, in a list of keys, without moving the other rows.

A join with a list too long to broadcast shuffles the whole table, though most of its
rows are not listed.  Here the listed keys first set bits in a bitmap of bounded size, at
places given by their hash, and every task gets that bitmap.  A row without a bit is certainly
not listed and stays where it is; only the others meet the list in an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap: 8 MB at most, in parts of 4 kB.  A much longer list only makes more rows meet it.
BITS = 1 << 26


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS)) + 1


def _with_maybe(table: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """``table`` with ``__maybe``: false where ``key`` is certainly not among those of ``listed``."""
    place = _place(F.col(key).cast(table.schema[key].dataType))
    parts = listed.groupBy(F.bitmap_bucket_number(place).alias("__part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__bits"))
    bit = F.bitmap_bit_position(_place(F.col(key)))
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    maybe = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = table.withColumn("__part", F.bitmap_bucket_number(_place(F.col(key)))).join(F.broadcast(parts), "__part", "left")
    return marked.select(*(F.col(f"`{c}`") for c in table.columns), maybe.alias("__maybe"))


def maybe_listed(table: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """All rows of ``table`` whose ``key`` is in ``listed``, NULL included, and few others: to be joined with it."""
    return _with_maybe(table, listed, key).where("__maybe").drop("__maybe")


def only_listed(table: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` is in ``listed``; NULL is never."""
    return maybe_listed(table, listed, key).join(listed.select(key), key, "left_semi").select(table.columns)


def without_listed(table: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` is not in ``listed``; NULL never is."""
    marked = _with_maybe(table, listed, key)
    rest = marked.where("__maybe").join(listed.select(key), key, "left_anti")
    return marked.where("NOT __maybe").select(table.columns).unionByName(rest.select(table.columns))
