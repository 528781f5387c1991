"""Rows selected by a list of keys: exact, and without moving rows that are not listed."""

from __future__ import annotations

from cardledger.operators import listed


def test_few_unlisted_rows_meet_the_list(spark):
    table = spark.range(20_000).selectExpr("cast(id as string) AS id", "id % 7 AS value")
    keys = spark.range(0, 20_000, 100).selectExpr("cast(id as string) AS id")
    met = {r.id for r in listed.maybe_listed(table, keys, "id").collect()}
    assert {r.id for r in keys.collect()} <= met and len(met) < 220


def test_repeated_and_null_keys_are_kept_or_dropped_exactly(spark, monkeypatch):
    rows = [("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", None)]
    table = spark.createDataFrame(rows, "key string, value int")
    keys = spark.createDataFrame([("a",), ("a",), (None,), ("x",)], "key string")
    for bits in (listed.BITS, 2):  # with two bits, nearly all rows must meet the list
        monkeypatch.setattr(listed, "BITS", bits)
        assert sorted(map(tuple, listed.only_listed(table, keys, "key").collect())) == [("a", 1), ("a", 1)]
        assert {tuple(r) for r in listed.without_listed(table, keys, "key").collect()} == {("b", 2), (None, 3), ("c", None)}
        assert listed.without_listed(table, keys.limit(0), "key").count() == 5
        assert (None, 3) in {tuple(r) for r in listed.maybe_listed(table, keys, "key").collect()}
