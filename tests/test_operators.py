"""Reusable operators on small hand-built tables, including one key that holds most rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardledger.operators import integrity, ordered, topn


def test_flag_unknown_keeps_every_row_with_a_hot_key(spark):
    rows = [(i, "hot") for i in range(60)] + [(60, "cold"), (61, None), (62, "ghost"), (63, "ghost")]
    child = spark.createDataFrame(rows, "id int, parent string")
    parents = spark.createDataFrame([("hot",), ("cold",), ("cold",)], "key string")
    references = {"parent": (parents, "key")}
    flagged = integrity.flag_unknown(child, references, {"parent": "unknown"})
    got = {r.id: r.unknown for r in flagged.collect()}
    assert len(got) == 64 and flagged.count() == 64
    assert [i for i, bad in got.items() if bad] == [62, 63]
    assert [tuple(r) for r in integrity.orphan_references(child, references).collect()] == [("parent", "ghost")]


def test_key_counts_report_null_and_repeated_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    got = {(r.key, r.rows) for r in integrity.key_counts(df, "k").collect()}
    assert got == {("a", 2), (None, 1)}


def test_latest_n_per_key_ranks_within_each_key(spark):
    rows = [("hot", i) for i in range(50)] + [("cold", 1), (None, 5), (None, 7)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = {(r.k, r.position, r.v) for r in topn.latest_n_per_key(df, "k", [F.desc("v")], 2).collect()}
    assert got == {("hot", 1, 49), ("hot", 2, 48), ("cold", 1, 1), (None, 1, 7), (None, 2, 5)}
    with pytest.raises(ValueError):
        topn.latest_n_per_key(df, "k", [F.desc("v")], 0)


def test_rank_and_previous_row_across_ranges(spark):
    """One key holds nearly all rows and spans many ranges; neighbours at their borders are still compared."""
    rows = [("hot", i * 7 % 400, f"v{i}") for i in range(400)] + [("cold", 1, "a"), ("cold", 0, "b"), ("zero", 5, None)]
    df = spark.createDataFrame(rows, "k string, at int, `v.x` string").withColumnRenamed("v.x", "v").repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert ordered.write_in_ranges(df, [F.col("k"), F.col("at")]).select("_range").distinct().count() > 4
        got = {(r.k, r.at): (r.previous.at, r.previous.v) if r.previous else None for r in ordered.with_previous(df, "k", ["at"], ["at", "v"]).collect()}
        totals = {r.v: tuple(r.before) for r in ordered.with_totals_before(df.withColumn("one", F.lit(1)), [F.col("k"), F.col("at")], ["one", "at"]).collect()}
        ranks = [r.at for r in ordered.with_rank(df.where("k = 'hot'"), [F.desc("at")]).orderBy("rank").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    in_order = sorted(rows, key=lambda r: r[:2])
    assert totals == {r[2]: (i, sum(at for _, at, _ in in_order[:i])) for i, r in enumerate(in_order)}
    want, before = {}, None
    for k, at, v in in_order:
        want[k, at] = before[1:] if before and before[0] == k else None
        before = (k, at, v)
    assert got == want and ranks == list(range(399, -1, -1))
