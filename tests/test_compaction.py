"""Small files become few files by month; no row or value changes, and the old table stays."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from cardledger.operators import compaction

from .compare import same_rows

SCHEMA = "id string, timestamp timestamp_ntz, `a.b` double, note string"


def _rows() -> list[tuple]:
    """A busy month, a row delivered very often, months with one row, rows without time and NULLs in every column."""
    rows = [(f"t{i}", dt.datetime(2024, 3, 1 + i % 31, i % 24, 59, 59, 999999), i / 7, f"{i * 7919 % 10007:05d}" * 9) for i in range(6000)]
    rows += [("same", dt.datetime(2024, 4, 30, 23, 59, 59), 0.5, "repeated")] * 3000
    rows += [("a", dt.datetime(1999, 12, 31), None, None), ("b", dt.datetime(2024, 5, 1), -0.0, ""), ("c", None, 1.0, "no time")]
    return [*rows, ("c", None, 1.0, "no time"), (None, None, None, None)]


@pytest.fixture
def old(spark, tmp_path) -> str:
    spark.createDataFrame(_rows(), SCHEMA).repartition(4).write.option("maxRecordsPerFile", 500).parquet(f"{tmp_path}/old")
    return f"{tmp_path}/old"


def test_few_files_by_month(spark, old, tmp_path):
    files_before = sorted(glob.glob(f"{old}/*"))
    got = {r.month: (r.rows, r.files) for r in compaction.compact_by_month(spark, old, f"{tmp_path}/new", max_file_mb=0.05).collect()}
    march = dt.date(2024, 3, 1)
    assert {m: n for m, (n, _) in got.items()} == {march: 6000, dt.date(2024, 4, 1): 3000, dt.date(1999, 12, 1): 1, dt.date(2024, 5, 1): 1, None: 3}
    assert got[march][1] > 1 and all(files == 1 for month, (_, files) in got.items() if month != march)
    sizes = compaction.file_sizes(spark, f"{tmp_path}/new")
    for found in sizes.values():
        assert max(found) <= 2 * 0.05 * 2**20 and (len(found) == 1 or sum(sorted(found)[:2]) >= 0.05 * 2**20)
    new = spark.read.parquet(f"{tmp_path}/new")
    assert same_rows(new.drop(compaction.MONTH).collect(), _rows())
    per_file = new.groupBy("_metadata.file_path").agg(F.count_distinct(F.date_format("timestamp", "yyyy-MM")).alias("n"), F.count_if(F.col("timestamp").isNull()).alias("no_time"))
    assert all(r.n + (r.no_time > 0) == 1 for r in per_file.collect())
    assert sorted(glob.glob(f"{old}/*")) == files_before
    one_month = new.where(F.col(compaction.MONTH) == "2024-03")
    assert one_month.select("_metadata.file_path").distinct().count() == got[march][1]


def test_again_and_taken_folder(spark, old, tmp_path):
    compaction.compact_by_month(spark, old, f"{tmp_path}/new", max_file_mb=0.05)
    again = compaction.compact_by_month(spark, f"{tmp_path}/new", f"{tmp_path}/again")
    assert again.agg(F.sum("rows"), F.sum("files")).first() == (9005, 5)
    with pytest.raises(ValueError, match="exists"):
        compaction.compact_by_month(spark, old, f"{tmp_path}/new")


def test_difference_is_noticed(spark, old):
    rows, month = spark.read.parquet(old), F.date_format("timestamp", "yyyy-MM")
    changed = rows.withColumn("note", F.when(F.col("id") != "a", F.col("note")).otherwise("x"))
    assert compaction.row_digests(rows, month) != compaction.row_digests(changed, month)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/old")
    assert compaction.compact_by_month(spark, f"{tmp_path}/old", f"{tmp_path}/new").count() == 0
