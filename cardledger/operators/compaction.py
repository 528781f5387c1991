"""Rewriting a table of many small files as few files, arranged by month.

The new table has one folder per calendar month (and one for rows without a
time), so a reader that asks for a month opens only that month's files.  Every file
is one task's output: rows are dealt by their place in the old files, so neither a busy
month nor a row delivered many times makes one file larger than the others.

How many files a month needs follows from the size of its rows once written.  A
first guess from the old files sets their number, the written files are measured, and months
whose files came out too large or too small are written again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.columns import all_columns

#: The folder column of the new table: a row's month as ``yyyy-MM``.
MONTH = "stored_month"
#: The size aimed at, as a share of ``max_file_mb``; halfway between half of it and twice of it.
AIM = 1.4
#: Times that a month is written before giving up.
ATTEMPTS = 5


def _month(time: str) -> Column:
    return F.date_format(F.col(time), "yyyy-MM")


def row_digests(df: DataFrame, month: Column) -> dict[str | None, tuple]:
    """Rows of each month and two sums of row hashes, alike for tables that hold the same rows equally often."""
    columns = all_columns(df)
    nulls = [c.isNull() for c in columns]
    hashes = (F.xxhash64(*columns, *nulls), F.xxhash64(F.lit(1), *nulls, *reversed(columns)))
    sums = [F.sum(h.cast("decimal(38,0)")).alias(f"sum{i}") for i, h in enumerate(hashes)]
    counted = df.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("rows"), *sums)
    return {r["month"]: (r["rows"], r["sum0"], r["sum1"]) for r in counted.collect()}


def file_sizes(spark: SparkSession, path: str) -> dict[str | None, list[int]]:
    """Bytes of each file of a compacted table, by month."""
    files = spark.read.parquet(path).groupBy(F.col(MONTH).cast("string").alias("month"), "_metadata.file_path").agg(F.max("_metadata.file_size").alias("size"))
    return {r["month"]: r["sizes"] for r in files.groupBy("month").agg(F.sort_array(F.collect_list("size")).alias("sizes")).collect()}


def well_sized(sizes: list[int], max_bytes: float) -> bool:
    """No file over twice ``max_bytes``, and no two that fit together into one of ``max_bytes``."""
    return sizes[-1] <= 2 * max_bytes and (len(sizes) == 1 or sizes[0] + sizes[1] >= max_bytes)


def _write_months(old: DataFrame, time: str, files: dict[str | None, int], path: str) -> None:
    """Write the months of ``files``, each as that many files, in place of what ``path`` holds of them."""
    months = list(files)
    first = [sum(files[m] for m in months[:i]) for i in range(len(months))]
    layout = old.sparkSession.createDataFrame(
        [(m, at, files[m]) for m, at in zip(months, first, strict=True)], "month string, first int, files int"
    )
    row = F.struct(*all_columns(old)).alias("row")
    placed = old.select(row, _month(time).alias("month"), F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")).alias("old")
    dealt = placed.join(F.broadcast(layout).alias("layout"), F.col("old.month").eqNullSafe(F.col("layout.month")))
    dealt = dealt.select("row", F.col("old.month").alias(MONTH), (F.col("first") + F.pmod("place", "files")).cast("int").alias("file"))
    in_files = dealt.repartitionById(sum(files.values()), "file").select("row.*", MONTH).sortWithinPartitions(MONTH, time)
    in_files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)


def compact_by_month(spark: SparkSession, old_path: str, new_path: str, time: str = "timestamp", max_file_mb: float = 128) -> DataFrame:
    """Write the Parquet table at ``old_path`` anew to the unused folder ``new_path``; return its months.

    One row per month with rows: ``month`` (its first day; NULL for rows without ``time``), ``rows`` and
    ``files``.  The new table has all rows and values of the old one and the folder column
    ``stored_month``.  No file is larger than twice ``max_file_mb``, and no two files of a month
    together are smaller than ``max_file_mb``.

    The old table is only read, so its readers go on undisturbed.  Change over to the new one
    after this returns: before that, the rows of both are compared, and a difference raises an error.
    An empty table gives no months and writes nothing.  A compacted table can be compacted again.
    """
    schema = "month date, rows long, files long"
    old, max_bytes = spark.read.parquet(old_path).drop(MONTH), max_file_mb * 1024 * 1024
    new_folder = spark._jvm.org.apache.hadoop.fs.Path(new_path)
    if new_folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(new_folder):
        raise ValueError(f"{new_path} exists already")
    before = row_digests(old, _month(time))
    if not before:
        return spark.createDataFrame([], schema)
    per_file = old.groupBy("_metadata.file_path").agg(F.max("_metadata.file_size").alias("size"))
    row_bytes = per_file.agg(F.sum("size")).first()[0] / sum(rows for rows, *_ in before.values())
    bytes_of = {month: rows * row_bytes for month, (rows, *_) in before.items()}
    for _ in range(ATTEMPTS):
        _write_months(old, time, {m: max(1, math.ceil(size / (AIM * max_bytes))) for m, size in bytes_of.items()}, new_path)
        sizes = file_sizes(spark, new_path)
        bytes_of = {m: sum(found) for m, found in sizes.items() if not well_sized(found, max_bytes)}
        if not bytes_of:
            break
    else:
        raise ValueError(f"no number of files of {max_file_mb} MB suits the months {sorted(map(str, bytes_of))}")
    if row_digests(spark.read.parquet(new_path).drop(MONTH), _month(time)) != before:
        raise ValueError(f"the rows of {new_path} differ from those of {old_path}")
    rows = [(month, before[month][0], len(found)) for month, found in sizes.items()]
    return spark.createDataFrame(rows, "month string, rows long, files long").withColumn("month", F.to_date("month", "yyyy-MM"))
