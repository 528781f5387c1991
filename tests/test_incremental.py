"""Incremental file loading: every file once, across restarts; wrong layouts refused whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.session import new_run_dir
from cardledger.sources import incremental
from cardledger.sources import tables as src

from .compare import same_rows


def test_each_file_loaded_exactly_once(spark, odd):
    folder = new_run_dir(spark, "incremental_test")
    landing, table, refused, checkpoint = (f"{folder}/{p}" for p in ("landing", "table", "refused", "checkpoint"))
    layout = schemas.plain(schemas.TRANSACTIONS)
    txns = src.transactions(spark, odd)
    batch = src.read_table(spark, odd, "txn_batch")
    parts = txns.randomSplit([0.3, 0.3, 0.4], seed=5)
    wrong = txns.withColumn("amount", F.col("amount").cast("string"))
    deliveries = [[parts[0]], [parts[1], wrong], [], [parts[2], batch]]
    for arrivals in deliveries:
        for arrival in arrivals:
            arrival.coalesce(1).write.mode("append").parquet(landing)
        result = incremental.load_new_files(spark, landing, layout, table, refused, checkpoint, max_files_per_trigger=1)
    expected = txns.unionByName(batch)
    assert result.count() == expected.count()
    assert same_rows(result.collect(), expected.collect())
    assert spark.read.parquet(refused).count() == 1


def test_rerun_without_new_files_changes_nothing(spark, odd):
    folder = new_run_dir(spark, "incremental_rerun")
    landing, table, refused, checkpoint = (f"{folder}/{p}" for p in ("landing", "table", "refused", "checkpoint"))
    layout = schemas.plain(schemas.TRANSACTIONS)
    src.transactions(spark, odd).repartition(2).write.parquet(landing)
    first = incremental.load_new_files(spark, landing, layout, table, refused, checkpoint).count()
    again = incremental.load_new_files(spark, landing, layout, table, refused, checkpoint).count()
    assert first == again == src.transactions(spark, odd).count()
