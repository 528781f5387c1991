"""Cases in which an almost right computation gives a wrong answer."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from cardledger import jobs
from cardledger.functions.coordinates import is_valid_coordinate
from cardledger.operators.sinks import write_table
from cardledger.plans import cards, quality
from cardledger.session import new_run_dir
from cardledger.sources import incremental

from . import fixture


def test_value_that_moves_between_columns_is_a_conflict(spark):
    rows = [("a", 5, None), ("a", None, 5), ("b", 1, None), ("b", 1, None), ("c", 1, 1), (None, 1, 2), (None, 2, 1)]
    found = quality.transaction_id_conflicts(spark.createDataFrame(rows, "id string, discount int, tax int"))
    assert {tuple(r) for r in found.collect()} == {("a", 2, 2), (None, 2, 2)}


def test_coordinate_followed_by_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("12.5",), ("12.5\n",), (" 90.0 ",), ("90.0\n",)], "lat string")
    assert [r[0] for r in rows.select(is_valid_coordinate("lat", 90)).collect()] == [True, False, True, False]


@pytest.mark.parametrize("name", ["day 1", "100% done", "a%20b"])
def test_files_of_any_name_are_loaded_once(spark, name):
    folder = new_run_dir(spark, "names")
    spark.range(3).write.parquet(f"{folder}/landing/{name}")
    schema = T.StructType([T.StructField("id", T.LongType())])
    for _ in range(2):
        loaded = incremental.load_new_files(spark, f"{folder}/landing/*", schema, f"{folder}/table", f"{folder}/refused", f"{folder}/checkpoint")
        assert loaded.count() == 3


def test_lookups_find_rows(spark):
    card = fixture.cards(spark).first()
    assert cards.card_iban_lookup(fixture.cards(spark), card.id).count() == 1


def test_quarantine_writes_two_tables(spark, data_root):
    verdicts = jobs.quarantine_bad_transactions(spark, f"{data_root}/sf0.001")
    folders = {f.rsplit("/", 2)[1] for f in verdicts.inputFiles()}
    assert folders == {"transactions", "quarantined"}
    passing = next(f for f in verdicts.inputFiles() if "/transactions/" in f)
    assert spark.read.parquet(passing).columns == spark.read.parquet(f"{data_root}/sf0.001/card_txns.parquet").columns


def test_written_tables_keep_repeated_rows(spark):
    rows = spark.createDataFrame([(1,), (1,)], "n int")
    assert write_table(rows, new_run_dir(spark, "repeats")).count() == 2
