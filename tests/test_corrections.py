"""Row and column corrections leave everything they should not touch unchanged."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators import corrections
from cardledger.sources import tables as src

from . import fixture
from .compare import same_rows


def test_insert_rows_fills_missing_columns_with_nulls(spark):
    table = fixture.payments(spark)
    rows = spark.createDataFrame(
        [("108B1D1D-5B23-A76C-55EF-C568E49A99DD", "CcU-9999", "b-9999", 9999, "829.999", "-117.999", "111.11", 0)],
        "id string, card_id string, business_id string, user_id int, lat string, longitude string, amount string, declined int",
    )
    out = corrections.insert_rows(table, rows)
    assert out.schema == table.schema
    added = out.where(F.col("id").startswith("108B")).first()
    assert added.amount == Decimal("111.11") and added.timestamp is None and added.product_ids is None
    assert out.count() == table.count() + 1


def test_insert_rows_rejects_unknown_columns(spark):
    rows = spark.createDataFrame([("x", 1)], "id string, colour int")
    with pytest.raises(ValueError):
        corrections.insert_rows(fixture.payments(spark), rows)


def test_update_where_changes_one_cell(spark):
    cards = fixture.cards(spark)
    out = corrections.update_where(cards, F.col("id") == "c3", "iban", "TR323456312213576817699999")
    changed = {r.id: r.iban for r in out.collect()}
    assert changed["c3"] == "TR323456312213576817699999"
    assert same_rows(out.where("id <> 'c3'").collect(), cards.where("id <> 'c3'").collect())
    assert out.columns == cards.columns


def test_update_where_without_match_is_identity(spark):
    cards = fixture.cards(spark)
    out = corrections.update_where(cards, F.col("id") == "missing", "iban", "X")
    assert same_rows(out.collect(), cards.collect())


def test_delete_where_keeps_null_predicates(spark):
    rows = fixture.PAYMENTS + [("t9", "c5", None, fixture.ts("2024-03-15 10:00:00"), Decimal("5.00"), 0, "12", 3)]
    table = fixture.payments(spark, rows)
    out = corrections.delete_where(table, F.col("business_id") == "b-1")
    assert sorted(r.id for r in out.collect()) == ["t2", "t3", "t5", "t6", "t8", "t9"]


def test_delete_where_removes_all_copies_of_an_id(spark, sf001):
    txns = src.transactions(spark, sf001)
    repeated = txns.groupBy("id").count().where("count > 1").first().id
    out = corrections.delete_where(txns, F.col("id") == repeated)
    assert out.where(F.col("id") == repeated).count() == 0
    assert out.count() == txns.count() - txns.where(F.col("id") == repeated).count()


def test_drop_column_keeps_rows_and_order(spark):
    cards = fixture.cards(spark)
    out = corrections.drop_column(cards, "pan")
    assert out.columns == [c for c in cards.columns if c != "pan"]
    assert out.count() == cards.count()
    with pytest.raises(ValueError):
        corrections.drop_column(cards, "card_number")


def test_upsert_replaces_every_copy_and_adds_new_ids(spark):
    table = fixture.payments(spark, fixture.PAYMENTS + [fixture.PAYMENTS[0]])
    batch_rows = [
        ("t1", "c1", "b-1", fixture.ts("2024-03-10 09:00:00"), Decimal("101.00"), 1, "1", 1),
        ("t1", "c1", "b-1", fixture.ts("2024-03-10 09:00:00"), Decimal("101.00"), 1, "1", 1),
        ("t10", "c2", "b-2", fixture.ts("2024-03-20 09:00:00"), Decimal("7.00"), 0, "2", 1),
    ]
    out = corrections.upsert_by_key(table, fixture.payments(spark, batch_rows))
    got = out.collect()
    assert len([r for r in got if r.id == "t1"]) == 1
    assert [r.amount for r in got if r.id == "t1"] == [Decimal("101.00")]
    assert {r.id for r in got} == {f"t{i}" for i in range(1, 9)} | {"t10"}
    assert len(got) == 9


def test_latest_iban_fix_wins_and_is_normalised(spark):
    cards = fixture.cards(spark)
    fixes = spark.createDataFrame(
        [
            (1, "c1", "tr11 2222", dt.datetime(2024, 1, 1)),
            (2, "c1", "tr33 4444", dt.datetime(2024, 2, 1)),
            (3, "c1", "tr55 6666", dt.datetime(2024, 2, 1)),
            (4, "c1", None, dt.datetime(2024, 3, 1)),
            (5, "zz", "TR0", dt.datetime(2024, 3, 1)),
        ],
        schemas.CARD_FIXES,
    )
    fixed, unmatched = corrections.apply_iban_fixes(cards, fixes)
    ibans = {r.id: r.iban for r in fixed.collect()}
    assert ibans["c1"] == "TR556666"
    assert ibans["c2"] == "IB2"
    assert [r.fix_id for r in unmatched.collect()] == [5]
    assert fixed.columns == cards.columns


def test_deletions_act_once_and_respect_case(spark):
    table = fixture.payments(spark, fixture.PAYMENTS + [fixture.PAYMENTS[1]])
    requests = spark.createDataFrame(
        [(1, "t2", "r", dt.datetime(2024, 4, 1)), (2, "t2", "r", dt.datetime(2024, 4, 2)), (3, "T3", "r", dt.datetime(2024, 4, 3))],
        schemas.TXN_DELETIONS,
    )
    kept, unmatched = corrections.remove_listed(table, requests)
    assert sorted(r.id for r in kept.collect()) == ["t1", "t3", "t4", "t5", "t6", "t7", "t8"]
    assert [r.txn_id for r in unmatched.collect()] == ["T3"]


def test_dedupe_keeps_conflicting_versions(spark):
    conflicting = ("t1", "c1", "b-1", fixture.ts("2024-03-10 09:00:00"), Decimal("999.00"), 1, "1, 2", 1)
    table = fixture.payments(spark, fixture.PAYMENTS + [fixture.PAYMENTS[0], conflicting])
    out = corrections.dedupe_rows(table)
    assert out.count() == 9
