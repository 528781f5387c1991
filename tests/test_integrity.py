"""Key, reference and length checks, the batch gate, quarantine and the cards dimension."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.plans import integrity, star_schema
from cardledger.plans.integrity import StarTables
from cardledger.session import new_run_dir

from . import fixture


def star(spark, users=None, companies=None, cards=None, payments=None):
    return StarTables(
        users=users or fixture.users(spark),
        companies=companies or fixture.companies(spark),
        credit_cards=cards or fixture.cards(spark),
        transactions=payments or fixture.payments(spark),
        products=fixture.products(spark),
    )


def test_clean_fixture_has_no_violations(spark):
    tables = star(spark)
    assert integrity.primary_key_violations(tables).count() == 0
    assert integrity.foreign_key_violations(tables).count() == 0
    assert integrity.length_violations(tables).count() == 0


def test_user_in_both_files_is_a_key_violation(spark):
    users = fixture.users(spark)
    both = users.unionByName(users.where("id = 1"))
    got = [(r.table_name, r.key_value, r.rows) for r in integrity.primary_key_violations(star(spark, users=both)).collect()]
    assert got == [("users", "1", 2)]


def test_null_key_is_reported_once(spark):
    cards = fixture.cards(spark).unionByName(fixture.cards(spark).where("id = 'c1'").withColumn("id", F.lit(None).cast("string")))
    got = [(r.table_name, r.key_value, r.rows) for r in integrity.primary_key_violations(star(spark, cards=cards)).collect()]
    assert got == [("credit_cards", None, 1)]


def test_unknown_company_is_a_reference_violation_but_null_is_not(spark):
    rows = fixture.PAYMENTS + [
        ("t9", "c5", "B-1", fixture.ts("2024-03-15 10:00:00"), Decimal("5.00"), 0, "12", 3),
        ("t10", "c5", None, fixture.ts("2024-03-15 10:00:00"), Decimal("5.00"), 0, "12", 3),
    ]
    got = [tuple(r) for r in integrity.foreign_key_violations(star(spark, payments=fixture.payments(spark, rows))).collect()]
    assert got == [("card_txns", "t9", "business_id", "B-1")]


def test_long_company_id_is_a_length_violation(spark):
    companies = fixture.companies(spark).unionByName(
        fixture.companies(spark).where("company_id = 'b-5'").withColumn("company_id", F.lit("b-12345678X"))
    )
    got = [tuple(r) for r in integrity.length_violations(star(spark, companies=companies)).collect()]
    assert got == [("companies", "b-12345678X", "company_id", 11, 10)]


def test_length_counts_characters_not_bytes(spark):
    companies = fixture.companies(spark).withColumn(
        "company_name", F.when(F.col("company_id") == "b-1", F.lit("é" * 50)).otherwise(F.col("company_name"))
    )
    assert integrity.length_violations(star(spark, companies=companies)).count() == 0


def test_checked_append_refuses_whole_batch(spark):
    folder = new_run_dir(spark, "checked_append_test")
    fixture.payments(spark).write.parquet(f"{folder}/table")
    batch = fixture.payments(spark, [
        ("108B1D1D-5B23-A76C-55EF-C568E49A99DD", "c1", "b-9999", fixture.ts("2024-04-01 10:00:00"), Decimal("111.11"), 0, None, 1),
        ("t20", "c1", "b-1", fixture.ts("2024-04-01 10:00:00"), Decimal("1.00"), 0, None, 1),
    ])
    accepted, report = star_schema.checked_append(
        batch, f"{folder}/table", fixture.companies(spark), fixture.cards(spark), fixture.users(spark), f"{folder}/report"
    )
    assert not accepted
    assert [tuple(r) for r in report.collect()] == [("unknown_company", "108B1D1D-5B23-A76C-55EF-C568E49A99DD")]
    assert spark.read.parquet(f"{folder}/table").count() == 8


def test_checked_append_accepts_clean_batch(spark):
    folder = new_run_dir(spark, "checked_append_test")
    fixture.payments(spark).write.parquet(f"{folder}/table")
    batch = fixture.payments(spark, [("t20", "c1", "b-1", fixture.ts("2024-04-01 10:00:00"), Decimal("1.00"), 0, None, 1)])
    accepted, report = star_schema.checked_append(
        batch, f"{folder}/table", fixture.companies(spark), fixture.cards(spark), fixture.users(spark), f"{folder}/report"
    )
    assert accepted and report.count() == 0
    assert spark.read.parquet(f"{folder}/table").count() == 9


def test_checked_append_finds_repeated_and_existing_ids(spark):
    folder = new_run_dir(spark, "checked_append_test")
    fixture.payments(spark).write.parquet(f"{folder}/table")
    row = ("t1", "c1", "b-1", fixture.ts("2024-04-01 10:00:00"), Decimal("1.00"), 0, None, 1)
    accepted, report = star_schema.checked_append(
        fixture.payments(spark, [row, row]), f"{folder}/table", fixture.companies(spark), fixture.cards(spark),
        fixture.users(spark), f"{folder}/report",
    )
    assert not accepted
    assert {tuple(r) for r in report.collect()} == {("repeated_id", "t1"), ("existing_id", "t1")}


def test_quarantine_reasons_are_sorted_labels(spark):
    rows = fixture.PAYMENTS + [
        ("t1", "zz", "b-1", fixture.ts("2024-03-15 10:00:00"), Decimal("5.00"), 0, "1" * 71, 77),
    ]
    verdicts = integrity.quarantine_bad_transactions(
        fixture.payments(spark, rows), fixture.companies(spark), fixture.cards(spark), fixture.users(spark)
    ).collect()
    assert len(verdicts) == 9
    bad = [r for r in verdicts if r.card_id == "zz"][0]
    assert bad.reasons == ["duplicate_id", "too_long", "unknown_card", "unknown_user"] and bad.quarantined
    clean = [r for r in verdicts if r.id == "t2"][0]
    assert clean.reasons == [] and not clean.quarantined


def test_card_dimension_written_only_when_clean(spark):
    folder = new_run_dir(spark, "dimension_test")
    found = star_schema.add_card_dimension(spark, fixture.cards(spark), fixture.payments(spark), f"{folder}/cards")
    assert found.count() == 0
    written = spark.read.parquet(f"{folder}/cards").schema
    assert [(f.name, f.dataType) for f in written] == [(f.name, f.dataType) for f in schemas.CREDIT_CARDS]
    orphan = fixture.payments(spark, fixture.PAYMENTS + [("t9", "c99", "b-1", fixture.ts("2024-03-15 10:00:00"), Decimal("5.00"), 0, None, 1)])
    found = star_schema.add_card_dimension(spark, fixture.cards(spark), orphan, f"{folder}/cards2")
    assert [tuple(r) for r in found.collect()] == [("reference", "t9", "card_id")]
