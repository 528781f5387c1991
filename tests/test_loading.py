"""Delimited files read back exactly, malformed lines fail, the star schema loads all or nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger import schemas
from cardledger.plans import star_schema
from cardledger.session import new_run_dir
from cardledger.sources import delimited
from cardledger.sources import tables as src

from . import fixture
from .compare import same_rows


@pytest.mark.parametrize("table,schema,sep", [
    ("credit_cards", schemas.CREDIT_CARDS, ","),
    ("card_txns", schemas.TRANSACTIONS, ";"),
    ("users_america", schemas.USERS, ","),
    ("products", schemas.PRODUCTS, ","),
])
def test_round_trip_is_exact(spark, odd, table, schema, sep):
    folder = new_run_dir(spark, "round_trip")
    original = src.read_table(spark, odd, table)
    delimited.write_delimited(original, f"{folder}/csv", sep=sep)
    loaded = delimited.load_delimited(spark, f"{folder}/csv", schema, f"{folder}/staged", sep=sep)
    assert loaded.columns == original.columns
    assert same_rows(loaded.collect(), original.collect())


def _write(path, text):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


@pytest.mark.parametrize("body", [
    '"id","user_id"\n"a","1"\n"b","2","3"\n',
    '"id","user_id"\n"a","1"\n"b"\n',
    '"id","user_id"\n"a","x1"\n',
])
def test_malformed_line_fails_the_load(spark, tmp_path, body):
    path = tmp_path / "bad.csv"
    _write(path, body)
    layout = T.StructType(schemas.CREDIT_CARDS.fields[:2])
    folder = new_run_dir(spark, "malformed")
    with pytest.raises(Exception):
        delimited.load_delimited(spark, str(path), layout, f"{folder}/staged")


def test_quoting_and_null_marks(spark, tmp_path):
    path = tmp_path / "ok.csv"
    _write(path, '"id","user_id"\n"","1"\n\\N,2\n" é ","\\N"\n"a""b;c,d","3"\n')
    layout = T.StructType(schemas.CREDIT_CARDS.fields[:2])
    got = [tuple(r) for r in delimited.read_delimited(spark, str(path), layout).collect()]
    assert got == [("", 1), (None, 2), (" é ", None), ('a"b;c,d', 3)]


def test_star_schema_refused_on_dirty_tables(spark, sf0001):
    folder = new_run_dir(spark, "star")
    files = {}
    for name, table, sep in [
        ("users_america", "users_america", ","), ("users_europe", "users_europe", ","), ("companies", "companies", ","),
        ("credit_cards", "credit_cards", ","), ("transactions", "card_txns", ";"), ("products", "products", ","),
    ]:
        delimited.write_delimited(src.read_table(spark, sf0001, table), f"{folder}/files/{name}", sep=sep)
        files[name] = f"{folder}/files/{name}"
    files["users"] = [files.pop("users_america"), files.pop("users_europe")]
    summary = {r.table_name: r for r in star_schema.build_star_schema(spark, files, f"{folder}/tables", f"{folder}/staging").collect()}
    assert set(summary) == {"users", "companies", "credit_cards", "transactions", "products"}
    assert summary["transactions"].rows_read == src.transactions(spark, sf0001).count()
    assert summary["users"].rows_read == src.users(spark, sf0001).count()
    assert summary["transactions"].reference_violations > 0
    assert not any(r.loaded for r in summary.values())
    assert not os.path.exists(f"{folder}/tables")


def test_windows_line_ends_leave_no_carriage_return(spark, tmp_path):
    path = tmp_path / "crlf.csv"
    path.write_bytes(b'"id","user_id"\r\n"a","1"\r\n"b","2"\r\n')
    layout = T.StructType(schemas.CREDIT_CARDS.fields[:2])
    got = [tuple(r) for r in delimited.read_delimited(spark, str(path), layout).collect()]
    assert got == [("a", 1), ("b", 2)]


def test_quoted_separator_and_newline_free_text(spark, tmp_path):
    path = tmp_path / "semi.csv"
    path.write_text('"id";"user_id"\n"x;y, z";"7"\n', encoding="utf-8")
    layout = T.StructType(schemas.CREDIT_CARDS.fields[:2])
    got = [tuple(r) for r in delimited.read_delimited(spark, str(path), layout, sep=";").collect()]
    assert got == [("x;y, z", 7)]


def test_valid_rows_of_dirty_tables_make_an_accepted_schema(spark, odd):
    """What is loaded from dirty tables passes the strict load, value by value."""
    folder = new_run_dir(spark, "valid_rows")
    sources = {"users": src.users(spark, odd), "companies": src.companies(spark, odd), "credit_cards": src.credit_cards(spark, odd)}
    sources |= {"transactions": src.transactions(spark, odd), "products": src.products(spark, odd)}
    refused = star_schema.load_valid_rows(sources, f"{folder}/valid", f"{folder}/refused").collect()
    files = {name: f"{folder}/files/{name}" for name in sources}
    for name in sources:
        loaded = spark.read.parquet(f"{folder}/valid/{name}")
        held = spark.read.parquet(f"{folder}/refused/{name}")
        assert loaded.unionByName(held.drop("reasons")).distinct().exceptAll(sources[name].distinct()).count() == 0
        assert held.count() + loaded.count() <= sources[name].count() and loaded.count() > 0
        assert held.select(held.columns[0]).distinct().count() == len([r for r in refused if r.table_name == name])
        delimited.write_delimited(loaded, files[name], sep=star_schema.SEPARATORS[name])
    summary = star_schema.build_star_schema(spark, files, f"{folder}/tables", f"{folder}/staging").collect()
    assert all(r.loaded for r in summary) and len(summary) == 5
    for name in sources:
        assert same_rows(spark.read.parquet(f"{folder}/tables/{name}").collect(), spark.read.parquet(f"{folder}/valid/{name}").collect())


def test_refusals_cascade_by_key(spark):
    """A company with too long a name takes its payments along; a card of two owners takes its own."""
    cards = fixture.cards(spark)
    long_name = F.when(F.col("company_id") == "b-4", F.lit("n" * 51)).otherwise(F.col("company_name"))
    sources = {
        "users": fixture.users(spark).unionByName(fixture.users(spark)),
        "companies": fixture.companies(spark).withColumn("company_name", long_name),
        "credit_cards": cards.unionByName(cards.where("id = 'c3'").withColumn("user_id", F.lit(1).cast("long"))),
        "transactions": fixture.payments(spark).withColumn("product_ids", F.when(F.col("id") == "t7", F.lit("1," * 40)).otherwise(F.col("product_ids"))),
        "products": fixture.products(spark),
    }
    folder = new_run_dir(spark, "cascade")
    got = {tuple(map(str, r)) for r in star_schema.load_valid_rows(sources, f"{folder}/valid", f"{folder}/refused").collect()}
    assert got == {
        ("companies", "b-4", "['too_long']"),
        ("credit_cards", "c3", "['conflicting_rows']"),
        ("transactions", "t2", "['missing_parent']"),
        ("transactions", "t3", "['missing_parent']"),
        ("transactions", "t6", "['missing_parent']"),
        ("transactions", "t7", "['missing_parent', 'too_long']"),
    }
    assert spark.read.parquet(f"{folder}/valid/users").count() == 3


def test_earlier_tables_take_the_new_layout(spark):
    companies = spark.createDataFrame([("b-1", "Acme", None)], "id string, company_name string, country string")
    cards = spark.createDataFrame([("c1", "IB1", "0123", None)], "id string, iban string, pin string, cvv string")
    payments = [("t1", "c1", "b-1", 7), ("t1", "c1", "b-1", 7), ("t2", None, "b-9", None)]
    payments = spark.createDataFrame(payments, "id string, credit_card_id string, company_id string, user_id long")
    earlier = {"companies": companies, "credit_cards": cards, "transactions": payments}
    moved = star_schema.migrate_earlier_tables(earlier, new_run_dir(spark, "earlier"))
    for name, table in moved.items():
        assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in schemas.STAR_TABLES[name]]
    assert [(r.company_id, r.company_name, r.phone) for r in moved["companies"].collect()] == [("b-1", "Acme", None)]
    assert [(r.id, r.pin, r.cvv) for r in moved["credit_cards"].collect()] == [("c1", 123, None)]
    kept = [(r.id, r.card_id, r.business_id, r.user_id, r.amount) for r in moved["transactions"].orderBy("id").collect()]
    assert kept == [("t1", "c1", "b-1", 7, None), ("t1", "c1", "b-1", 7, None), ("t2", None, "b-9", None, None)]
