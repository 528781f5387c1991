"""The analyses on the hand-written fixture, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cardledger.plans import cards, products, sales

from cardledger.sources.tables import union_user_files

from . import fixture


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "t": fixture.payments(spark),
        "c": fixture.companies(spark),
        "cc": fixture.cards(spark),
        "u": fixture.users(spark),
        "p": fixture.products(spark),
    }


def test_frequent_users_strictly_more(tables):
    assert [r.id for r in sales.frequent_users(tables["t"], tables["u"], more_than=3).collect()] == [1]


def test_top_sales_days(tables):
    got = [(r.day, r.total_amount) for r in sales.top_sales_days(tables["t"]).collect()]
    assert got == [
        (dt.date(2024, 3, 13), Decimal("580.01")),
        (dt.date(2024, 3, 10), Decimal("100.00")),
        (dt.date(2024, 3, 14), Decimal("0.01")),
    ]


def test_transactions_in_band_on_chosen_days(tables):
    got = sales.transactions_in_band(tables["t"], tables["c"], dates=[dt.date(2024, 3, 11), dt.date(2024, 3, 13)]).collect()
    assert [(r.company_name, r.amount) for r in got] == [("Acme", Decimal("400.00")), ("Cirrus", Decimal("350.00"))]


def test_card_status_and_count(tables):
    got = {r.card_id: r.status for r in cards.card_status(tables["t"]).collect()}
    assert got == {"c1": "Inactive", "c2": "Active", "c3": "Active", "c4": "Active"}
    assert cards.active_card_count(cards.card_status(tables["t"])).first().active_cards == 3


def test_card_with_only_null_flags_is_inactive(spark):
    rows = fixture.replace(fixture.PAYMENTS, "t8", declined=None)
    got = {r.card_id: r.status for r in cards.card_status(fixture.payments(spark, rows)).collect()}
    assert got["c4"] == "Inactive"


def test_equal_timestamps_break_ties_by_id(spark):
    rows = fixture.replace(fixture.PAYMENTS, "t1", timestamp=fixture.ts("2024-03-11 09:00:00"))
    latest = cards.latest_per_card(fixture.payments(spark, rows)).where("card_id = 'c1'").orderBy("position").collect()
    assert [r.id for r in latest] == ["t4", "t3", "t2"]
    got = {r.card_id: r.status for r in cards.card_status(fixture.payments(spark, rows)).collect()}
    assert got["c1"] == "Inactive"


def test_bridge_table_pairs(tables):
    got = {(r.transaction_id, r.product_id) for r in products.transaction_products(tables["t"], tables["p"]).collect()}
    assert got == {("t1", "1"), ("t1", "2"), ("t2", "11"), ("t3", "1"), ("t5", "2"), ("t7", "2"), ("t8", "11")}


def test_product_sales_both_modes(tables):
    gated = [(r.product_id, r.times_sold) for r in products.product_sales(tables["p"], tables["t"]).collect()]
    assert gated == [("2", 3), ("1", 2), ("11", 2), ("12", 0)]
    approved = [(r.product_id, r.times_sold) for r in products.product_sales_approved(tables["p"], tables["t"]).collect()]
    assert approved == [("2", 3), ("1", 1), ("11", 0), ("12", 0)]


def test_transactions_with_product_matches_whole_tokens(tables):
    assert sorted(r.id for r in products.transactions_with_product(tables["t"], "1").collect()) == ["t1", "t3"]
    assert sorted(r.id for r in products.transactions_with_product(tables["t"], "11").collect()) == ["t2", "t8"]


def test_unknown_product_tokens(tables):
    got = {(r.transaction_id, r.product_token) for r in products.unknown_product_references(tables["t"], tables["p"]).collect()}
    assert got == {("t5", "99")}


def test_revenue_trend_counts_a_gap_month_as_zero(spark, tables):
    rows = fixture.PAYMENTS + [
        ("t20", "c1", "b-1", fixture.ts("2024-01-15 10:00:00"), Decimal("30.00"), 0, None, 1),
        ("t21", "c1", "b-1", fixture.ts("2024-04-02 10:00:00"), Decimal("50.00"), 0, None, 1),
    ]
    trend = sales.company_revenue_trend(fixture.payments(spark, rows), tables["c"]).where("company_id = 'b-1'")
    got = [(r.month, r.total_amount, r.previous_month_amount, r.change) for r in trend.orderBy("month").collect()]
    assert got == [
        (dt.date(2024, 1, 1), Decimal("30.00"), None, None),
        (dt.date(2024, 3, 1), Decimal("100.01"), Decimal("0.00"), Decimal("100.01")),
        (dt.date(2024, 4, 1), Decimal("50.00"), Decimal("100.01"), Decimal("-50.01")),
    ]


def test_user_files_are_stacked_by_name(tables):
    america, europe = tables["u"].where("id < 3"), tables["u"].where("id > 1")
    both = union_user_files(america, europe.select(*reversed(europe.columns)))
    assert sorted((r.id, r.name) for r in both.collect()) == [(1, "name1"), (2, "name2"), (2, "name2"), (3, "name3")]


def test_unused_cards_and_strange_users(tables):
    assert [(r.id, r.user_id) for r in cards.unused_cards(tables["cc"], tables["t"]).collect()] == [("c5", 3)]
    other = tables["t"].replace({1: 3}, subset=["user_id"]).where("id IN ('t4', 't6')")
    assert [tuple(r) for r in cards.user_card_mismatch(other, tables["cc"]).collect()] == [("t4", "c1", 3, 1)]
