"""Properties that must hold on any input, checked on samples and generated payments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardledger.functions.products import product_tokens
from cardledger.plans import cards, products
from cardledger.sources import tables as src

from . import fixture
from .compare import same_rows


def test_bridge_equals_brute_force_list_membership(spark, odd):
    txns, items = src.transactions(spark, odd), src.products(spark, odd)
    brute = (
        txns.join(items, F.find_in_set(items["id"], F.replace(txns["product_ids"], F.lit(" "), F.lit(""))) > 0)
        .select(txns["id"].alias("transaction_id"), items["id"].alias("product_id"))
        .distinct()
    )
    assert same_rows(products.transaction_products(txns, items).collect(), brute.collect())


def test_times_sold_sums_to_bridge_size(spark, odd):
    txns, items = src.transactions(spark, odd), src.products(spark, odd)
    total = products.product_sales(items, txns).agg(F.sum("times_sold")).first()[0]
    assert total == products.transaction_products(txns, items).count()


def brute_force_status(rows, last_n=3):
    by_card = {}
    for card, ts, payment_id, declined in rows:
        by_card.setdefault(card, []).append((ts, payment_id, declined))
    result = {}
    for card, payments in by_card.items():
        payments.sort(key=lambda p: (p[0], p[1], p[2] is not None, p[2] or 0), reverse=True)
        known = [p[2] for p in payments[:last_n] if p[2] is not None]
        result[card] = "Active" if known and sum(known) < last_n else "Inactive"
    return result


payment = st.tuples(
    st.sampled_from(["k1", "k2", "k3", None]),
    st.integers(min_value=0, max_value=5),
    st.sampled_from(["a", "b", "c", "d"]),
    st.sampled_from([0, 1, None]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payment, min_size=1, max_size=12))
def test_card_status_matches_brute_force(spark, generated):
    start = dt.datetime(2024, 1, 1)
    rows = [(card, start + dt.timedelta(days=day), pid, declined) for card, day, pid, declined in generated]
    frame = fixture.payments(spark, [(pid, card, "b-1", ts, Decimal("1.00"), declined, None, 1) for card, ts, pid, declined in rows])
    got = {r.card_id: r.status for r in cards.card_status(frame).collect()}
    assert got == brute_force_status(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet="12 ,\t", max_size=8)), min_size=1, max_size=8))
def test_product_tokens_match_python(spark, lists):
    frame = spark.createDataFrame([(str(i), text) for i, text in enumerate(lists)], "id string, product_ids string")
    got = {r.id: r.tokens for r in frame.select("id", product_tokens("product_ids").alias("tokens")).collect()}
    for i, text in enumerate(lists):
        want = None if text is None else [t for t in text.replace(" ", "").split(",") if t != ""]
        assert got[str(i)] == want
