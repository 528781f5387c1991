"""Products bought together, recommendations and retention, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger.plans import baskets, customers
from cardledger.session import new_run_dir
from cardledger.sources import tables as src

from . import fixture


def _buys(spark, rows):
    """Payments from (id, user, time, product list, declined)."""
    return fixture.payments(spark, [(i, "c1", "b-1", fixture.ts(t), Decimal("1.00"), declined, items, user) for i, user, t, items, declined in rows])


def test_pairs_shares_and_lift(spark):
    rows = [
        ("t1", 1, "2024-01-01", "1, 2", 0),
        ("t1", 1, "2024-01-02", "11", 0),  # the same id again, with another product
        ("t2", 1, "2024-01-01", "2,1,1,99", 0),
        ("t3", 1, "2024-01-01", "1", 0),
        ("t4", 1, "2024-01-01", "1,12", 1),  # declined
        ("t5", 1, "2024-01-01", "12,", 0),
    ]
    got = {(r.product_a, r.product_b): r[2:] for r in baskets.products_bought_together(_buys(spark, rows), fixture.products(spark)).collect()}
    assert got == {
        ("1", "2"): (2, pytest.approx(2 / 3), 1.0, pytest.approx(2 * 4 / (3 * 2))),
        ("1", "11"): (1, pytest.approx(1 / 3), 1.0, pytest.approx(1 * 4 / (3 * 1))),
        ("11", "2"): (1, 1.0, 0.5, pytest.approx(1 * 4 / (1 * 2))),
    }
    assert baskets.products_bought_together(_buys(spark, rows).limit(0), fixture.products(spark)).count() == 0


def test_recommendations_are_new_and_ignore_later_purchases(spark):
    rows = [("a", 1, "2023-05-01", "1,2", 0), ("b", 2, "2023-05-01", "1", 0), ("c", 3, "2023-12-31T23:59:59", "11", 0), ("d", 3, "2024-01-01", "12,1", 0)]
    model = baskets.train_recommender(_buys(spark, rows), fixture.products(spark), dt.date(2024, 1, 1), new_run_dir(spark, "recommender_test"))
    got = {(r.user_id, r["rank"], r.product_id) for r in baskets.recommend(model, k=2).collect()}
    assert got == {(1, 1, "11"), (2, 1, "2"), (2, 2, "11"), (3, 1, "1"), (3, 2, "2")}


def test_candidates_are_ranked_where_the_purchases_of_their_user_are(spark, monkeypatch):
    rows = [(f"t{n}", n % 5, "2023-05-01", f"{('1', '2', '11', '12')[n % 4]},{('1', '2', '11')[n % 3]}", 0) for n in range(12)]
    model = baskets.train_recommender(_buys(spark, rows), fixture.products(spark), dt.date(2024, 1, 1), new_run_dir(spark, "recommender_test"))
    best = baskets.recommend(model)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan and not re.search(r"hashpartitioning\(user_id#\d+L?, product_id", plan)
    monkeypatch.setattr(baskets, "SENT_PRODUCTS", 0)
    assert sorted(best.collect()) == sorted(baskets.recommend(model).collect()) != []


def test_recommendations_are_bought_later(spark, sf001):
    """At least 0.8 times as many customers find a later purchase in their list as in that of the most popular new products."""
    txns, products, cutoff = src.transactions(spark, sf001), src.products(spark, sf001), dt.date(2024, 1, 1)
    model = baskets.train_recommender(txns, products, cutoff, new_run_dir(spark, "recommender_test"))
    offered: dict[int, list] = {}
    for r in baskets.recommend(model).orderBy("user_id", "rank").collect():
        offered.setdefault(r.user_id, []).append(r.product_id)
        assert len(offered[r.user_id]) == r["rank"]
    past, later, buyers = {}, {}, {}
    for r in baskets.purchases(txns.where("timestamp < timestamp_ntz'2024-01-01'"), products).collect():
        past.setdefault(r.user_id, set()).add(r.product_id)
        buyers[r.product_id] = buyers.get(r.product_id, 0) + 1
    for r in baskets.purchases(txns.where("timestamp >= timestamp_ntz'2024-01-01'"), products).collect():
        later.setdefault(r.user_id, set()).add(r.product_id)
    popular = sorted(buyers, key=lambda p: (-buyers[p], p))
    assert all(not past[u] & set(items) and len(items) == min(10, len(buyers) - len(past[u])) for u, items in offered.items())
    wanted = {u: new for u, items in later.items() if u in past and (new := (items & set(buyers)) - past[u])}
    hits = sum(bool(new & set(offered[u])) for u, new in wanted.items())
    popular_hits = sum(bool(new & set([p for p in popular if p not in past[u]][:10])) for u, new in wanted.items())
    assert len(wanted) > 50 and hits >= 0.8 * popular_hits


def test_retention_has_every_month(spark):
    rows = [
        ("a", 1, "2023-11-30T23:59:59", None, 0), ("b", 1, "2024-02-01", None, 0), ("b", 1, "2024-02-01", None, 0),
        ("c", 2, "2023-11-02", None, 0), ("d", 3, "2024-01-31", None, 0), ("e", 3, "2023-10-01", None, 1), ("f", None, "2024-05-01", None, 0),
    ]
    got = {(str(r.cohort_month)[:7], r.months_later): (r.cohort_size, r.active_users, r.retention) for r in customers.customer_retention(_buys(spark, rows)).collect()}
    assert got == {
        ("2023-11", 0): (2, 2, 1.0), ("2023-11", 1): (2, 0, 0.0), ("2023-11", 2): (2, 0, 0.0), ("2023-11", 3): (2, 1, 0.5),
        ("2024-01", 0): (1, 1, 1.0), ("2024-01", 1): (1, 0, 0.0),
    }
    assert customers.customer_retention(_buys(spark, rows).where(F.lit(False))).count() == 0
