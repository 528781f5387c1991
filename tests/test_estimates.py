"""Sketch-based estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardledger.plans import approx, products
from cardledger.sources import tables as src


def _within(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_distinct_users_per_company(spark, sf001):
    txns = src.transactions(spark, sf001)
    exact = {r.business_id: r.n for r in txns.where("business_id IS NOT NULL").groupBy("business_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r.business_id: r.distinct_users for r in approx.approx_distinct_users_per_company(txns).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_daily_active_cards(spark, sf001):
    txns = src.transactions(spark, sf001)
    approved = txns.where("declined = 0 AND card_id IS NOT NULL")
    exact = {r.day: r.n for r in approved.groupBy(F.to_date("timestamp").alias("day")).agg(F.count_distinct("card_id").alias("n")).collect()}
    got = {r.day: r.active_cards for r in approx.approx_daily_active_cards(txns).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_amount_quantiles_are_near_rank(spark, sf001):
    txns = src.transactions(spark, sf001)
    groups = {}
    for r in txns.where("business_id IS NOT NULL AND amount IS NOT NULL").select("business_id", "amount").collect():
        groups.setdefault(r.business_id, []).append(float(r.amount))
    got = {r.business_id: (r.p50, r.p90) for r in approx.approx_amount_quantiles_per_company(txns).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        slack = max(1, 0.01 * n)
        for estimate, q in zip(got[key], (0.5, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks)


def test_top_products(spark, sf001):
    txns, items = src.transactions(spark, sf001), src.products(spark, sf001)
    exact = {r.product_id: r.times_sold for r in products.product_sales_approved(items, txns.withColumn("declined", F.lit(0))).collect()}
    total = sum(exact.values())
    got = approx.approx_top_products(txns, items).collect()
    assert len(got) == min(20, sum(1 for v in exact.values() if v > 0))
    twentieth = sorted(exact.values(), reverse=True)[19]
    for row in got:
        assert abs(row.times_sold - exact[row.product_id]) <= 0.001 * total
        assert exact[row.product_id] >= twentieth - 0.002 * total
