"""Product lists gathered once serve every product analysis."""

from __future__ import annotations

from cardledger.plans import products

from . import fixture


def test_written_lists_give_the_same_answers(spark):
    txns, known = fixture.payments(spark), fixture.products(spark)
    per_id = products.tokens_per_id(txns)
    assert per_id.count() == per_id.select("transaction_id").distinct().count() > 0
    for analysis, tables in (
        (products.transaction_products, (txns, known)),
        (products.product_sales, (known, txns)),
        (products.product_sales_approved, (known, txns)),
        (products.unknown_product_references, (txns, known)),
    ):
        assert sorted(map(tuple, analysis(*tables, per_id).collect())) == sorted(map(tuple, analysis(*tables).collect()))
