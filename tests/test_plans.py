"""The physical plans have the shape the design relies on."""

from __future__ import annotations

from cardledger.plans import cards, products, sales, workload
from cardledger.plans.integrity import StarTables
from cardledger.sources import tables as src


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bridge_table_is_an_equi_join(spark, sf001):
    text = plan(products.transaction_products(src.transactions(spark, sf001), src.products(spark, sf001)))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_card_status_limits_rows_before_the_shuffle(spark, sf001):
    text = plan(cards.card_status(src.transactions(spark, sf001)))
    assert text.count("WindowGroupLimit") >= 2


def test_band_dates_reach_the_scan(spark, sf001):
    df = sales.transactions_in_band(src.transactions(spark, sf001), src.companies(spark, sf001))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters" in text and "timestamp" in text.split("PushedFilters")[1].split("]")[0]


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(sales.top_sales_days(src.transactions(spark, sf001)))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "product_ids" not in read_schema and "amount" in read_schema


def test_no_analysis_plans_a_cross_or_nested_loop_join(spark, sf0001):
    star = StarTables(
        users=src.users(spark, sf0001),
        companies=src.companies(spark, sf0001),
        credit_cards=src.credit_cards(spark, sf0001),
        transactions=src.transactions(spark, sf0001),
        products=src.products(spark, sf0001),
    )
    for name, build in workload.every_analysis(star).items():
        text = build()._jdf.queryExecution().sparkPlan().toString()
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text, name
