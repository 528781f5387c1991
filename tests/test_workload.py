"""Snapshots refuse existing names; the workload runners write every step."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.operators import sinks
from cardledger.plans import products, workload
from cardledger.plans.integrity import StarTables
from cardledger.session import new_run_dir
from cardledger.sources import delimited
from cardledger.sources import tables as src

from . import fixture

PUBLISHED = set("""
selling_countries selling_country_count top_company_by_average transactions_in_country companies_above_average
companies_without_transactions frequent_users average_by_iban top_sales_days transactions_in_band company_volume_bands
marketing_view card_status active_card_count transaction_products product_sales product_sales_approved company_scorecard
namesake_companies daily_approved_revenue user_activity_summary latest_per_card unused_cards user_card_mismatch
transactions_with_product unknown_product_references invalid_coordinates country_spelling_variants transaction_id_conflicts
primary_key_violations foreign_key_violations length_violations approx_distinct_users_per_company
approx_amount_quantiles_per_company approx_top_products approx_daily_active_cards monthly_country_revenue
decline_reason_breakdown company_revenue_trend card_expiry_report card_iban_groups card_iban_lookup
company_lookup_ignore_case decline_risk_model company_segments
""".split())


def test_snapshot_is_frozen_and_name_is_not_reused(spark):
    folder = new_run_dir(spark, "snapshot_test")
    namespace = sinks.create_namespace(spark, folder, "snapshots")
    txns = fixture.payments(spark)
    bridge = products.transaction_products(txns, fixture.products(spark))
    saved = sinks.materialize_table(bridge, f"{namespace}.transaction_products", f"{folder}/transaction_products")
    before = sorted(tuple(r) for r in saved.collect())
    with pytest.raises(Exception):
        sinks.materialize_table(bridge.limit(1), f"{namespace}.transaction_products", f"{folder}/other")
    assert sorted(tuple(r) for r in spark.table(f"{namespace}.transaction_products").collect()) == before


def test_saved_tables_are_found_by_name(spark, sf0001):
    namespace = sinks.create_namespace(spark, new_run_dir(spark, "named_tables"), "named")
    saved = jobs.card_status(spark, sf0001, namespace)
    assert spark.table(f"{namespace}.credit_card_status").count() == saved.count() > 0
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_ALREADY_EXISTS"):
        jobs.card_status(spark, sf0001, namespace)


def test_publish_writes_every_analysis(spark, sf0001):
    star = StarTables(
        users=src.users(spark, sf0001),
        companies=src.companies(spark, sf0001),
        credit_cards=src.credit_cards(spark, sf0001),
        transactions=src.transactions(spark, sf0001),
        products=src.products(spark, sf0001),
    )
    summary = workload.publish_analysis_outputs(spark, star, new_run_dir(spark, "publish_test")).collect()
    assert {r.name for r in summary} == PUBLISHED
    assert next(r for r in summary if r.name == "selling_country_count").rows == 1


def test_full_workload_applies_the_deletion_between_groups(spark, sf0001):
    folder = new_run_dir(spark, "workload_test")
    txns = src.transactions(spark, sf0001)
    victim = txns.orderBy("id").first().id
    txns_with_victim = txns.withColumn("id", F.when(F.col("id") == victim, F.lit(workload.REMOVED_TRANSACTION)).otherwise(F.col("id")))
    files = {}
    for name, frame, sep in [
        ("users_america", src.read_table(spark, sf0001, "users_america"), ","),
        ("users_europe", src.read_table(spark, sf0001, "users_europe"), ","),
        ("companies", src.companies(spark, sf0001), ","),
        ("credit_cards", src.credit_cards(spark, sf0001), ","),
        ("transactions", txns_with_victim, ";"),
        ("products", src.products(spark, sf0001), ","),
    ]:
        delimited.write_delimited(frame, f"{folder}/files/{name}", sep=sep)
        files[name] = f"{folder}/files/{name}"
    files["users"] = [files.pop("users_america"), files.pop("users_europe")]
    summary = {r.name: r for r in workload.run_full_workload(spark, files, f"{folder}/work").collect()}
    assert summary["transactions_after_deletion"].rows == txns.count() - 1
    assert "insert_refused" in summary
    assert summary["cards_without_pan"].rows == src.credit_cards(spark, sf0001).count()
    assert "pan" not in spark.read.parquet(summary["cards_without_pan"].output).columns
    steps = [r.name for r in sorted(summary.values(), key=lambda r: r.step)]
    assert steps.index("cards_without_pan") < steps.index("average_by_iban") < steps.index("transactions_after_deletion")
    assert steps.index("company_volume_bands") < steps.index("transactions_after_deletion") < steps.index("marketing_view")
