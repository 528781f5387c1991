"""The whole workload: every analysis over a loaded schema, written out.

``publish_analysis_outputs`` writes each analysis's result to its own folder;
the writes are independent Spark jobs and run concurrently from a small thread
pool, so the cluster is kept busy while small results finish.
``run_full_workload`` runs the workload in its defined order: load and check the
source files, correct the tables, run the first group of analyses, delete the
one transaction, run the second group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.operators import corrections
from cardledger.operators.sinks import write_table
from cardledger.plans import approx, cards, companies, integrity, models, products, quality, sales, star_schema
from cardledger.plans.integrity import StarTables
from cardledger.session import new_run_dir

SUMMARY = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("output", T.StringType()),
])

# The standard corrections: one IBAN fix, one insert that must be refused, one deletion.
IBAN_FIX = ("CcU-2938", "TR323456312213576817699999")
REMOVED_TRANSACTION = "000447FE-B650-4DCF-85DE-C7ED0EE1CAAD"
REJECTED_INSERT = {
    "id": "108B1D1D-5B23-A76C-55EF-C568E49A99DD",
    "card_id": "CcU-9999",
    "business_id": "b-9999",
    "user_id": 9999,
    "lat": "829.999",
    "longitude": "-117.999",
    "amount": "111.11",
    "declined": 0,
}


def first_group(star: StarTables) -> dict[str, Callable[[], DataFrame]]:
    """Analyses that run before the deletion, in workload order."""
    t, c = star.transactions, star.companies
    return {
        "selling_countries": lambda: companies.selling_countries(t, c),
        "selling_country_count": lambda: companies.selling_country_count(t, c),
        "top_company_by_average": lambda: companies.top_company_by_average(t, c),
        "transactions_in_country": lambda: companies.transactions_in_country(t, c),
        "companies_above_average": lambda: companies.companies_above_average(t, c),
        "companies_without_transactions": lambda: companies.companies_without_transactions(t, c),
        "frequent_users": lambda: sales.frequent_users(t, star.users),
        "average_by_iban": lambda: companies.average_by_iban(t, c, star.credit_cards),
        "top_sales_days": lambda: sales.top_sales_days(t),
        "transactions_in_band": lambda: sales.transactions_in_band(t, c),
        "company_volume_bands": lambda: companies.company_volume_bands(t, c),
    }


def _tokens_per_id(txns: DataFrame) -> DataFrame:
    """The payments' product lists, written once for all analyses of products."""
    return write_table(products.tokens_per_id(txns), new_run_dir(txns.sparkSession, "product_lists"))


def second_group(star: StarTables, per_id: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Analyses that run after the deletion, in workload order; ``per_id`` has the product lists."""
    t, c, p = star.transactions, star.companies, star.products
    return {
        "marketing_view": lambda: companies.marketing_view(t, c),
        "card_status": lambda: cards.card_status(t),
        "active_card_count": lambda: cards.active_card_count(cards.card_status(t)),
        "transaction_products": lambda: products.transaction_products(t, p, per_id),
        "product_sales": lambda: products.product_sales(p, t, per_id),
        "product_sales_approved": lambda: products.product_sales_approved(p, t, per_id),
    }


def every_analysis(star: StarTables) -> dict[str, Callable[[], DataFrame]]:
    """All analyses and data-quality reports over one loaded schema."""
    t, c, cc, u, p = star.transactions, star.companies, star.credit_cards, star.users, star.products
    per_id = _tokens_per_id(t)
    return {
        **first_group(star),
        **second_group(star, per_id),
        "company_scorecard": lambda: companies.company_scorecard(t, c),
        "namesake_companies": lambda: companies.namesake_companies(c),
        "daily_approved_revenue": lambda: sales.daily_approved_revenue(t),
        "user_activity_summary": lambda: sales.user_activity_summary(t),
        "latest_per_card": lambda: cards.latest_per_card(t),
        "unused_cards": lambda: cards.unused_cards(cc, t),
        "user_card_mismatch": lambda: cards.user_card_mismatch(t, cc),
        "transactions_with_product": lambda: products.transactions_with_product(t),
        "unknown_product_references": lambda: products.unknown_product_references(t, p, per_id),
        "invalid_coordinates": lambda: quality.invalid_coordinates(t),
        "country_spelling_variants": lambda: quality.country_spelling_variants(c, u),
        "transaction_id_conflicts": lambda: quality.transaction_id_conflicts(t),
        "primary_key_violations": lambda: integrity.primary_key_violations(star),
        "foreign_key_violations": lambda: integrity.foreign_key_violations(star),
        "length_violations": lambda: integrity.length_violations(star),
        "approx_distinct_users_per_company": lambda: approx.approx_distinct_users_per_company(t),
        "approx_amount_quantiles_per_company": lambda: approx.approx_amount_quantiles_per_company(t),
        "approx_top_products": lambda: approx.approx_top_products(t, p),
        "approx_daily_active_cards": lambda: approx.approx_daily_active_cards(t),
        "monthly_country_revenue": lambda: sales.monthly_country_revenue(t, c),
        "decline_reason_breakdown": lambda: sales.decline_reason_breakdown(t),
        "company_revenue_trend": lambda: sales.company_revenue_trend(t, c),
        "card_expiry_report": lambda: cards.card_expiry_report(cc, t),
        "card_iban_groups": lambda: cards.card_iban_groups(cc),
        "card_iban_lookup": lambda: cards.card_iban_lookup(cc),
        "company_lookup_ignore_case": lambda: companies.company_lookup_ignore_case(c),
        "decline_risk_model": lambda: models.decline_risk_model(t, work_dir=new_run_dir(t.sparkSession, "decline_model")),
        "company_segments": lambda: models.company_segments(t, c, model_path=new_run_dir(t.sparkSession, "segment_model")),
    }


def _write(name: str, build: Callable[[], DataFrame], output_dir: str) -> tuple[str, int, str]:
    """Write one result; returns its name, rows and folder."""
    path = f"{output_dir}/{name}"
    return name, write_table(build(), path).count(), path


def _summary(spark: SparkSession, written: Sequence[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame([(i, *step) for i, step in enumerate(written, start=1)], SUMMARY)


def _write_all(builders: Mapping[str, Callable[[], DataFrame]], output_dir: str, parallel_jobs: int) -> list[tuple[str, int, str]]:
    """Write independent analyses concurrently; the result keeps the given order."""
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        return list(pool.map(lambda item: _write(item[0], item[1], output_dir), builders.items()))


def publish_analysis_outputs(
    spark: SparkSession, star: StarTables, output_dir: str, parallel_jobs: int = 4
) -> DataFrame:
    """Write every analysis to ``output_dir/<name>``; return one summary row per analysis."""
    return _summary(spark, _write_all(every_analysis(star), output_dir, parallel_jobs))


def run_full_workload(
    spark: SparkSession, files: Mapping[str, str | Sequence[str]], work_dir: str, parallel_jobs: int = 4
) -> DataFrame:
    """Load, check, correct and analyse in workload order; one summary row per step.

    The load's checks are reported as a step; the analyses then run on the
    staged tables whether or not the checks passed, so a refused load
    still yields every analysis.  The analyses within each group read the same
    tables and run concurrently; the corrections and the deletion separate
    the groups, so every analysis sees the tables as the workload order has
    them.
    """
    written: list[tuple[str, int, str]] = []
    checks = star_schema.build_star_schema(spark, files, f"{work_dir}/tables", f"{work_dir}/staging")
    written.append(_write("load_checks", lambda: checks, work_dir))
    staged = {name: spark.read.parquet(f"{work_dir}/staging/{name}") for name in star_schema.LOAD_ORDER}
    star = StarTables(
        users=staged["users"],
        companies=staged["companies"],
        credit_cards=staged["credit_cards"],
        transactions=staged["transactions"],
        products=staged["products"],
    )

    card_id, iban = IBAN_FIX
    fixed = corrections.update_where(star.credit_cards, F.col("id") == card_id, "iban", iban)
    written.append(_write("cards_iban_fixed", lambda: fixed, work_dir))
    insert = spark.createDataFrame([REJECTED_INSERT])
    refusals = f"{work_dir}/insert_refusals"
    accepted, _ = star_schema.checked_append(
        insert, f"{work_dir}/staging/transactions", star.companies, star.credit_cards, star.users, refusals
    )
    written.append(("insert_accepted" if accepted else "insert_refused", spark.read.parquet(refusals).count(), refusals))
    narrowed = corrections.drop_column(spark.read.parquet(f"{work_dir}/cards_iban_fixed"), "pan")
    written.append(_write("cards_without_pan", lambda: narrowed, work_dir))
    corrected = StarTables(
        users=star.users,
        companies=star.companies,
        credit_cards=spark.read.parquet(f"{work_dir}/cards_without_pan"),
        transactions=spark.read.parquet(f"{work_dir}/staging/transactions"),
        products=star.products,
    )
    written.extend(_write_all(first_group(corrected), work_dir, parallel_jobs))
    written.append(_write("company_lookup_ignore_case", lambda: companies.company_lookup_ignore_case(star.companies), work_dir))

    kept = corrections.delete_where(spark.read.parquet(f"{work_dir}/staging/transactions"), F.col("id") == REMOVED_TRANSACTION)
    written.append(_write("transactions_after_deletion", lambda: kept, work_dir))
    after = StarTables(
        users=star.users,
        companies=star.companies,
        credit_cards=corrected.credit_cards,
        transactions=spark.read.parquet(f"{work_dir}/transactions_after_deletion"),
        products=star.products,
    )
    written.extend(_write_all(second_group(after, _tokens_per_id(after.transactions)), work_dir, parallel_jobs))
    return _summary(spark, written)
