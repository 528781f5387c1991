"""One entry point per analysis: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` (one Parquet file or
folder per table), runs the analysis with its default parameters and returns
the lazy result.  Jobs whose purpose is to write a table write it below the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import session
from cardledger.operators import corrections, sinks
from cardledger.plans import (
    approx, baskets, cards, companies, customers, forecast, fraud, integrity, models, nightly, products, profile, published, quality, sales, sharing,
    star_schema, statements, workload,
)
from cardledger.plans.integrity import StarTables
from cardledger.sources import tables as src


def star_tables(spark: SparkSession, tables_dir: str) -> StarTables:
    return StarTables(
        users=src.users(spark, tables_dir),
        companies=src.companies(spark, tables_dir),
        credit_cards=src.credit_cards(spark, tables_dir),
        transactions=src.transactions(spark, tables_dir),
        products=src.products(spark, tables_dir),
    )


# --- companies -----------------------------------------------------------------

def selling_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.selling_countries(src.transactions(spark, tables_dir), src.companies(spark, tables_dir))


def selling_country_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.selling_country_count(src.transactions(spark, tables_dir), src.companies(spark, tables_dir))


def top_company_by_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.top_company_by_average(src.transactions(spark, tables_dir), src.companies(spark, tables_dir))


def transactions_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.transactions_in_country(src.transactions(spark, tables_dir), src.companies(spark, tables_dir))


def companies_above_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.companies_above_average(src.transactions(spark, tables_dir), src.companies(spark, tables_dir))


def companies_without_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.companies_without_transactions(
        src.transactions(spark, tables_dir), src.companies(spark, tables_dir)
    )


def company_volume_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_volume_bands(src.transactions(spark, tables_dir), src.companies(spark, tables_dir))


def marketing_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the temporary view ``VistaMarketing`` and returns it."""
    return companies.marketing_view(
        src.transactions(spark, tables_dir), src.companies(spark, tables_dir), view_name="VistaMarketing"
    )


def company_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_scorecard(src.transactions(spark, tables_dir), src.companies(spark, tables_dir))


def average_by_iban(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.average_by_iban(
        src.transactions(spark, tables_dir), src.companies(spark, tables_dir), src.credit_cards(spark, tables_dir)
    )


def company_lookup_ignore_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_lookup_ignore_case(src.companies(spark, tables_dir))


def company_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.company_volume_forecast(src.transactions(spark, tables_dir))


def namesake_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.namesake_companies(src.companies(spark, tables_dir))


# --- sales and users -------------------------------------------------------------

def frequent_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.frequent_users(src.transactions(spark, tables_dir), src.users(spark, tables_dir))


def top_sales_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_sales_days(src.transactions(spark, tables_dir))


def daily_approved_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_approved_revenue(src.transactions(spark, tables_dir))


def transactions_in_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.transactions_in_band(src.transactions(spark, tables_dir), src.companies(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.user_activity_summary(src.transactions(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_retention(src.transactions(spark, tables_dir))


def union_user_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.users(spark, tables_dir)


# --- cards -----------------------------------------------------------------------

def latest_per_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.latest_per_card(src.transactions(spark, tables_dir))


def card_status(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Writes the status as the new table ``credit_card_status`` of ``namespace``, by default a fresh one.

    Later jobs find the table by that name.  If the namespace has such a table already, the job fails.
    """
    status = cards.card_status(src.transactions(spark, tables_dir))
    run_dir = session.new_run_dir(spark, "card_status")
    namespace = namespace or sinks.create_namespace(spark, run_dir, "sales")
    return sinks.materialize_table(status, f"{namespace}.credit_card_status", f"{run_dir}/credit_card_status")


def active_card_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.active_card_count(cards.card_status(src.transactions(spark, tables_dir)))


def card_iban_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.card_iban_lookup(src.credit_cards(spark, tables_dir))


def unused_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.unused_cards(src.credit_cards(spark, tables_dir), src.transactions(spark, tables_dir))


def user_card_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.user_card_mismatch(src.transactions(spark, tables_dir), src.credit_cards(spark, tables_dir))


def card_iban_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.card_iban_groups(src.credit_cards(spark, tables_dir))


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.impossible_travel(src.transactions(spark, tables_dir))


def compromised_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.compromised_companies(src.transactions(spark, tables_dir))


def fraud_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.fraud_features(src.transactions(spark, tables_dir))


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges each payment to its card's account at that moment; writes the ids set aside below the shared folder."""
    return statements.account_statements(
        src.transactions(spark, tables_dir),
        src.credit_cards(spark, tables_dir),
        src.read_table(spark, tables_dir, "card_fixes"),
        session.new_run_dir(spark, "statements"),
    )


# --- products --------------------------------------------------------------------

def transaction_products(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Writes the bridge as the new table ``transaction_products`` of ``namespace``, by default a fresh one.

    Later jobs find the table by that name.  If the namespace has such a table already, the job fails.
    """
    bridge = products.transaction_products(src.transactions(spark, tables_dir), src.products(spark, tables_dir))
    run_dir = session.new_run_dir(spark, "transaction_products")
    namespace = namespace or sinks.create_namespace(spark, run_dir, "sales")
    return sinks.materialize_table(bridge, f"{namespace}.transaction_products", f"{run_dir}/transaction_products")


def materialize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot of the product bridge saved as a new named table, read back."""
    return transaction_products(spark, tables_dir)


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_sales(src.products(spark, tables_dir), src.transactions(spark, tables_dir))


def product_sales_approved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_sales_approved(src.products(spark, tables_dir), src.transactions(spark, tables_dir))


def transactions_with_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.transactions_with_product(src.transactions(spark, tables_dir))


def unknown_product_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.unknown_product_references(src.transactions(spark, tables_dir), src.products(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(src.transactions(spark, tables_dir), src.products(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns from the purchases before 2024, saves the model below the shared folder and lists ten products for each customer."""
    model = baskets.train_recommender(
        src.transactions(spark, tables_dir), src.products(spark, tables_dir), dt.date(2024, 1, 1), session.new_run_dir(spark, "recommender")
    )
    return baskets.recommend(model)


# --- data quality ----------------------------------------------------------------

def invalid_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_coordinates(src.transactions(spark, tables_dir))


def country_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.country_spelling_variants(src.companies(spark, tables_dir), src.users(spark, tables_dir))


def transaction_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.transaction_id_conflicts(src.transactions(spark, tables_dir))


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.primary_key_violations(star_tables(spark, tables_dir))


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.foreign_key_violations(star_tables(spark, tables_dir))


def length_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.length_violations(star_tables(spark, tables_dir))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_profile(vars(star_tables(spark, tables_dir)))


# --- corrections -----------------------------------------------------------------

def update_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrects the IBAN of card CcU-2938 and writes the corrected cards table."""
    cards_table = src.credit_cards(spark, tables_dir)
    fixed = corrections.update_where(cards_table, F.col("id") == "CcU-2938", "iban", "TR323456312213576817699999")
    return sinks.write_table(fixed, session.new_run_dir(spark, "credit_cards"))


def delete_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes transaction 000447FE-B650-4DCF-85DE-C7ED0EE1CAAD and writes the table."""
    txns = src.transactions(spark, tables_dir)
    kept = corrections.delete_where(txns, F.col("id") == "000447FE-B650-4DCF-85DE-C7ED0EE1CAAD")
    return sinks.write_table(kept, session.new_run_dir(spark, "transactions"))


def drop_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the cards table without the card number (``pan``)."""
    narrowed = corrections.drop_column(src.credit_cards(spark, tables_dir), "pan")
    return sinks.write_table(narrowed, session.new_run_dir(spark, "credit_cards"))


def upsert_txn_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the late batch ``txn_batch`` into the transactions by id and writes the result."""
    merged = corrections.upsert_by_key(src.transactions(spark, tables_dir), src.read_table(spark, tables_dir, "txn_batch"))
    return sinks.write_table(merged, session.new_run_dir(spark, "transactions"))


def apply_iban_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies ``card_fixes``; writes the cards and the requests that matched no card."""
    fixed, unmatched = corrections.apply_iban_fixes(
        src.credit_cards(spark, tables_dir), src.read_table(spark, tables_dir, "card_fixes")
    )
    run_dir = session.new_run_dir(spark, "iban_fixes")
    sinks.write_table(unmatched, f"{run_dir}/unmatched_requests")
    return sinks.write_table(fixed, f"{run_dir}/credit_cards")


def apply_txn_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies ``txn_deletions``; writes the transactions and the unmatched requests."""
    kept, unmatched = corrections.remove_listed(
        src.transactions(spark, tables_dir), src.read_table(spark, tables_dir, "txn_deletions")
    )
    run_dir = session.new_run_dir(spark, "txn_deletions")
    sinks.write_table(unmatched, f"{run_dir}/unmatched_requests")
    return sinks.write_table(kept, f"{run_dir}/transactions")


def nightly_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brings the payments, cards and company totals up to date and returns the new scorecard.

    The totals before the run are counted here; a nightly schedule passes on those of the night before.
    """
    txns, run_dir = src.transactions(spark, tables_dir), session.new_run_dir(spark, "nightly")
    refreshed = nightly.refresh(
        txns,
        sinks.write_table(nightly.company_totals(txns), f"{run_dir}/totals_before"),
        src.read_table(spark, tables_dir, "txn_batch"),
        src.read_table(spark, tables_dir, "txn_deletions"),
        src.credit_cards(spark, tables_dir),
        src.read_table(spark, tables_dir, "card_fixes"),
        run_dir,
    )
    return sinks.write_table(nightly.scorecard(src.companies(spark, tables_dir), refreshed.totals), f"{run_dir}/scorecard")


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the transactions with exact repeated deliveries collapsed."""
    return sinks.write_table(
        corrections.dedupe_rows(src.transactions(spark, tables_dir)), session.new_run_dir(spark, "transactions")
    )


def quarantine_bad_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits the payments into the passing ones, in the transactions layout, and a quarantine with reasons.

    The two tables are written side by side.  Returns the verdict on every row, read back from them.
    """
    star = star_tables(spark, tables_dir)
    verdicts = integrity.quarantine_bad_transactions(star.transactions, star.companies, star.credit_cards, star.users)
    location = session.new_run_dir(spark, "quarantine")
    verdicts = sinks.write_table(verdicts, f"{location}/verdicts")
    passing = sinks.write_table(verdicts.where(~F.col("quarantined")).select(star.transactions.columns), f"{location}/transactions")
    held = sinks.write_table(verdicts.where("quarantined").drop("quarantined"), f"{location}/quarantined")
    keys = ["id", "card_id", "business_id", "user_id"]
    passed = passing.select(*keys, F.array().cast("array<string>").alias("reasons"), F.lit(False).alias("quarantined"))
    return passed.unionByName(held.select(*keys, "reasons", F.lit(True).alias("quarantined")))


def load_valid_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all rows that break no rule into five tables; returns the refused keys with their reasons."""
    star = star_tables(spark, tables_dir)
    location = session.new_run_dir(spark, "valid_star_schema")
    return star_schema.load_valid_rows(vars(star), f"{location}/tables", f"{location}/refused")


def add_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds the typed cards dimension; returns the violations, writing the table only if none."""
    return star_schema.add_card_dimension(
        spark,
        src.credit_cards(spark, tables_dir),
        src.transactions(spark, tables_dir),
        session.new_run_dir(spark, "credit_cards"),
    )


# --- estimates and models --------------------------------------------------------

def approx_distinct_users_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_users_per_company(src.transactions(spark, tables_dir))


def approx_amount_quantiles_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles_per_company(src.transactions(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_products(src.transactions(spark, tables_dir), src.products(spark, tables_dir))


def approx_daily_active_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_active_cards(src.transactions(spark, tables_dir))


def decline_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains on payments before 2023, saves features and model below the shared folder, scores every id."""
    return models.decline_risk_model(src.transactions(spark, tables_dir), work_dir=session.new_run_dir(spark, "decline_model"))


def company_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters companies by sales profile; the fitted pipeline is saved below the shared folder."""
    return models.company_segments(
        src.transactions(spark, tables_dir),
        src.companies(spark, tables_dir),
        model_path=session.new_run_dir(spark, "segment_model"),
    )


def shareable_schema(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Writes a copy of the schema without personal details; without ``secret``, no other run can match its stand-ins."""
    location = session.new_run_dir(spark, "shareable")
    return sharing.shareable_schema(star_tables(spark, tables_dir), secret or token_hex(32), location)


def publish_named_results(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Publishes card statuses, the product bridge and the marketing view by name, then adds the late batch.

    They go to ``namespace``, by default a fresh one.  Returns each object's rows before and after
    the batch: the tables stay as they were, the view follows the payments.
    """
    location = session.new_run_dir(spark, "published")
    namespace = namespace or sinks.create_namespace(spark, location, "sales")
    published.publish(
        src.transactions(spark, tables_dir), src.companies(spark, tables_dir), src.products(spark, tables_dir), namespace, location
    )
    sinks.write_table(cards.active_card_count(spark.table(f"{namespace}.credit_card_status")), f"{location}/active_card_count")
    before = published.row_counts(spark, namespace)
    published.append_payments(src.read_table(spark, tables_dir, "txn_batch"), namespace)
    after = published.row_counts(spark, namespace)
    rows = [(name, kind, before[name], after[name]) for name, kind in published.OBJECTS.items()]
    return spark.createDataFrame(rows, "object_name string, kind string, rows_published long, rows_later long")


def publish_analysis_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every analysis over the tables to its own folder; returns one row per analysis."""
    return workload.publish_analysis_outputs(spark, star_tables(spark, tables_dir), session.new_run_dir(spark, "analyses"))


def monthly_country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_country_revenue(src.transactions(spark, tables_dir), src.companies(spark, tables_dir))


def decline_reason_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.decline_reason_breakdown(src.transactions(spark, tables_dir))


def card_expiry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.card_expiry_report(src.credit_cards(spark, tables_dir), src.transactions(spark, tables_dir))


def card_expiry_outreach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cards.card_expiry_outreach(src.credit_cards(spark, tables_dir), src.transactions(spark, tables_dir), src.users(spark, tables_dir))


def company_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.company_revenue_trend(src.transactions(spark, tables_dir), src.companies(spark, tables_dir))
