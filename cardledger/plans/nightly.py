"""The nightly run: late payments, deletion and IBAN requests, and the company scorecard.

The scorecard is kept as totals per company that can be added and subtracted.  A run finds the
payments that go and those that come, and changes the totals by these alone; it never counts
the other payments again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.money import mean_to_cents
from cardledger.operators import corrections
from cardledger.operators.listed import only_listed, without_listed
from cardledger.operators.sinks import write_table
from cardledger.plans.companies import COMPANY_SCORECARD_SQL, volume_band

#: Totals per company; all are sums or counts.
COUNTS = ("transactions", "approved", "approved_amounts", "amounts")
SUMS = ("approved_amount", "amount")


def company_totals(txns: DataFrame) -> DataFrame:
    """``company_id``, ``COUNTS`` and ``SUMS`` over the payments of every company id."""
    is_approved = F.col("declined") == 0
    approved_amount = F.when(is_approved, F.col("amount"))
    return txns.where(F.col("business_id").isNotNull()).groupBy(F.col("business_id").alias("company_id")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(is_approved).alias("approved"),
        F.count(approved_amount).alias("approved_amounts"),
        F.count("amount").alias("amounts"),
        F.coalesce(F.sum(approved_amount), F.lit(0)).cast("decimal(22,2)").alias("approved_amount"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("amount"),
    )


def changed_totals(totals: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``totals`` after some payments went and others came."""
    gone = company_totals(removed)
    gone = gone.select("company_id", *((-F.col(c)).alias(c) for c in (*COUNTS, *SUMS)))
    together = totals.unionByName(gone).unionByName(company_totals(added)).groupBy("company_id")
    sums = [F.sum(c).cast("decimal(22,2)").alias(c) for c in SUMS]
    return together.agg(*(F.sum(c).alias(c) for c in COUNTS), *sums).where("transactions > 0")


def scorecard(companies: DataFrame, totals: DataFrame, threshold: int = 400) -> DataFrame:
    """One row per company, idle ones included, from the stored totals."""
    joined = companies.select("company_id", "company_name", "country").join(totals, "company_id", "left")
    transactions = F.coalesce("transactions", F.lit(0).cast("long"))
    return joined.select(
        "company_id",
        "company_name",
        "country",
        transactions.alias("total_transactions"),
        F.coalesce("approved", F.lit(0).cast("long")).alias("approved_transactions"),
        F.when(F.col("approved_amounts") > 0, F.col("approved_amount")).alias("approved_amount"),
        mean_to_cents(F.col("amount"), F.col("amounts")).alias("sales_average"),
        volume_band(transactions, threshold).alias("volume_band"),
    )


@dataclass(frozen=True)
class Refreshed:
    """The tables a run wrote: corrected ones, the new totals, and what could not be used."""

    transactions: DataFrame
    credit_cards: DataFrame
    totals: DataFrame
    conflicting_batch_rows: DataFrame
    unmatched_deletions: DataFrame
    unmatched_fixes: DataFrame


def refresh(
    txns: DataFrame, totals: DataFrame, batch: DataFrame, deletions: DataFrame, cards: DataFrame, fixes: DataFrame, run_dir: str
) -> Refreshed:
    """Merge the late batch, carry out all requests and change ``totals`` to match; write everything below ``run_dir``.

    A batch id replaces all payments with that id by its one distinct row.  Ids whose batch rows
    differ change nothing and are set aside.  Deletions come last, so they also reach the
    batch.  Running again over the results, with the same batch and requests, changes nothing.
    """
    versions = batch.distinct()
    conflicts = versions.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    conflicting = write_table(batch.join(conflicts, "id", "left_semi").select(batch.columns), f"{run_dir}/conflicting_batch_rows")
    delivered = write_table(versions.join(conflicting.select("id"), "id", "left_anti").select(txns.columns), f"{run_dir}/delivered")
    deleted = deletions.select(F.col("txn_id").alias("id")).distinct()
    touched = write_table(delivered.select("id").unionByName(deleted).distinct(), f"{run_dir}/touched_ids")

    removed = write_table(only_listed(txns.select("id", "business_id", "amount", "declined"), touched, "id"), f"{run_dir}/removed")
    added = delivered.join(deleted, "id", "left_anti").select(txns.columns)
    corrected = without_listed(txns, touched, "id").unionByName(added)
    fixed, unmatched_fixes = corrections.apply_iban_fixes(cards, fixes)
    known = removed.select("id").unionByName(delivered.select("id")).select(F.col("id").alias("txn_id"))
    return Refreshed(
        transactions=write_table(corrected, f"{run_dir}/transactions"),
        credit_cards=write_table(fixed, f"{run_dir}/credit_cards"),
        totals=write_table(changed_totals(totals, removed, added), f"{run_dir}/company_totals"),
        conflicting_batch_rows=conflicting,
        unmatched_deletions=write_table(deletions.join(known, "txn_id", "left_anti"), f"{run_dir}/unmatched_deletions"),
        unmatched_fixes=write_table(unmatched_fixes, f"{run_dir}/unmatched_fixes"),
    )


NIGHTLY_REFRESH_SQL = f"""
WITH versions AS (SELECT DISTINCT * FROM txn_batch),
delivered AS (SELECT * FROM versions WHERE id IN (SELECT id FROM versions GROUP BY id HAVING COUNT(*) = 1)),
corrected AS (
  SELECT * FROM (SELECT * FROM card_txns WHERE id NOT IN (SELECT id FROM delivered) UNION ALL SELECT * FROM delivered)
  WHERE id NOT IN (SELECT txn_id FROM txn_deletions))
{COMPANY_SCORECARD_SQL.replace("card_txns", "corrected")}"""
