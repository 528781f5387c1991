"""Monthly statements of the bank accounts behind the cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.corrections import normalise_iban
from cardledger.operators.ordered import with_latest
from cardledger.operators.sinks import write_table


def consistent_rows(txns: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every distinct row of the ids that have only one, and the other ids with their rows' number.

    Only rows of repeated ids are compared with each other.
    """
    counts = txns.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = write_table(counts.select("id"), f"{work_dir}/repeated_ids")
    versions = write_table(txns.join(repeated, "id", "left_semi").select(txns.columns).distinct(), f"{work_dir}/versions")
    conflicts = write_table(versions.groupBy("id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1"), f"{work_dir}/conflicting_ids")
    single = txns.join(repeated, "id", "left_anti").unionByName(versions.join(conflicts, "id", "left_anti"))
    return single, conflicts


def account_statements(txns: DataFrame, cards: DataFrame, fixes: DataFrame, work_dir: str) -> DataFrame:
    """Payments, cards and the sum charged to every account in each month.

    A payment is charged to the IBAN that its card had at that moment: the latest correction requested by
    then, or else the card's own.  Ids whose rows differ are charged to nobody and are written to
    ``<work_dir>/conflicting_ids``.

    Payments and corrections of a card form one timeline, on which each payment looks up the last correction.
    """
    rows, _ = consistent_rows(txns, work_dir)
    charged = rows.where((F.col("declined") == 0) & F.col("timestamp").isNotNull())
    payments = charged.join(cards.select(F.col("id").alias("card_id"), "iban"), "card_id").select(
        "card_id", F.col("timestamp").alias("at"), "amount", normalise_iban(F.col("iban")).alias("own_iban"), F.lit(True).alias("is_payment")
    )
    corrections = fixes.where(F.col("new_iban").isNotNull()).select(
        "card_id", F.col("requested_at").alias("at"), "fix_id", normalise_iban(F.col("new_iban")).alias("new_iban"), F.lit(False).alias("is_payment")
    )
    timeline = payments.unionByName(corrections, allowMissingColumns=True)
    order = [F.asc("at"), F.asc("is_payment"), F.asc("fix_id")]
    placed = with_latest(timeline, "card_id", order, "new_iban", "latest", txns.count() + fixes.count()).where("is_payment")
    month = F.trunc(F.to_date("at"), "month").alias("month")
    per_card = placed.groupBy(F.coalesce("latest", "own_iban").alias("iban"), month, "card_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")
    )
    return per_card.groupBy("iban", "month").agg(
        F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("cards"), F.sum("amount").cast("decimal(22,2)").alias("amount")
    )


ACCOUNT_STATEMENTS_SQL = r"""
WITH versions AS (SELECT DISTINCT * FROM card_txns),
charged AS (
  SELECT t.card_id, t.timestamp, t.amount, c.iban AS own_iban FROM versions t JOIN credit_cards c ON c.id = t.card_id
  WHERE declined = 0 AND timestamp IS NOT NULL AND t.id IN (SELECT id FROM versions GROUP BY id HAVING COUNT(*) = 1)),
placed AS (
  SELECT p.*, coalesce((SELECT f.new_iban FROM card_fixes f
                        WHERE f.card_id = p.card_id AND f.new_iban IS NOT NULL AND f.requested_at <= p.timestamp
                        ORDER BY f.requested_at DESC, f.fix_id DESC LIMIT 1), own_iban) AS iban FROM charged p)
SELECT upper(regexp_replace(iban, '\s', '', 'g')) AS iban, CAST(date_trunc('month', timestamp) AS DATE) AS month,
       COUNT(*) AS payments, COUNT(DISTINCT card_id) AS cards, CAST(SUM(amount) AS DECIMAL(22,2)) AS amount
FROM placed GROUP BY 1, 2
"""
