"""The star schema's rules applied to the payment tables.

Keys are the first column of each table; references are credit_cards.user_id
and the payments' user_id to users.id, the payments' card_id to
credit_cards.id and business_id to companies.company_id.  Lengths come from
the declared layouts in ``cardledger.schemas``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators import integrity


@dataclass(frozen=True)
class StarTables:
    """The five star-schema tables; ``users`` is both user files together."""

    users: DataFrame
    companies: DataFrame
    credit_cards: DataFrame
    transactions: DataFrame
    products: DataFrame


def primary_key_violations(star: StarTables) -> DataFrame:
    """NULL or repeated keys in every star table, with their row counts."""
    return integrity.primary_key_violations({
        "users": (star.users, "id"),
        "companies": (star.companies, "company_id"),
        "credit_cards": (star.credit_cards, "id"),
        "transactions": (star.transactions, "id"),
        "products": (star.products, "id"),
    })


PRIMARY_KEY_VIOLATIONS_SQL = """
WITH k AS (
  SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS key_value FROM users_america
  UNION ALL SELECT 'users', CAST(id AS VARCHAR) FROM users_europe
  UNION ALL SELECT 'companies', company_id FROM companies
  UNION ALL SELECT 'credit_cards', id FROM credit_cards
  UNION ALL SELECT 'transactions', id FROM card_txns
  UNION ALL SELECT 'products', id FROM products)
SELECT table_name, key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM k
GROUP BY table_name, key_value HAVING key_value IS NULL OR COUNT(*) > 1
"""


def foreign_key_violations(star: StarTables) -> DataFrame:
    """Distinct card and payment rows whose reference names no parent."""
    return integrity.foreign_key_violations([
        ("credit_cards", star.credit_cards, "user_id", star.users, "id"),
        ("card_txns", star.transactions, "user_id", star.users, "id"),
        ("card_txns", star.transactions, "card_id", star.credit_cards, "id"),
        ("card_txns", star.transactions, "business_id", star.companies, "company_id"),
    ])


FOREIGN_KEY_VIOLATIONS_SQL = """
WITH u AS (SELECT id FROM users_america UNION ALL SELECT id FROM users_europe)
SELECT DISTINCT 'credit_cards' AS child_table, id AS child_key, 'user_id' AS fk_column,
       CAST(user_id AS VARCHAR) AS fk_value
FROM credit_cards WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u)
UNION
SELECT DISTINCT 'card_txns', id, 'user_id', CAST(user_id AS VARCHAR)
FROM card_txns WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u)
UNION
SELECT DISTINCT 'card_txns', id, 'card_id', card_id
FROM card_txns WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT id FROM credit_cards)
UNION
SELECT DISTINCT 'card_txns', id, 'business_id', business_id
FROM card_txns WHERE business_id IS NOT NULL
  AND business_id NOT IN (SELECT company_id FROM companies)
"""


def length_violations(star: StarTables) -> DataFrame:
    """Texts longer than declared, in every star table, one pass per table."""
    return integrity.length_violations({
        "users": (star.users, schemas.USERS),
        "companies": (star.companies, schemas.COMPANIES),
        "credit_cards": (star.credit_cards, schemas.CREDIT_CARDS),
        "card_txns": (star.transactions, schemas.TRANSACTIONS),
        "products": (star.products, schemas.PRODUCTS),
    })


def _length_sql(table: str, source: str, key: str, lengths: dict[str, int]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_key, '{c}' AS column_name, "
        f"CAST(length({c}) AS INTEGER) AS length, {n} AS max_length FROM {source} WHERE length({c}) > {n}"
        for c, n in lengths.items()
    )


LENGTH_VIOLATIONS_SQL = (
    "SELECT table_name, row_key, column_name, MAX(length) AS length, MAX(max_length) AS max_length FROM (\n"
    + "\nUNION ALL ".join([
        _length_sql("users", "users_america", "id", schemas.declared_lengths(schemas.USERS)),
        _length_sql("users", "users_europe", "id", schemas.declared_lengths(schemas.USERS)),
        _length_sql("companies", "companies", "company_id", schemas.declared_lengths(schemas.COMPANIES)),
        _length_sql("credit_cards", "credit_cards", "id", schemas.declared_lengths(schemas.CREDIT_CARDS)),
        _length_sql("card_txns", "card_txns", "id", schemas.declared_lengths(schemas.TRANSACTIONS)),
        _length_sql("products", "products", "id", schemas.declared_lengths(schemas.PRODUCTS)),
    ])
    + "\n) GROUP BY table_name, row_key, column_name"
)


# Labels of the rules a payment row can break, in sorted order.
QUARANTINE_REASONS = ("duplicate_id", "too_long", "unknown_card", "unknown_company", "unknown_user")


def quarantine_bad_transactions(
    txns: DataFrame, companies: DataFrame, cards: DataFrame, users: DataFrame
) -> DataFrame:
    """Every payment row with the sorted list of rules it breaks and a quarantine flag.

    Repeated ids are found by a grouped count joined back on the id; unknown
    references by left joins to each parent's distinct keys.
    """
    columns = txns.columns
    repeated = txns.groupBy("id").agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > 1).select(
        "id", F.lit(True).alias("__repeated")
    )
    flagged = txns.join(repeated, "id", "left").select(*columns, F.coalesce("__repeated", F.lit(False)).alias("dup"))
    flagged = integrity.flag_unknown(
        flagged,
        {"business_id": (companies, "company_id"), "card_id": (cards, "id"), "user_id": (users, "id")},
        {"business_id": "unknown_company", "card_id": "unknown_card", "user_id": "unknown_user"},
    )
    flagged = flagged.withColumn("too_long", integrity.is_too_long(schemas.TRANSACTIONS, columns))
    labels = [
        F.when(F.col("dup"), F.lit("duplicate_id")),
        F.when(F.col("too_long"), F.lit("too_long")),
        F.when(F.col("unknown_card"), F.lit("unknown_card")),
        F.when(F.col("unknown_company"), F.lit("unknown_company")),
        F.when(F.col("unknown_user"), F.lit("unknown_user")),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*labels)))
    return flagged.select(*columns, reasons.alias("reasons")).withColumn("quarantined", F.size("reasons") > 0)


QUARANTINE_BAD_TRANSACTIONS_SQL = """
WITH u AS (SELECT id FROM users_america UNION ALL SELECT id FROM users_europe),
d AS (SELECT id FROM card_txns GROUP BY id HAVING COUNT(*) > 1),
f AS (
  SELECT t.id, t.card_id, t.business_id, t.user_id,
    list_sort(list_filter([
      CASE WHEN t.id IN (SELECT id FROM d) THEN 'duplicate_id' END,
      CASE WHEN length(t.id) > 50 OR length(t.card_id) > 10 OR length(t.business_id) > 10
             OR length(t.product_ids) > 70 OR length(t.lat) > 70 OR length(t.longitude) > 70
             OR length(t.decline_reason) > 70 OR length(t.channel) > 50
             OR length(t.campaign_id) > 50 OR length(t.device_type) > 50 THEN 'too_long' END,
      CASE WHEN t.card_id IS NOT NULL AND t.card_id NOT IN (SELECT id FROM credit_cards)
           THEN 'unknown_card' END,
      CASE WHEN t.business_id IS NOT NULL AND t.business_id NOT IN (SELECT company_id FROM companies)
           THEN 'unknown_company' END,
      CASE WHEN t.user_id IS NOT NULL AND t.user_id NOT IN (SELECT id FROM u) THEN 'unknown_user' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM card_txns t)
SELECT id, card_id, business_id, user_id, reasons, len(reasons) > 0 AS quarantined FROM f
"""


def batch_violations(
    batch: DataFrame, existing: DataFrame, companies: DataFrame, cards: DataFrame, users: DataFrame
) -> DataFrame:
    """Every (rule, id) a batch of payments breaks; empty when it may be appended.

    Rules: ``repeated_id`` (NULL or repeated within the batch), ``existing_id``
    (already in the table), ``unknown_company``, ``unknown_card``,
    ``unknown_user`` and ``too_long``.
    """
    repeated = (
        integrity.key_counts(batch, "id").select(F.lit("repeated_id").alias("rule"), F.col("key").alias("id"))
    )
    existing_ids = batch.select("id").join(existing.select("id"), "id", "left_semi").select(
        F.lit("existing_id").alias("rule"), "id"
    )
    unknown = integrity.foreign_key_violations([
        ("batch", batch, "business_id", companies, "company_id"),
        ("batch", batch, "card_id", cards, "id"),
        ("batch", batch, "user_id", users, "id"),
    ])
    rule = F.when(F.col("fk_column") == "business_id", "unknown_company").when(F.col("fk_column") == "card_id", "unknown_card")
    orphans = unknown.select(rule.otherwise("unknown_user").alias("rule"), F.col("child_key").alias("id"))
    too_long = batch.where(integrity.is_too_long(schemas.TRANSACTIONS, batch.columns)).select(
        F.lit("too_long").alias("rule"), "id"
    )
    return integrity.union_all([repeated, existing_ids, orphans, too_long]).distinct()


def card_dimension_violations(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Violations found before adding the cards dimension: (check, row_id, column_name).

    ``key`` for a NULL or repeated card id, ``length`` for a card text longer
    than declared, ``reference`` for a payment whose card id names no card.
    """
    keys = integrity.key_counts(cards, "id").select(
        F.lit("key").alias("check"), F.col("key").alias("row_id"), F.lit("id").alias("column_name")
    )
    lengths = integrity.length_violations({"credit_cards": (cards, schemas.CREDIT_CARDS)}).select(
        F.lit("length").alias("check"), F.col("row_key").alias("row_id"), "column_name"
    )
    references = integrity.foreign_key_violations([("card_txns", txns, "card_id", cards, "id")]).select(
        F.lit("reference").alias("check"), F.col("child_key").alias("row_id"), F.col("fk_column").alias("column_name")
    )
    return keys.unionByName(lengths).unionByName(references).distinct()
