"""Analyses about products named in the payments' product lists.

The tokens of a transaction id are gathered into one set; duplicates across
repeated deliveries and repeated tokens collapse in one shuffle keyed by the
id, which moves each id once and spreads evenly however popular a product is.  Counting per product
then runs on those pairs with partial aggregation, and only the small
per-product result meets the products table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.products import lists_product, product_tokens
from cardledger.plans.companies import approved
from cardledger.plans.sql_snippets import tokens_sql


def tokens_per_id(txns: DataFrame) -> DataFrame:
    """``transaction_id``, its distinct ``tokens`` and those that an approved payment lists (``approved``).

    Analyses of the same payments can share this table once it is written.
    """
    token = F.explode(F.array_distinct(product_tokens("product_ids"))).alias("token")
    listed = txns.select(F.col("id").alias("transaction_id"), "declined", token)
    in_approved = F.when(F.col("declined") == 0, F.col("token"))
    return listed.groupBy("transaction_id").agg(F.collect_set("token").alias("tokens"), F.collect_set(in_approved).alias("approved"))


def _pairs(per_id: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Distinct (transaction_id, product_token) pairs of the product lists."""
    return per_id.select("transaction_id", F.explode(tokens).alias("product_token"))


def transaction_products(txns: DataFrame, products: DataFrame, per_id: DataFrame | None = None) -> DataFrame:
    """The bridge table: one row per transaction id and known product it lists.

    Here and below, ``per_id`` is the written ``tokens_per_id`` of ``txns``, if there is one.
    """
    known = products.select(F.col("id").alias("product_token"))
    return (
        _pairs(per_id or tokens_per_id(txns))
        .join(known, "product_token", "left_semi")
        .select("transaction_id", F.col("product_token").alias("product_id"))
    )


TRANSACTION_PRODUCTS_SQL = f"""
SELECT DISTINCT t.id AS transaction_id, p.id AS product_id
FROM (SELECT id, unnest({tokens_sql('product_ids')}) AS token FROM card_txns) t
JOIN products p ON p.id = t.token
"""


def _sales_per_product(pairs: DataFrame, products: DataFrame) -> DataFrame:
    counts = pairs.groupBy("product_token").agg(F.count(F.lit(1)).alias("times_sold"))
    return (
        products.select(F.col("id").alias("product_id"), "product_name", "category")
        .join(counts, F.col("product_id") == F.col("product_token"), "left")
        .select(
            "product_id",
            "product_name",
            "category",
            F.coalesce(F.col("times_sold"), F.lit(0).cast("bigint")).alias("times_sold"),
        )
    )


def product_sales(products: DataFrame, txns: DataFrame, per_id: DataFrame | None = None) -> DataFrame:
    """Transactions listing each product, declined ones included, most sold first.

    By definition the result is empty unless at least one
    payment was approved (an uncorrelated EXISTS gate).
    """
    gate = approved(txns).exists()
    return (
        _sales_per_product(_pairs(per_id or tokens_per_id(txns)), products)
        .where(gate)
        .orderBy(F.desc("times_sold"), F.asc("product_id"))
    )


def product_sales_approved(products: DataFrame, txns: DataFrame, per_id: DataFrame | None = None) -> DataFrame:
    """Approved transactions listing each product, most sold first; no gate."""
    return _sales_per_product(_pairs(per_id or tokens_per_id(approved(txns)), "approved"), products).orderBy(
        F.desc("times_sold"), F.asc("product_id")
    )


def transactions_with_product(txns: DataFrame, product_id: str = "1") -> DataFrame:
    """Payments, repeats included, whose list names ``product_id``; no shuffle."""
    return txns.where(lists_product("product_ids", product_id)).select("id", "product_ids")


TRANSACTIONS_WITH_PRODUCT_SQL = f"""
SELECT id, product_ids FROM card_txns WHERE list_contains({tokens_sql('product_ids')}, '1')
"""


def unknown_product_references(txns: DataFrame, products: DataFrame, per_id: DataFrame | None = None) -> DataFrame:
    """(transaction id, token) pairs whose token names no product."""
    known = products.select(F.col("id").alias("product_token"))
    return _pairs(per_id or tokens_per_id(txns)).join(known, "product_token", "left_anti").select("transaction_id", "product_token")


UNKNOWN_PRODUCT_REFERENCES_SQL = f"""
SELECT DISTINCT t.id AS transaction_id, t.token AS product_token
FROM (SELECT id, unnest({tokens_sql('product_ids')}) AS token FROM card_txns) t
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = t.token)
"""
