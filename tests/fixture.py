"""A hand-written star schema small enough to work every answer out by hand.

Companies b-1 and b-2 share the name Acme; b-5 never sells.  Card c1 has three
declined payments at the end of its history; product lists mix separators,
repeat a product, name an unknown one and are NULL or empty.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cardledger import schemas

COMPANIES = [
    ("b-1", "Acme", "Germany"),
    ("b-2", "Acme", "Spain"),
    ("b-3", "Borealis", "Germany"),
    ("b-4", "Cirrus", "Italy"),
    ("b-5", "Dormant", "France"),
]

CARDS = [
    ("c1", 1, "IB1", "credit"),
    ("c2", 1, "IB2", "debit"),
    ("c3", 2, "IB3", "CREDIT"),
    ("c4", 2, "IB4", "credit"),
    ("c5", 3, "IB5", "credit"),
]

PRODUCT_IDS = ["1", "2", "11", "12"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# id, card_id, business_id, timestamp, amount, declined, product_ids, user_id
PAYMENTS = [
    ("t1", "c1", "b-1", ts("2024-03-10 09:00:00"), Decimal("100.00"), 0, "1, 2", 1),
    ("t2", "c1", "b-4", ts("2024-03-11 09:00:00"), Decimal("350.00"), 1, "11", 1),
    ("t3", "c1", "b-4", ts("2024-03-12 09:00:00"), Decimal("20.00"), 1, "1, 1", 1),
    ("t4", "c1", "b-1", ts("2024-03-13 00:00:00"), Decimal("400.00"), 1, None, 1),
    ("t5", "c2", "b-2", ts("2024-03-13 23:59:59"), Decimal("400.01"), 0, "2, 99", 1),
    ("t6", "c3", "b-3", ts("2024-03-13 12:00:00"), Decimal("180.00"), 0, "", 2),
    ("t7", "c3", "b-1", ts("2024-03-14 09:00:00"), Decimal("0.01"), 0, "2", 2),
    ("t8", "c4", "b-3", ts("2024-03-14 09:00:00"), Decimal("10.01"), 1, "11", 2),
]


def _full(schema, values: dict) -> tuple:
    return tuple(values.get(f.name) for f in schema.fields)


def companies(spark: SparkSession) -> DataFrame:
    rows = [_full(schemas.COMPANIES, {"company_id": i, "company_name": n, "country": c, "phone": f"tel-{i}"}) for i, n, c in COMPANIES]
    return spark.createDataFrame(rows, schemas.plain(schemas.COMPANIES))


def cards(spark: SparkSession) -> DataFrame:
    rows = [_full(schemas.CREDIT_CARDS, {"id": i, "user_id": u, "iban": b, "card_type": t}) for i, u, b, t in CARDS]
    return spark.createDataFrame(rows, schemas.plain(schemas.CREDIT_CARDS))


def users(spark: SparkSession) -> DataFrame:
    rows = [_full(schemas.USERS, {"id": i, "name": f"name{i}", "surname": f"surname{i}"}) for i in (1, 2, 3)]
    return spark.createDataFrame(rows, schemas.plain(schemas.USERS))


def products(spark: SparkSession) -> DataFrame:
    rows = [_full(schemas.PRODUCTS, {"id": p, "product_name": f"product {p}", "category": "cat"}) for p in PRODUCT_IDS]
    return spark.createDataFrame(rows, schemas.plain(schemas.PRODUCTS))


def payments(spark: SparkSession, rows=None) -> DataFrame:
    names = ["id", "card_id", "business_id", "timestamp", "amount", "declined", "product_ids", "user_id"]
    full = [_full(schemas.TRANSACTIONS, dict(zip(names, r))) for r in (rows or PAYMENTS)]
    return spark.createDataFrame(full, schemas.plain(schemas.TRANSACTIONS))


def replace(rows, payment_id: str, **changes):
    names = ["id", "card_id", "business_id", "timestamp", "amount", "declined", "product_ids", "user_id"]
    out = []
    for r in rows:
        values = dict(zip(names, r))
        if values["id"] == payment_id:
            values.update(changes)
        out.append(tuple(values[n] for n in names))
    return out
