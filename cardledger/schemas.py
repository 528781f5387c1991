"""Typed layouts of the star-schema tables.

Each text column carries its declared maximum length in the field metadata
under ``max_length``; the integrity checks read it from there, so a table's
layout and its rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MAX_LENGTH = "max_length"


def _text(name: str, max_length: int) -> T.StructField:
    return T.StructField(name, T.StringType(), True, {MAX_LENGTH: max_length})


MONEY = T.DecimalType(12, 2)

# users: both user files share this layout.
USERS = T.StructType([
    T.StructField("id", T.LongType()),
    _text("name", 50),
    _text("surname", 50),
    _text("phone", 20),
    _text("email", 50),
    _text("birth_date", 50),
    _text("country", 50),
    _text("city", 50),
    _text("postal_code", 10),
    _text("address", 50),
    T.StructField("signup_date", T.DateType()),
    _text("user_segment", 50),
    _text("income_band", 50),
])

COMPANIES = T.StructType([
    _text("company_id", 10),
    _text("company_name", 50),
    _text("phone", 50),
    _text("email", 50),
    _text("country", 50),
    _text("website", 100),
    _text("merchant_category", 50),
    _text("merchant_price_position", 50),
])

CREDIT_CARDS = T.StructType([
    _text("id", 10),
    T.StructField("user_id", T.LongType()),
    _text("iban", 50),
    _text("pan", 50),
    T.StructField("pin", T.IntegerType()),
    T.StructField("cvv", T.IntegerType()),
    _text("track1", 70),
    _text("track2", 70),
    _text("expiring_date", 50),
    _text("card_type", 30),
    T.StructField("card_renewal_flag", T.ByteType()),
])

TRANSACTIONS = T.StructType([
    _text("id", 50),
    _text("card_id", 10),
    _text("business_id", 10),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("amount", MONEY),
    T.StructField("declined", T.ByteType()),
    _text("product_ids", 70),
    T.StructField("user_id", T.LongType()),
    _text("lat", 70),
    _text("longitude", 70),
    T.StructField("discount_amount", MONEY),
    T.StructField("tax_amount", MONEY),
    T.StructField("shipping_amount", MONEY),
    _text("channel", 50),
    _text("campaign_id", 50),
    _text("device_type", 50),
    T.StructField("is_international", T.ByteType()),
    _text("decline_reason", 70),
    T.StructField("distance_km", T.FloatType()),
])

PRODUCTS = T.StructType([
    _text("id", 10),
    _text("product_name", 50),
    _text("price", 50),
    _text("colour", 10),
    T.StructField("weight", T.FloatType()),
    _text("warehouse_id", 10),
    _text("category", 50),
    _text("brand", 50),
    _text("cost", 50),
    T.StructField("launch_date", T.DateType()),
])

CARD_FIXES = T.StructType([
    T.StructField("fix_id", T.LongType()),
    T.StructField("card_id", T.StringType()),
    T.StructField("new_iban", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

TXN_DELETIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``child.column`` must name an existing ``parent.key``."""

    child: str
    column: str
    parent: str
    key: str


# The five star-schema tables and their primary keys (the first column).
STAR_TABLES = {
    "users": USERS,
    "companies": COMPANIES,
    "credit_cards": CREDIT_CARDS,
    "transactions": TRANSACTIONS,
    "products": PRODUCTS,
}

PRIMARY_KEYS = {name: schema.fieldNames()[0] for name, schema in STAR_TABLES.items()}

REFERENCES = (
    Reference("credit_cards", "user_id", "users", "id"),
    Reference("transactions", "user_id", "users", "id"),
    Reference("transactions", "card_id", "credit_cards", "id"),
    Reference("transactions", "business_id", "companies", "company_id"),
)


def declared_lengths(schema: T.StructType) -> dict[str, int]:
    """Text columns of a layout mapped to their declared maximum length."""
    return {f.name: f.metadata[MAX_LENGTH] for f in schema.fields if MAX_LENGTH in f.metadata}


def plain(schema: T.StructType) -> T.StructType:
    """The layout without nullability constraints or metadata, as files are read."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
