"""A copy of the star schema without personal or card details, in which all links still hold."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.operators.sinks import write_table
from cardledger.plans.integrity import StarTables


def stand_ins(secret: str) -> Callable[[str, str], Column]:
    """A function of kind and column that gives each id of the kind its stand-in.

    It is a keyed hash, so without the secret no id can be tested.  The secret travels with the
    tasks' code and never stands in a query plan, which Spark writes to its logs.
    """
    key = hashlib.sha256(secret.encode()).digest()

    def stand_in(kind: str, column: str) -> Column:
        @F.pandas_udf("string")
        def hashed(ids: pd.Series) -> pd.Series:
            return ids.map(lambda i: hmac.digest(key, f"{kind}:{i}".encode(), "sha256").hex(), na_action="ignore")

        return hashed(F.col(column).cast("string")).alias(column)

    return stand_in


def shareable_schema(star: StarTables, secret: str, tables_dir: str) -> DataFrame:
    """Write the copy below ``tables_dir`` and return its payments.

    Ids of users, cards and payments get stand-ins, the same in every table and every run with the same
    secret.  NULL stays NULL, and references without a parent keep having none.  Places, names,
    contacts and card numbers are left out.
    """
    stand_in = stand_ins(secret)
    replaced = {"id": "payment", "card_id": "card", "user_id": "user"}
    payments = star.transactions.drop("lat", "longitude")
    payments = payments.select(*(stand_in(replaced[c], c) if c in replaced else F.col(c) for c in payments.columns))
    birth_year = F.try_element_at(F.regexp_extract_all("birth_date", F.lit(r"\b[0-9]{4}\b"), F.lit(0)), F.lit(-1)).cast("int")
    users = star.users.select(stand_in("user", "id"), birth_year.alias("birth_year"), "country", "user_segment", "income_band")
    cards = star.credit_cards.select(stand_in("card", "id"), stand_in("user", "user_id"), "card_type", "expiring_date", "card_renewal_flag")
    write_table(users, f"{tables_dir}/users")
    write_table(cards, f"{tables_dir}/credit_cards")
    write_table(star.companies, f"{tables_dir}/companies")
    write_table(star.products, f"{tables_dir}/products")
    return write_table(payments, f"{tables_dir}/transactions")
