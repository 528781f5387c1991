"""Row and column corrections of a table.

Parquet files are immutable, so every correction returns a new DataFrame that
the caller writes to a new location; the source table stays as it was until
the new version replaces it.  None of these needs a shuffle except where a
second table decides which rows change, and there the smaller side (a batch or
a list of requests) is reduced to its distinct keys before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` by column name; columns they omit become NULL.

    Values are cast to the table's types.  A column the table lacks is an
    error, raised before anything is read.
    """
    unknown = [c for c in rows.columns if c not in table.columns]
    if unknown:
        raise ValueError(f"rows name columns the table lacks: {unknown}")
    types = {f.name: f.dataType for f in table.schema.fields}
    typed = rows.select(*[F.col(c).cast(types[c]).alias(c) for c in rows.columns])
    aligned = typed.select(
        *[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema.fields]
    )
    return table.unionByName(aligned)


def update_where(table: DataFrame, condition: Column, column: str, value) -> DataFrame:
    """Set ``column`` to ``value`` on rows where ``condition`` holds; nothing else changes."""
    if column not in table.columns:
        raise ValueError(f"unknown column: {column}")
    new_value = F.when(F.coalesce(condition, F.lit(False)), F.lit(value).cast(table.schema[column].dataType)).otherwise(F.col(column))
    return table.select(*[new_value.alias(c) if c == column else F.col(c) for c in table.columns])


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true; rows where it is NULL stay."""
    return table.where(~F.coalesce(condition, F.lit(False)))


def drop_column(table: DataFrame, column: str) -> DataFrame:
    """The table without ``column``, other columns in order; an unknown name is an error."""
    if column not in table.columns:
        raise ValueError(f"unknown column: {column}")
    return table.drop(column)


def upsert_by_key(table: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Replace rows whose key occurs in ``batch`` by one batch row per key; add new keys.

    Identical repeats in the batch collapse; among differing batch rows of one
    key an arbitrary one wins.  Rows of keys absent from the batch are kept
    unchanged, repeats included.
    """
    latest = batch.dropDuplicates([key]).select(*table.columns)
    kept = table.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest)


def latest_request_per_key(requests: DataFrame, key: str, value: str, order: list[str]) -> DataFrame:
    """The value of each key's winning request: the greatest by ``order``.

    ``max_by`` is an ordinary aggregate, so each map task pre-selects its own
    winner per key and a key with many requests never gathers them in one task.
    """
    return requests.groupBy(key).agg(F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(value))


def normalise_iban(iban: Column) -> Column:
    """IBAN text with every white-space character removed and letters upper-cased."""
    return F.upper(F.regexp_replace(iban, r"\s", ""))


def apply_iban_fixes(cards: DataFrame, fixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the latest non-NULL IBAN request per card; return (cards, unmatched requests).

    The latest request has the greatest ``requested_at``, then the greatest
    ``fix_id``.  Requests naming no card change nothing and are returned.
    """
    usable = fixes.where(F.col("new_iban").isNotNull())
    winners = latest_request_per_key(usable, "card_id", "new_iban", ["requested_at", "fix_id"]).select(
        F.col("card_id").alias("id"), normalise_iban(F.col("new_iban")).alias("fixed_iban"), F.lit(True).alias("fixed")
    )
    joined = cards.join(winners, "id", "left")
    corrected = joined.select(
        *[
            F.when(F.col("fixed"), F.col("fixed_iban")).otherwise(F.col("iban")).alias("iban") if c == "iban" else F.col(c)
            for c in cards.columns
        ]
    )
    unmatched = fixes.join(cards.select(F.col("id").alias("card_id")), "card_id", "left_anti")
    return corrected, unmatched


def remove_listed(table: DataFrame, requests: DataFrame, key: str = "id", requested_key: str = "txn_id") -> tuple[DataFrame, DataFrame]:
    """Drop every row whose key a request names exactly; return (table, unmatched requests)."""
    named = requests.select(F.col(requested_key).alias(key)).distinct()
    kept = table.join(named, key, "left_anti")
    unmatched = requests.join(table.select(F.col(key).alias(requested_key)), requested_key, "left_anti")
    return kept, unmatched


def dedupe_rows(table: DataFrame) -> DataFrame:
    """One copy of each distinct row; NULLs compare equal."""
    return table.dropDuplicates()
