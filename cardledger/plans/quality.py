"""Data-quality findings that explain surprising answers: bad coordinates,
spelling variants, conflicting deliveries of one id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.coordinates import is_valid_coordinate
from cardledger.operators.listed import maybe_listed
from cardledger.operators.sinks import write_table
from cardledger.session import new_run_dir


def invalid_coordinates(txns: DataFrame) -> DataFrame:
    """Payments whose latitude or longitude is present but not a valid coordinate."""
    checked = txns.select(
        "id",
        "lat",
        "longitude",
        F.coalesce(is_valid_coordinate("lat", 90), F.lit(True)).alias("lat_valid"),
        F.coalesce(is_valid_coordinate("longitude", 180), F.lit(True)).alias("longitude_valid"),
    )
    return checked.where(~F.col("lat_valid") | ~F.col("longitude_valid")).distinct()


INVALID_COORDINATES_SQL = """
WITH v AS (
  SELECT id, lat, longitude,
    CASE WHEN lat IS NULL THEN TRUE
         ELSE regexp_full_match(trim(lat), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              AND abs(TRY_CAST(trim(lat) AS DECIMAL(38,10))) <= 90 END AS lat_valid,
    CASE WHEN longitude IS NULL THEN TRUE
         ELSE regexp_full_match(trim(longitude), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              AND abs(TRY_CAST(trim(longitude) AS DECIMAL(38,10))) <= 180 END AS longitude_valid
  FROM card_txns)
SELECT DISTINCT id, lat, longitude, coalesce(lat_valid, FALSE) AS lat_valid,
       coalesce(longitude_valid, FALSE) AS longitude_valid
FROM v WHERE NOT coalesce(lat_valid, FALSE) OR NOT coalesce(longitude_valid, FALSE)
"""


def country_spelling_variants(companies: DataFrame, users: DataFrame) -> DataFrame:
    """Country values that differ only by letter case or surrounding spaces.

    Rows are first counted per stored value (partial aggregation), so the
    grouping by normal form handles only the distinct spellings.
    """
    values = companies.select("country").unionByName(users.select("country")).where(F.col("country").isNotNull())
    per_value = values.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_value.groupBy(F.lower(F.trim("country")).alias("normal_form"))
        .agg(F.sort_array(F.collect_list("country")).alias("variants"), F.sum("rows").alias("rows"))
        .where(F.size("variants") >= 2)
    )


COUNTRY_SPELLING_VARIANTS_SQL = """
WITH v AS (SELECT country FROM companies UNION ALL SELECT country FROM users_america
           UNION ALL SELECT country FROM users_europe)
SELECT lower(trim(country)) AS normal_form, list_sort(list(DISTINCT country)) AS variants,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM v WHERE country IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT country) >= 2
"""


def transaction_id_conflicts(txns: DataFrame) -> DataFrame:
    """Ids delivered with differing contents: distinct versions and all rows per id.

    Ids are counted on their own first.  Only the rows of repeated ids are then
    compared, by all their columns, with NULL equal to NULL.
    """
    repeated = txns.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    repeated = write_table(repeated, new_run_dir(txns.sparkSession, "repeated_ids"))
    named = repeated.select(F.col("id").alias("repeated_id"))
    rows = maybe_listed(txns, repeated, "id").join(named, F.col("id").eqNullSafe(F.col("repeated_id")), "left_semi")
    versions = rows.groupBy(*txns.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"))
        .where(F.col("versions") >= 2)
    )


TRANSACTION_ID_CONFLICTS_SQL = """
WITH d AS (
  SELECT id, COUNT(*) AS copies FROM card_txns
  GROUP BY id, card_id, business_id, timestamp, amount, declined, product_ids, user_id, lat,
           longitude, discount_amount, tax_amount, shipping_amount, channel, campaign_id,
           device_type, is_international, decline_reason, distance_km)
SELECT id, CAST(COUNT(*) AS BIGINT) AS versions, CAST(SUM(copies) AS BIGINT) AS rows
FROM d GROUP BY id HAVING COUNT(*) >= 2
"""
