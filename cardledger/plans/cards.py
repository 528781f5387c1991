"""Analyses about payment cards: recent history, status, use and linked cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.graph import connected_components
from cardledger.operators.listed import maybe_listed
from cardledger.operators.sinks import write_table
from cardledger.operators.topn import latest_n_per_key
from cardledger.session import new_run_dir


def newest_first() -> list:
    """Payment order, newest first; equal timestamps fall back to the larger id, then a decline."""
    return [F.desc("timestamp"), F.desc("id"), F.desc_nulls_last("declined")]


def latest_per_card(txns: DataFrame, n: int = 3) -> DataFrame:
    """Each card's ``n`` latest payments, numbered from 1 (newest); NULL card ids form one group."""
    ranked = latest_n_per_key(txns.select("card_id", "id", "timestamp", "declined", "amount"), "card_id", newest_first(), n)
    return ranked.select("card_id", "position", "id", "timestamp", "declined", "amount")


LATEST_PER_CARD_SQL = """
SELECT card_id, CAST(position AS INTEGER) AS position, id, timestamp, declined, amount FROM (
  SELECT card_id, id, timestamp, declined, amount,
         row_number() OVER (PARTITION BY card_id
                            ORDER BY timestamp DESC, id DESC, declined DESC NULLS LAST) AS position
  FROM card_txns) WHERE position <= 3
"""


def card_status(txns: DataFrame, last_n: int = 3) -> DataFrame:
    """'Inactive' when a card's last ``last_n`` payments hold ``last_n`` declines, else 'Active'.

    A card with fewer payments is Active; all-NULL flags give Inactive.  The
    aggregation reuses the window's partitioning on ``card_id``.
    """
    latest = latest_n_per_key(txns.select("card_id", "id", "timestamp", "declined"), "card_id", newest_first(), last_n)
    declines = latest.groupBy("card_id").agg(F.sum("declined").alias("declines"))
    status = F.when(F.col("declines") < F.lit(last_n), F.lit("Active")).otherwise(F.lit("Inactive"))
    return declines.select("card_id", status.alias("status"))


def active_card_count(status: DataFrame) -> DataFrame:
    """Number of cards, with a non-NULL id, whose status is exactly 'Active'."""
    return status.where((F.col("status") == "Active") & F.col("card_id").isNotNull()).agg(
        F.count(F.lit(1)).alias("active_cards")
    )


def card_iban_lookup(cards: DataFrame, card_id: str = "CcU-2938") -> DataFrame:
    """The IBAN of the card whose id equals ``card_id`` exactly."""
    return cards.where(F.col("id") == F.lit(card_id)).select("id", "iban")


CARD_IBAN_LOOKUP_SQL = """
SELECT id, iban FROM credit_cards WHERE id = 'CcU-2938'
"""


def unused_cards(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Cards that no payment names."""
    used = txns.select(F.col("card_id").alias("id")).distinct()
    return cards.join(used, "id", "left_anti").select("id", "user_id", "card_type")


UNUSED_CARDS_SQL = """
SELECT id, user_id, card_type FROM credit_cards cc
WHERE NOT EXISTS (SELECT 1 FROM card_txns t WHERE t.card_id = cc.id)
"""


def user_card_mismatch(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Payments whose own user differs from the owner of the (existing) card used.

    Each pair of card and user is compared once, and only payments of differing pairs are shuffled.
    """
    owners = cards.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("card_id"), F.col("user_id").alias("card_user_id")
    )
    paid = txns.where(F.col("user_id").isNotNull() & F.col("card_id").isNotNull()).select("id", "card_id", "user_id")
    used = paid.select("card_id", "user_id").distinct().join(owners.distinct(), "card_id")
    differing = write_table(used.where(F.col("user_id") != F.col("card_user_id")), new_run_dir(txns.sparkSession, "differing_owners"))
    pair = F.struct("card_id", "user_id").alias("pair")
    found = maybe_listed(paid.select("*", pair), differing.select(pair), "pair").join(differing, ["card_id", "user_id"])
    return found.select("id", "card_id", "user_id", "card_user_id").distinct()


USER_CARD_MISMATCH_SQL = """
SELECT DISTINCT t.id, t.card_id, t.user_id, cc.user_id AS card_user_id
FROM card_txns t JOIN credit_cards cc ON t.card_id = cc.id
WHERE t.user_id IS NOT NULL AND cc.user_id IS NOT NULL AND t.user_id <> cc.user_id
"""


def card_iban_groups(cards: DataFrame) -> DataFrame:
    """Clusters of cards linked by a shared IBAN or owner, directly or through other cards.

    The cards are edges of a graph whose vertices are IBAN and owner values, so
    no pairs of cards are ever enumerated; connected components of that graph
    are the clusters.  ``group_id`` is the smallest card id of the cluster.
    """
    ids = cards.select(F.col("id").alias("card_id"), "iban", "user_id").where(F.col("card_id").isNotNull())
    edges = ids.select(
        "card_id",
        F.when(F.col("iban").isNotNull(), F.concat(F.lit("iban:"), F.col("iban"))).alias("a"),
        F.when(F.col("user_id").isNotNull(), F.concat(F.lit("user:"), F.col("user_id").cast("string"))).alias("b"),
    )
    labels = connected_components(edges, "card_id", "a", "b")
    sizes = labels.groupBy("group_id").agg(F.count_distinct("card_id").alias("group_size"))
    return labels.join(sizes, "group_id").select("card_id", "group_id", "group_size")


def card_expiry_report(cards: DataFrame, txns: DataFrame, recent_days: int = 90) -> DataFrame:
    """Cards per expiry month, with how many were used recently and how many are up for renewal.

    The expiry text ``MM/DD/YY`` is parsed leniently; a text that does not
    parse falls in the NULL month.  "Recently" means within ``recent_days``
    before the latest payment in the table (a scalar subquery).  Payments are
    reduced to one last-use time per card before the join.
    """
    latest = txns.select(F.max("timestamp")).scalar()
    last_use = txns.where(F.col("card_id").isNotNull()).groupBy(F.col("card_id").alias("id")).agg(
        F.max("timestamp").alias("last_used")
    )
    recent = F.col("last_used") >= (latest - F.expr(f"INTERVAL {int(recent_days)} DAYS"))
    expiry = F.try_to_date(F.col("expiring_date"), "MM/dd/yy")
    return (
        cards.select("id", "expiring_date", "card_renewal_flag")
        .join(last_use, "id", "left")
        .groupBy(F.trunc(expiry, "month").alias("expiry_month"))
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.count(F.when(recent, F.lit(1))).alias("recently_used"),
            F.count(F.when(F.col("card_renewal_flag") == 1, F.lit(1))).alias("renewal_flagged"),
        )
    )


CARD_EXPIRY_REPORT_SQL = """
WITH last_use AS (SELECT card_id, MAX(timestamp) AS last_used FROM card_txns
                  WHERE card_id IS NOT NULL GROUP BY card_id),
latest AS (SELECT MAX(timestamp) AS ts FROM card_txns)
SELECT CAST(date_trunc('month', try_strptime(cc.expiring_date, '%m/%d/%y')) AS DATE) AS expiry_month,
       CAST(COUNT(*) AS BIGINT) AS cards,
       CAST(COUNT(CASE WHEN l.last_used >= (SELECT ts FROM latest) - INTERVAL 90 DAY THEN 1 END) AS BIGINT)
         AS recently_used,
       CAST(COUNT(CASE WHEN cc.card_renewal_flag = 1 THEN 1 END) AS BIGINT) AS renewal_flagged
FROM credit_cards cc LEFT JOIN last_use l ON l.card_id = cc.id
GROUP BY 1
"""


def card_expiry_outreach(cards: DataFrame, txns: DataFrame, users: DataFrame, expires_in_days: int = 60, used_in_days: int = 90) -> DataFrame:
    """Cards in use that expire soon, with their owners' contact details, to remind the owners.

    Days count from the latest payment in the table.  A card whose owner is unknown
    is listed with NULL contact details, and one whose owner's id names two persons with both.
    Cards whose expiry text does not parse are left out.
    """
    latest = txns.select(F.max("timestamp")).scalar()
    expiry = F.try_to_date(F.col("expiring_date"), "MM/dd/yy")
    last_use = txns.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(F.max("timestamp").alias("last_used"))
    in_use = last_use.where(F.col("last_used") >= latest - F.expr(f"INTERVAL {int(used_in_days)} DAYS"))
    due = cards.select(F.col("id").alias("card_id"), "user_id", expiry.alias("expires_on"))
    due = due.where(F.col("expires_on").between(F.to_date(latest), F.date_add(F.to_date(latest), expires_in_days)))
    contacts = users.select(F.col("id").alias("user_id"), "name", "surname", "email", "phone")
    listed = due.join(in_use, "card_id").join(contacts, "user_id", "left").distinct()
    return listed.select("card_id", "expires_on", "last_used", "user_id", "name", "surname", "email", "phone")


CARD_EXPIRY_OUTREACH_SQL = """
WITH latest AS (SELECT MAX(timestamp) AS ts FROM card_txns),
last_use AS (SELECT card_id, MAX(timestamp) AS last_used FROM card_txns GROUP BY card_id),
owners AS (SELECT id, name, surname, email, phone FROM users_america
           UNION ALL SELECT id, name, surname, email, phone FROM users_europe),
due AS (SELECT id AS card_id, user_id, CAST(try_strptime(expiring_date, '%m/%d/%y') AS DATE) AS expires_on FROM credit_cards)
SELECT DISTINCT d.card_id, d.expires_on, l.last_used, d.user_id, o.name, o.surname, o.email, o.phone
FROM due d JOIN last_use l ON l.card_id = d.card_id LEFT JOIN owners o ON o.id = d.user_id, latest
WHERE d.expires_on >= CAST(latest.ts AS DATE) AND d.expires_on <= CAST(latest.ts AS DATE) + 60
  AND l.last_used >= latest.ts - INTERVAL 90 DAY
"""
