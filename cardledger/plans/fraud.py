"""Signs of card fraud: impossible travel, places where card data may have been stolen, and features for models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.coordinates import is_valid_coordinate
from cardledger.operators.ordered import deal, with_latest, with_previous, with_totals_before
from cardledger.operators.sinks import write_table
from cardledger.plans.sql_snippets import valid_coordinate_sql
from cardledger.session import new_run_dir

EARTH_RADIUS_KM = 6371

#: An hour in microseconds.
HOUR = 3_600_000_000


def great_circle_km(lat: Column, longitude: Column, other_lat: Column, other_longitude: Column) -> Column:
    """Distance between two points on a sphere of the earth's mean radius, by the haversine formula."""
    a, b = F.radians(lat), F.radians(other_lat)
    square = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def micros_between(earlier: Column, later: Column) -> Column:
    """Microseconds from one time without time zone to another; no clock change counts."""
    passed = later - earlier
    days, hours, minutes, seconds = (F.extract(F.lit(unit), passed) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return ((((days.cast("long") * 24 + hours) * 60 + minutes) * 60 + seconds) * 1_000_000).cast("long")


def _at() -> Column:
    """The payment's time as a number of microseconds."""
    return micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("timestamp"))


def impossible_travel(txns: DataFrame, max_speed: float = 1000, min_distance: float = 100) -> DataFrame:
    """Payments too far from the card's previous one to be reached at ``max_speed`` km/h.

    Only payments with a card, a time and a valid place count, declined ones included.  Rows of a card
    that repeat an id are one payment, the earliest.  Payments at the same moment are ordered by id.

    A card with a large share of all payments is compared in many sorted ranges, not in one task.
    """
    placed = txns.where(
        F.col("card_id").isNotNull() & F.col("timestamp").isNotNull() & is_valid_coordinate("lat", 90) & is_valid_coordinate("longitude", 180)
    )
    at = F.struct("timestamp", F.trim("lat").cast("double").alias("lat"), F.trim("longitude").cast("double").alias("longitude"))
    rows = txns.count()
    payments = deal(placed, rows, "card_id", "id").groupBy("card_id", "id").agg(F.min(at).alias("at")).select("card_id", "id", "at.*")
    compared = with_previous(payments, "card_id", ["timestamp", "id"], ["id", "timestamp", "lat", "longitude"], rows=rows).where("previous IS NOT NULL")
    before = F.col("previous")
    return compared.select(
        "card_id",
        "id",
        "timestamp",
        before["id"].alias("previous_id"),
        before["timestamp"].alias("previous_timestamp"),
        great_circle_km(before["lat"], before["longitude"], F.col("lat"), F.col("longitude")).alias("distance_km"),
        (micros_between(before["timestamp"], F.col("timestamp")) / HOUR).alias("hours"),
    ).where((F.col("distance_km") >= min_distance) & (F.col("distance_km") > max_speed * F.col("hours")))


IMPOSSIBLE_TRAVEL_SQL = f"""
WITH payments AS (
  SELECT DISTINCT ON (card_id, id) card_id, id, timestamp,
         radians(CAST(trim(lat) AS DOUBLE)) AS a, radians(CAST(trim(longitude) AS DOUBLE)) AS o
  FROM card_txns
  WHERE card_id IS NOT NULL AND timestamp IS NOT NULL
    AND {valid_coordinate_sql('lat', 90)} AND {valid_coordinate_sql('longitude', 180)}
  ORDER BY card_id, id, timestamp, a, o),
steps AS (
  SELECT *, lag(id) OVER card AS previous_id, lag(timestamp) OVER card AS previous_timestamp,
         lag(a) OVER card AS pa, lag(o) OVER card AS po
  FROM payments WINDOW card AS (PARTITION BY card_id ORDER BY timestamp, id)),
measured AS (
  SELECT card_id, id, timestamp, previous_id, previous_timestamp,
         2 * 6371 * asin(sqrt(least(1, sin((a - pa) / 2) ^ 2 + cos(a) * cos(pa) * sin((o - po) / 2) ^ 2))) AS distance_km,
         date_diff('microsecond', previous_timestamp, timestamp) / 3.6e9 AS hours
  FROM steps WHERE previous_id IS NOT NULL)
SELECT * FROM measured WHERE distance_km >= 100 AND distance_km > 1000 * hours
"""


def compromised_companies(txns: DataFrame, days: int = 30) -> DataFrame:
    """Companies where unusually many cards paid within ``days`` before fraud was suspected elsewhere.

    A payment is hit if a later sign of fraud on its card, at another company, follows in time.  Only the
    next sign matters, or the next one elsewhere if that is at the same company.  So every sign
    first learns of the next one at another company, and every payment then looks up the sign that
    follows it.  No payment is paired with all signs of its card.
    """
    paid = txns.where(F.col("card_id").isNotNull() & F.col("business_id").isNotNull() & F.col("timestamp").isNotNull())
    paid = paid.select("card_id", "business_id", "timestamp", "declined", "decline_reason")
    rows = txns.count()
    suspected = (F.col("declined") == 1) & F.lower("decline_reason").startswith("suspected fraud")
    signs = paid.where(suspected).select("card_id", "business_id", "timestamp").distinct()
    # From the last sign of a card back to its first, "previous" is the one that follows in time.
    latest_first = [F.desc("timestamp"), F.asc("business_id")]
    stepped = signs.withColumn("back", -_at())
    stepped = with_previous(stepped, "card_id", ["back", "business_id"], ["business_id", "timestamp"], "next", rows)
    changed = F.when(F.col("next.business_id") != F.col("business_id"), F.col("next.timestamp"))
    told = with_latest(stepped.withColumn("changed", changed), "card_id", latest_first, "changed", "elsewhere", rows)
    sign = F.struct("business_id", "timestamp", "elsewhere").alias("sign")
    # At the same moment payments come first on the way back, as a sign must be later.
    events = told.select("card_id", "business_id", "timestamp", sign).unionByName(
        paid.select("card_id", "business_id", "timestamp").distinct(), allowMissingColumns=True
    )
    order = [F.desc("timestamp"), F.col("sign").isNotNull(), F.asc("business_id")]
    followed = with_latest(events, "card_id", order, "sign", "follows", 2 * rows).where("sign IS NULL")
    elsewhere = F.when(F.col("follows.business_id") != F.col("business_id"), F.col("follows.timestamp")).otherwise(F.col("follows.elsewhere"))
    hit = F.coalesce(elsewhere <= F.col("timestamp") + F.make_dt_interval(F.lit(days)), F.lit(False))
    per_card = followed.groupBy("business_id", "card_id").agg(F.max(hit).alias("hit"))
    counts = per_card.groupBy("business_id").agg(F.count(F.lit(1)).alias("cards"), F.count_if("hit").alias("hit_cards"))
    counts = write_table(counts, new_run_dir(txns.sparkSession, "hit_cards"))
    overall = counts.select(F.try_divide(F.sum("hit_cards"), F.sum("cards"))).scalar()
    share = F.col("hit_cards") / F.col("cards")
    return counts.select("business_id", "cards", "hit_cards", share.alias("hit_share"), F.try_divide(share, overall).alias("lift"))


COMPROMISED_COMPANIES_SQL = """
WITH paid AS (
  SELECT card_id, business_id, timestamp, coalesce(declined = 1 AND lower(decline_reason) LIKE 'suspected fraud%', FALSE) AS sign
  FROM card_txns WHERE card_id IS NOT NULL AND business_id IS NOT NULL AND timestamp IS NOT NULL),
hits AS (
  SELECT DISTINCT p.business_id, p.card_id FROM paid p JOIN paid s
  ON s.sign AND s.card_id = p.card_id AND s.business_id <> p.business_id
     AND s.timestamp > p.timestamp AND s.timestamp <= p.timestamp + INTERVAL 720 HOUR),
counts AS (
  SELECT business_id, COUNT(*) AS cards, COUNT(h.card_id) AS hit_cards
  FROM (SELECT DISTINCT business_id, card_id FROM paid) LEFT JOIN hits h USING (business_id, card_id) GROUP BY business_id)
SELECT business_id, cards, hit_cards, hit_cards / cards AS hit_share,
       hit_cards / cards / nullif((SELECT SUM(hit_cards) / SUM(cards) FROM counts), 0) AS lift
FROM counts
"""


def _history(payments: DataFrame, key: str, spans: dict[str, int], measures: dict[str, Column], rows: int) -> DataFrame:
    """For every ``key`` and moment with a payment: ``<span>_<measure>`` over the payments at most so many microseconds before, strictly earlier.

    ``measures`` are sums over the payments of one moment.  Each moment also asks for the totals where its spans
    begin; what was added since then lies within the span.  So a key with a large share of all
    payments is sorted in many ranges, like all others.  At most ``rows`` are sorted.
    """
    moments = deal(payments.where(F.col(key).isNotNull()), rows, key, "at").groupBy(key, "at").agg(*(m.alias(name) for name, m in measures.items()))
    asked = moments.withColumn("span", F.explode(F.array(*(F.lit(s).cast("long") for s in (0, *spans.values())))))
    asked = asked.withColumns({m: F.when(F.col("span") == 0, F.col(m)).otherwise(0) for m in measures})
    # The beginning of a span comes before the payments of that moment, which belong to the span.
    order = [F.col(key), F.col("at") - F.col("span"), F.desc("span")]
    told = with_totals_before(asked, order, list(measures), rows=rows)

    def since(span: int, measure: str) -> Column:
        total = F.col("before")[measure]
        return F.sum(F.when(F.col("span") == 0, total).when(F.col("span") == span, -total))

    return deal(told, rows, key, "at").groupBy(key, "at").agg(*(since(span, m).alias(f"{name}_{m}") for name, span in spans.items() for m in measures))


def fraud_features(txns: DataFrame) -> DataFrame:
    """What was known of each payment's card and company just before it.

    Of rows with the same id the first counts, by time, card, company, amount and flag.  Payments at the
    same moment don't see each other.  Counts are 0, and means and shares NULL, where there is nothing to count.
    """
    columns = ["timestamp", "card_id", "business_id", "amount", "declined"]
    # A struct sorts NULLs first; a flag before each value puts them last.
    ordered = F.struct(*(f for c in columns for f in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    # Each payment is sorted once itself and once for each of up to three spans.
    rows = 4 * txns.count()
    first = deal(txns.where(F.col("timestamp").isNotNull()), rows, "id").groupBy("id").agg(F.min(ordered).alias("first"))
    payments = first.select("id", *(F.col(f"first.{c}").alias(c) for c in columns)).withColumn("at", _at()).drop("timestamp")
    payments = write_table(payments, new_run_dir(txns.sparkSession, "payments"))
    count, declines = F.count(F.lit(1)), F.count_if(F.col("declined") == 1)
    of_card = {"n": count, "declines": declines, "amounts": F.count("amount"), "amount": F.coalesce(F.sum("amount"), F.lit(0))}
    of_company = {"n": count, "declines": declines, "flags": F.count("declined")}
    by_card = _history(payments, "card_id", {"card_1h": HOUR, "card_24h": 24 * HOUR, "card_30d": 720 * HOUR}, of_card, rows)
    by_company = _history(payments, "business_id", {"company_1h": HOUR, "company_30d": 720 * HOUR}, of_company, rows)
    known = deal(payments, rows, "card_id", "at").join(by_card, ["card_id", "at"], "left")
    known = deal(known, rows, "business_id", "at").join(by_company, ["business_id", "at"], "left")
    none = F.lit(0).cast("long")
    return known.select(
        "id",
        F.coalesce("card_1h_n", none).alias("card_payments_1h"),
        F.coalesce("card_24h_n", none).alias("card_payments_24h"),
        F.coalesce("card_24h_declines", none).alias("card_declines_24h"),
        F.try_divide(F.col("card_30d_amount").cast("double"), F.col("card_30d_amounts")).alias("card_average_30d"),
        F.coalesce("company_1h_n", none).alias("company_payments_1h"),
        F.try_divide("company_30d_declines", "company_30d_flags").alias("company_decline_share_30d"),
    )


FRAUD_FEATURES_SQL = """
WITH payments AS (
  SELECT DISTINCT ON (id) * FROM card_txns WHERE timestamp IS NOT NULL
  ORDER BY id, timestamp, card_id NULLS LAST, business_id NULLS LAST, amount NULLS LAST, declined NULLS LAST),
cards AS (
  SELECT p.id, COUNT(CASE WHEN e.timestamp >= p.timestamp - INTERVAL 1 HOUR THEN 1 END) AS card_payments_1h,
         COUNT(CASE WHEN e.timestamp >= p.timestamp - INTERVAL 24 HOUR THEN 1 END) AS card_payments_24h,
         COUNT(CASE WHEN e.timestamp >= p.timestamp - INTERVAL 24 HOUR AND e.declined = 1 THEN 1 END) AS card_declines_24h,
         AVG(CAST(e.amount AS DOUBLE)) AS card_average_30d
  FROM payments p LEFT JOIN payments e
    ON e.card_id = p.card_id AND e.timestamp < p.timestamp AND e.timestamp >= p.timestamp - INTERVAL 720 HOUR GROUP BY p.id),
companies AS (
  SELECT p.id, COUNT(CASE WHEN e.timestamp >= p.timestamp - INTERVAL 1 HOUR THEN 1 END) AS company_payments_1h,
         AVG(CASE WHEN e.declined = 1 THEN 1.0 WHEN e.declined IS NOT NULL THEN 0.0 END) AS company_decline_share_30d
  FROM payments p LEFT JOIN payments e
    ON e.business_id = p.business_id AND e.timestamp < p.timestamp AND e.timestamp >= p.timestamp - INTERVAL 720 HOUR GROUP BY p.id)
SELECT * FROM cards JOIN companies USING (id)
"""
