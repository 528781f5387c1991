"""Impossible travel with distances worked out apart, ties, repeats and one card that holds most payments."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger.operators import ordered
from cardledger.plans import fraud

from . import fixture


def _payments(spark, rows):
    """Payments from (id, card, time, latitude, longitude)."""
    plain = fixture.payments(spark, [(i, card, None, time, None, 1, None, None) for i, card, time, _, _ in rows])
    places = spark.createDataFrame([(i, time, lat, lon) for i, _, time, lat, lon in rows], "id string, timestamp timestamp_ntz, a string, o string")
    joined = plain.drop("lat", "longitude").withColumn("n", F.monotonically_increasing_id()).join(places, ["id", "timestamp"])
    return joined.select(*(F.col({"lat": "a", "longitude": "o"}.get(c, c)).alias(c) for c in plain.columns))


def test_distances_times_and_ties(spark):
    noon = dt.datetime(2024, 3, 31, 12)
    rows = [
        ("p1", "c", noon, "0", "0"),
        ("p2", "c", noon + dt.timedelta(hours=1), " 0 ", "10"),  # a thirty-sixth of 40030 km in an hour
        ("p3", "c", noon + dt.timedelta(hours=3), "0.0", "20"),  # as far, in two hours
        ("p5", "c", noon + dt.timedelta(hours=9), "0", "20.5"),  # 56 km away, at once
        ("p4", "c", noon + dt.timedelta(hours=9), "0", "20"),
        ("p6", "c", noon + dt.timedelta(hours=9.5), "95", "0"),  # no valid place
        ("p7", "d", noon, "0", "180"),
        ("p8", "d", noon, "0", "-0"),  # half around, at the same moment
        ("p8", "d", noon + dt.timedelta(days=1), "0", "100"),  # the same payment delivered again
        ("p9", None, noon, "0", "0"),
    ]
    got = {r.id: r for r in fraud.impossible_travel(_payments(spark, rows)).collect()}
    assert {i: r.previous_id for i, r in got.items()} == {"p2": "p1", "p8": "p7"}
    assert got["p2"].distance_km == pytest.approx(1111.949, abs=1e-3) and got["p2"].hours == 1
    assert got["p8"].distance_km == pytest.approx(20015.087, abs=1e-3) and got["p8"].hours == 0


def test_one_card_holds_most_payments(spark):
    """Every tenth payment of the hot card is made on the other side of the world."""
    start = dt.datetime(2024, 1, 1)
    rows = [(f"t{i:04}", "hot", start + dt.timedelta(minutes=i), "10", "100" if i % 10 == 5 else "-80") for i in range(600)]
    rows += [(f"u{i}", f"card{i}", start, "1", "1") for i in range(20)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.previous_id, r.id) for r in fraud.impossible_travel(_payments(spark, rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {(f"t{i - 1:04}", f"t{i:04}") for i in range(1, 600) if i % 10 in (5, 6)}


def test_signs_and_features_of_a_card_with_most_payments(spark):
    """Against a plain calculation; one card and one company hold most rows, and many share a moment."""
    draw = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(500):
        card, firm = draw.choice(["hot"] * 8 + ["c1", "c2", None]), draw.choice(["b-1"] * 5 + ["b-2", "b-3", None])
        declined, reason = draw.choice([(0, None), (0, None), (1, "suspected FRAUD: x"), (1, "limit"), (None, None)])
        amount = draw.choice([None, Decimal("1.00"), Decimal("7.50")])
        rows.append((f"t{i}", card, firm, start + dt.timedelta(hours=draw.randrange(24 * 400)), amount, declined, None, None, reason))
    txns = fixture.payments(spark, [r[:8] for r in rows]).drop("decline_reason")
    txns = txns.join(spark.createDataFrame([(r[0], r[8]) for r in rows], "id string, decline_reason string"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        companies = {r.business_id: (r.cards, r.hit_cards) for r in fraud.compromised_companies(txns, days=5).collect()}
        features = {r.id: tuple(r)[1:] for r in fraud.fraud_features(txns).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    known = [(r[1], r[2], r[3], r[5] == 1 and "FRAUD" in (r[8] or "")) for r in rows if r[1] and r[2]]
    hits = {(f, c) for c, f, t, _ in known for c2, f2, t2, sign in known if sign and c2 == c and f2 != f and t < t2 <= t + dt.timedelta(days=5)}
    assert companies == {f: (len({c for c, f2, *_ in known if f2 == f}), sum(f2 == f for f2, _ in hits)) for f in ("b-1", "b-2", "b-3")}

    def before(row, column, hours):
        return [r for r in rows if row[column] and r[column] == row[column] and dt.timedelta(0) < row[3] - r[3] <= dt.timedelta(hours=hours)]

    def mean(values):
        return pytest.approx(sum(values) / len(values)) if values else None

    for row in rows:
        amounts = [float(r[4]) for r in before(row, 1, 720) if r[4] is not None]
        flags = [r[5] for r in before(row, 2, 720) if r[5] is not None]
        day = before(row, 1, 24)
        want = (len(before(row, 1, 1)), len(day), sum(r[5] == 1 for r in day), mean(amounts), len(before(row, 2, 1)), mean(flags))
        assert features[row[0]] == want, row


def test_large_tables_are_dealt_into_more_ranges(spark, monkeypatch):
    """Invented payments, many for the size of a task set here: no range is much larger than that, and the results stay."""
    cards = spark.range(2000).select(
        F.col("id").cast("string").alias("id"),
        F.when(F.col("id") % 9 > 0, F.concat(F.lit("c"), F.col("id") % 7)).alias("card_id"),
        F.when(F.col("id") % 8 > 0, F.concat(F.lit("b"), F.col("id") % 3)).alias("business_id"),
        F.timestamp_seconds(F.col("id") * 7919 % 5000 * 600).cast("timestamp_ntz").alias("timestamp"),
        (F.col("id") % 50).cast("decimal(12,2)").alias("amount"),
        (F.col("id") % 4 == 0).cast("tinyint").alias("declined"),
        F.when(F.col("id") % 16 == 0, "Suspected fraud").alias("decline_reason"),
        (F.col("id") % 90).cast("string").alias("lat"),
        (F.col("id") % 170).cast("string").alias("longitude"),
    )
    jobs = (fraud.fraud_features, fraud.impossible_travel, fraud.compromised_companies)
    usual = [sorted(map(str, job(cards).collect())) for job in jobs]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 2000 // (3 * parts))
    assert all(usual) and [sorted(map(str, job(cards).collect())) for job in jobs] == usual
    sizes = ordered.write_in_ranges(cards, [F.col("timestamp")], rows=2000).groupBy("_range").count().collect()
    assert len(sizes) > 2 * parts and max(r["count"] for r in sizes) < 2000 // parts
