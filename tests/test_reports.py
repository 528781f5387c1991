"""Column profiles, shareable copies and forecasts against plain calculations over the sample tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from cardledger import jobs
from cardledger.plans import forecast, profile
from cardledger.sources import tables as src


def test_profile_of_odd_values(spark):
    rows = [(" ", 1.5, dt.date(2020, 1, 1)), ("é𝄞", float("nan"), None), ("", -2.0, dt.date(2019, 5, 1)), ("Z", None, None), ("Z", None, None), (None, None, None)]
    table = spark.createDataFrame(rows, "`a.b` string, x double, d date")
    got = {r.column_name: tuple(r)[2:] for r in profile.table_profile({"t": table, "none": table.limit(0)}).where("table_name = 't'").collect()}
    assert got == {
        "a.b": (6, 1, 2, 4, "", "é𝄞", 2),
        "x": (6, 3, 0, 3, "-2.0", "NaN", None),
        "d": (6, 4, 0, 2, "2019-05-01", "2020-01-01", None),
    }


def test_profile_estimates(spark, sf001):
    txns = src.transactions(spark, sf001)
    got = {r.column_name: r for r in jobs.table_profile(spark, sf001).where("table_name = 'transactions'").collect()}
    exact = txns.agg(*(F.count_distinct(c).alias(c) for c in txns.columns)).first()
    assert set(got) == set(txns.columns)
    for name, r in got.items():
        assert abs(r.distinct_values - exact[name]) <= (0.05 * exact[name] if exact[name] >= 20 else 1), name


def test_shareable_copy_keeps_links(spark, odd):
    txns, cards = src.transactions(spark, odd), src.credit_cards(spark, odd)
    one, again, other = (jobs.shareable_schema(spark, odd, secret) for secret in ("a secret", "a secret", "another"))
    assert one.exceptAll(again).count() == 0 and one.join(other, "id").count() == 0
    assert "lat" not in one.columns and one.count() == txns.count()
    folder = one.inputFiles()[0].removeprefix("file:").rsplit("/transactions/", 1)[0]
    copied = spark.read.parquet(f"{folder}/credit_cards")
    assert copied.columns == ["id", "user_id", "card_type", "expiring_date", "card_renewal_flag"]
    for column in ("id", "card_id", "user_id"):
        groups = [Counter(r["count"] for r in t.groupBy(column).count().where(f"{column} IS NOT NULL").collect()) for t in (txns, one)]
        assert groups[0] == groups[1] and txns.where(f"{column} IS NULL").count() == one.where(f"{column} IS NULL").count()
    linked = [t.join(c, t.card_id == c.id, "left_semi").agg(F.count("id"), F.sum("amount")).first() for t, c in ((txns, cards), (one, copied))]
    assert linked[0] == linked[1] and linked[0][0] > 0
    years = {r.birth_year for r in spark.read.parquet(f"{folder}/users").collect()}
    assert len(years) > 10 and all(y is None or 1900 < y < 2030 for y in years)


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    txns = src.transactions(spark, f"{data_root}/sf0.1")
    rows = forecast.company_volume_forecast(txns).collect()
    volumes = {(r.business_id, r.month): r["count"] for r in txns.groupBy("business_id", F.trunc(F.to_date("timestamp"), "month").alias("month")).count().collect()}
    last = dt.date(2024, 9, 1)
    known = {b for b, month in volumes if b is not None and month is not None and month <= last}
    assert {(r.business_id, r.month) for r in rows} == {(b, dt.date(2024, m, 1)) for b in known for m in (10, 11, 12)}
    errors = [0.0, 0.0]
    for r in rows:
        true = math.sqrt(volumes.get((r.business_id, r.month), 0))
        errors[0] += (math.sqrt(r.expected_transactions) - true) ** 2
        errors[1] += (math.sqrt(volumes.get((r.business_id, last), 0)) - true) ** 2
    assert errors[0] <= 0.8 * errors[1]
