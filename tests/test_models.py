"""The decline model ranks held-out payments well and never trains on the scoring period."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cardledger.plans import models
from cardledger.sources import tables as src


def test_decline_model_auc_on_later_payments(spark, sf001):
    txns = src.transactions(spark, sf001)
    scores = models.decline_risk_model(txns)
    assert scores.count() == txns.select("id").distinct().count()
    held_out = txns.where((F.col("timestamp") >= F.lit(models.SCORING_START)) & F.col("declined").isNotNull())
    joined = held_out.join(scores, "id").select(F.col("declined").cast("double").alias("label"), F.col("decline_probability").alias("score"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC").evaluate(joined)
    assert auc >= 0.65
    assert scores.where((F.col("decline_probability") < 0) | (F.col("decline_probability") > 1)).count() == 0


def test_history_features_use_only_earlier_days(spark):
    import datetime as dt

    rows = [("c", dt.datetime(2020, 1, 1, 10), 1), ("c", dt.datetime(2020, 1, 1, 11), 1), ("c", dt.datetime(2020, 1, 2, 9), 0)]
    txns = spark.createDataFrame(rows, "card_id string, timestamp timestamp_ntz, declined tinyint")
    history = {r.day: (r.prior_known, r.prior_declines) for r in models.card_history_features(txns).collect()}
    assert history[dt.date(2020, 1, 1)] == (0, 0)
    assert history[dt.date(2020, 1, 2)] == (2, 2)


def test_segments_cover_every_company(spark, sf001):
    firms = src.companies(spark, sf001)
    segments = models.company_segments(src.transactions(spark, sf001), firms, k=3)
    assert segments.count() == firms.count()
    assert {r.segment for r in segments.collect()} <= {0, 1, 2}
