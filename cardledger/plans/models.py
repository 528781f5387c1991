"""Learned models over the payments: decline risk and company segments.

Both are Spark ML pipelines trained on features computed with DataFrame
aggregations, so training data never leaves the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.plans.sales import payment_day

SCORING_START = dt.datetime(2023, 1, 1)

RISK_FEATURES = (
    "prior_decline_rate",
    "log_prior_payments",
    "recent_decline_rate",
    "international",
    "log_amount",
    "amount_missing",
)


def card_history_features(txns: DataFrame) -> DataFrame:
    """Per (card, day): the card's payments and declines on all earlier days.

    Payments are first counted per card and day with partial aggregation, so a
    very busy card shrinks to one row per day before any shuffle; the running
    sums then run over at most one row per card and calendar day.  Only earlier
    days are summed, so a feature never sees its own payment or a later one.
    """
    daily = txns.where(F.col("card_id").isNotNull()).groupBy("card_id", payment_day().alias("day")).agg(
        F.count("declined").alias("known"), F.sum("declined").alias("declines")
    )
    earlier = Window.partitionBy("card_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    recent = Window.partitionBy("card_id").orderBy("day").rowsBetween(-3, -1)
    return daily.select(
        "card_id",
        "day",
        F.coalesce(F.sum("known").over(earlier), F.lit(0)).alias("prior_known"),
        F.coalesce(F.sum("declines").over(earlier), F.lit(0)).alias("prior_declines"),
        F.coalesce(F.sum("known").over(recent), F.lit(0)).alias("recent_known"),
        F.coalesce(F.sum("declines").over(recent), F.lit(0)).alias("recent_declines"),
    )


def risk_features(txns: DataFrame, base_rate: float = 0.1, weight: float = 5.0) -> DataFrame:
    """Payments with the model's features; decline rates are smoothed toward ``base_rate``."""
    history = card_history_features(txns)
    rows = txns.select(
        "id", "card_id", "timestamp", "declined", "amount", "is_international", payment_day().alias("day")
    ).join(history, ["card_id", "day"], "left")

    def smoothed(declines, known):
        return (F.coalesce(declines, F.lit(0)) + F.lit(base_rate * weight)) / (F.coalesce(known, F.lit(0)) + F.lit(weight))

    return rows.select(
        "id",
        "timestamp",
        F.col("declined").cast("double").alias("label"),
        smoothed(F.col("prior_declines"), F.col("prior_known")).alias("prior_decline_rate"),
        F.log1p(F.coalesce(F.col("prior_known"), F.lit(0))).alias("log_prior_payments"),
        smoothed(F.col("recent_declines"), F.col("recent_known")).alias("recent_decline_rate"),
        F.coalesce(F.col("is_international").cast("double"), F.lit(0.0)).alias("international"),
        F.log1p(F.coalesce(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        F.col("amount").isNull().cast("double").alias("amount_missing"),
    )


def train_decline_model(features: DataFrame, before: dt.datetime = SCORING_START) -> PipelineModel:
    """Fit a logistic regression on labelled payments strictly before ``before``."""
    training = features.where(F.col("label").isNotNull() & (F.col("timestamp") < F.lit(before).cast("timestamp_ntz")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001, standardization=True),
    ])
    return pipeline.fit(training)


def score_declines(model: PipelineModel, features: DataFrame) -> DataFrame:
    """One decline probability per distinct payment id."""
    scored = model.transform(features).select("id", vector_to_array("probability")[1].alias("p"))
    return scored.groupBy("id").agg(F.max("p").alias("decline_probability"))


def decline_risk_model(txns: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Train on payments before 2023, score every id; with ``work_dir``, persist the work.

    With ``work_dir`` the features are written once as a Parquet table there
    (fitting and scoring read them several times, and the lineage is cut at a
    reliable copy) and the fitted pipeline is saved to ``work_dir/model``.
    """
    features = risk_features(txns)
    if work_dir:
        features.write.mode("errorifexists").parquet(f"{work_dir}/features")
        features = txns.sparkSession.read.parquet(f"{work_dir}/features")
    model = train_decline_model(features)
    if work_dir:
        model.write().save(f"{work_dir}/model")
    return score_declines(model, features)


SEGMENT_FEATURES = (
    "log_payments",
    "approved_share",
    "log_mean_amount",
    "international_share",
    "log_users_per_card",
)


def company_profiles(txns: DataFrame, companies: DataFrame) -> DataFrame:
    """Sales profile per company: volume, approval, basket size, reach; idle companies get zeros."""
    per_company = txns.groupBy(F.col("business_id").alias("company_id")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg(F.when(F.col("declined").isNotNull(), (F.col("declined") == 0).cast("double"))).alias("approved_share"),
        F.avg(F.col("amount").cast("double")).alias("mean_amount"),
        F.avg(F.col("is_international").cast("double")).alias("international_share"),
        F.approx_count_distinct("user_id", 0.05).alias("users"),
        F.approx_count_distinct("card_id", 0.05).alias("cards"),
    )
    profiles = companies.select("company_id", "company_name", "country").join(per_company, "company_id", "left")
    return profiles.select(
        "company_id",
        "company_name",
        "country",
        F.coalesce("payments", F.lit(0)).alias("payments"),
        F.log1p(F.coalesce("payments", F.lit(0))).alias("log_payments"),
        F.coalesce("approved_share", F.lit(0.0)).alias("approved_share"),
        F.log1p(F.coalesce("mean_amount", F.lit(0.0))).alias("log_mean_amount"),
        F.coalesce("international_share", F.lit(0.0)).alias("international_share"),
        F.log1p(F.coalesce(F.col("users") / F.greatest(F.col("cards"), F.lit(1)), F.lit(0.0))).alias("log_users_per_card"),
    )


def company_segments(txns: DataFrame, companies: DataFrame, k: int = 4, seed: int = 7, model_path: str | None = None) -> DataFrame:
    """K-means segments of companies by standardised sales profile."""
    profiles = company_profiles(txns, companies)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(profiles)
    if model_path:
        model.write().save(model_path)
    return model.transform(profiles).select(
        "company_id", "company_name", "country", "segment", "payments", *SEGMENT_FEATURES
    )
