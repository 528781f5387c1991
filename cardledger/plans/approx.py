"""Sketch-based estimates for dashboards that need a number fast.

Distinct counts use HyperLogLog sketches and quantiles a Greenwald-Khanna
summary (``percentile_approx``).  Both are ordinary aggregates: every map task
builds a sketch of bounded size per group, and only the sketches are shuffled and
merged.  Where there are many groups, ``hll_sketch_agg`` is used, whose sketches
start small and grow with what they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.products import product_tokens
from cardledger.plans.companies import approved
from cardledger.plans.sales import payment_day

# Relative standard deviation of the HyperLogLog++ distinct counts: 1% keeps
# the estimates within 5% with a wide margin (5 standard deviations).
DISTINCT_RSD = 0.01
# Base-2 logarithm of the buckets of a growing sketch: standard errors of 0.8% and 0.4%.
COMPANY_BUCKETS, PRODUCT_BUCKETS = 14, 16
# Accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def _distinct(column: str, buckets: int) -> Column:
    """Aggregate: the estimated number of distinct non-NULL values; 0 if there are none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, buckets)), F.lit(0)).cast("double")


def approx_distinct_users_per_company(txns: DataFrame, buckets: int = COMPANY_BUCKETS) -> DataFrame:
    """Estimated distinct users per non-NULL business id."""
    return (
        txns.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(_distinct("user_id", buckets).alias("distinct_users"))
    )


def approx_amount_quantiles_per_company(txns: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile of the amounts per business id."""
    quantiles = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        txns.where(F.col("business_id").isNotNull() & F.col("amount").isNotNull())
        .groupBy("business_id")
        .agg(quantiles.alias("q"))
        .select("business_id", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))
    )


def approx_top_products(txns: DataFrame, products: DataFrame, k: int = 20, buckets: int = PRODUCT_BUCKETS) -> DataFrame:
    """The ``k`` products listed by the most distinct transaction ids, with their estimated counts.

    Each task keeps one sketch of transaction ids per product, so repeated deliveries
    count once and only sketches are shuffled, however popular a product is.
    """
    listed = txns.select("id", F.explode(F.array_distinct(product_tokens("product_ids"))).alias("product_id"))
    counts = listed.groupBy("product_id").agg(_distinct("id", buckets).alias("times_sold"))
    known = counts.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    return known.orderBy(F.desc("times_sold"), F.asc("product_id")).limit(k)


def approx_daily_active_cards(txns: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct cards with an approved payment, per day."""
    return (
        approved(txns)
        .where(F.col("card_id").isNotNull())
        .groupBy(payment_day().alias("day"))
        .agg(F.approx_count_distinct("card_id", rsd).cast("double").alias("active_cards"))
    )
