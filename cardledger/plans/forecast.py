"""How many payments each company will have in the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def company_volume_forecast(txns: DataFrame, cutoff: dt.date = dt.date(2024, 10, 1), months: int = 3, history: int = 12) -> DataFrame:
    """Expected payments of every company known before ``cutoff``, for each of ``months`` months from then on.

    The forecast is the square of the mean square root of the volumes in the last ``history`` months, or
    since the company's first one.  Months without payments count as 0.  Roots keep a single busy month from
    dominating, and a mean over a year outweighs the chance in the last month.
    """
    start = F.lit(cutoff).cast("date")
    month = F.trunc(F.to_date("timestamp"), "month")
    past = txns.where(F.col("business_id").isNotNull() & (F.col("timestamp") < start.cast("timestamp_ntz")))
    volumes = past.groupBy("business_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    recent = F.col("month") >= F.add_months(start, -history)
    companies = volumes.groupBy("business_id").agg(
        F.coalesce(F.sum(F.when(recent, F.sqrt("n"))), F.lit(0.0)).alias("roots"), F.min("month").alias("first")
    )
    observed = F.least(F.months_between(start, "first"), F.lit(float(history)))
    coming = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later")
    return companies.select("business_id", F.pow(F.col("roots") / observed, 2).alias("expected_transactions"), coming).select(
        "business_id", F.add_months(start, F.col("later")).alias("month"), "expected_transactions"
    )
