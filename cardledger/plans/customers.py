"""How long customers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.plans.companies import approved


def customer_retention(txns: DataFrame) -> DataFrame:
    """Of the customers of each starting month, how many pay in every later month; months without any show 0.

    Each customer is reduced to the set of months with a payment, which is bounded by the calendar.
    All that follows works on one row per starting month and month.
    """
    month = F.trunc(F.to_date("timestamp"), "month")
    paid = approved(txns).where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    months = paid.groupBy("user_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counted = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users"))
    last = F.max("month").over(Window.partitionBy())
    cohorts = counted.withColumn("last", last).where("month = cohort_month")
    later = F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))
    grid = cohorts.select("cohort_month", F.col("active_users").alias("cohort_size"), F.explode(later).alias("months_later"))
    grid = grid.withColumn("month", F.add_months("cohort_month", F.col("months_later")))
    users = F.coalesce("active_users", F.lit(0).cast("long"))
    return grid.join(counted, ["cohort_month", "month"], "left").select(
        "cohort_month", "months_later", "cohort_size", users.alias("active_users"), (users / F.col("cohort_size")).alias("retention")
    )


CUSTOMER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', timestamp) AS DATE) AS month
  FROM card_txns WHERE declined = 0 AND user_id IS NOT NULL AND timestamp IS NOT NULL),
first AS (SELECT user_id, MIN(month) AS cohort_month FROM active GROUP BY user_id),
cohorts AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_size,
         unnest(range(0, date_diff('month', cohort_month, (SELECT MAX(month) FROM active)) + 1)) AS months_later
  FROM cohorts)
SELECT g.cohort_month, CAST(g.months_later AS INTEGER) AS months_later, g.cohort_size,
       COUNT(a.user_id) AS active_users, COUNT(a.user_id) / g.cohort_size AS retention
FROM grid g JOIN first f USING (cohort_month)
LEFT JOIN active a ON a.user_id = f.user_id AND date_diff('month', g.cohort_month, a.month) = g.months_later
GROUP BY g.cohort_month, g.months_later, g.cohort_size
"""
