"""Analyses about revenue over time and about card holders' activity.

Days are calendar dates of the payment timestamp, which carries no time zone,
so no session time-zone setting can move a payment to another day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.plans.companies import approved

DEFAULT_BAND_DATES = (dt.date(2015, 4, 29), dt.date(2018, 7, 20), dt.date(2024, 3, 13))


def payment_day(timestamp: str = "timestamp") -> Column:
    """Calendar date of a payment timestamp (no time-zone shift)."""
    return F.to_date(F.col(timestamp))


def frequent_users(txns: DataFrame, users: DataFrame, more_than: int = 80) -> DataFrame:
    """Users whose own ``user_id`` has more than ``more_than`` payments.

    The payments are counted per user id first (partial aggregation keeps a
    very active user cheap), then the user rows are semi-joined to the ids that
    pass; each user row of either file is kept, namesakes stay separate.
    """
    busy = (
        txns.where(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("payments"))
        .where(F.col("payments") > F.lit(more_than))
        .select("id")
    )
    return users.join(busy, "id", "left_semi").select("id", "name", "surname")


FREQUENT_USERS_SQL = """
SELECT u.id, u.name, u.surname
FROM (SELECT * FROM users_america UNION ALL SELECT * FROM users_europe) u
WHERE u.id IN (SELECT user_id FROM card_txns WHERE user_id IS NOT NULL
               GROUP BY user_id HAVING COUNT(*) > 80)
"""


def daily_approved_revenue(txns: DataFrame) -> DataFrame:
    """Approved revenue and number of approved payments for every day with one."""
    return approved(txns).groupBy(payment_day().alias("day")).agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("approved_transactions")
    )


DAILY_APPROVED_REVENUE_SQL = """
SELECT CAST(timestamp AS DATE) AS day, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(COUNT(*) AS BIGINT) AS approved_transactions
FROM card_txns WHERE declined = 0 GROUP BY 1
"""


def top_sales_days(txns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` days with the most approved revenue; ties go to the earlier day."""
    daily = approved(txns).groupBy(payment_day().alias("day")).agg(F.sum("amount").alias("total_amount"))
    return daily.orderBy(F.desc_nulls_last("total_amount"), F.asc("day")).limit(k)


TOP_SALES_DAYS_SQL = """
SELECT CAST(timestamp AS DATE) AS day, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount
FROM card_txns WHERE declined = 0 GROUP BY 1
ORDER BY total_amount DESC NULLS LAST, day ASC LIMIT 5
"""


def _on_any_day(timestamp: Column, days: Sequence[dt.date]) -> Column:
    """An OR of half-open timestamp ranges, one per day.

    Written as ranges on the raw column rather than ``to_date(ts) IN (...)`` so
    Parquet row-group statistics can skip data that holds none of the days.
    """
    condition = F.lit(False)
    for day in days:
        start = dt.datetime.combine(day, dt.time())
        condition = condition | (
            (timestamp >= F.lit(start).cast("timestamp_ntz"))
            & (timestamp < F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz"))
        )
    return condition


def transactions_in_band(
    txns: DataFrame,
    companies: DataFrame,
    low: float = 350,
    high: float = 400,
    dates: Sequence[dt.date] = DEFAULT_BAND_DATES,
) -> DataFrame:
    """Company contacts of payments between ``low`` and ``high`` on chosen days, largest first."""
    chosen = txns.where(F.col("amount").between(F.lit(low), F.lit(high)) & _on_any_day(F.col("timestamp"), dates))
    return (
        chosen.select("business_id", "timestamp", "amount")
        .join(companies.select(F.col("company_id").alias("business_id"), "company_name", "phone", "country"), "business_id")
        .select("company_name", "phone", "country", payment_day().alias("date"), "amount")
        .orderBy(F.desc("amount"))
    )


def user_activity_summary(txns: DataFrame) -> DataFrame:
    """Per user id: payments, approved ones and their sum, first and last payment, cards used."""
    is_approved = F.col("declined") == 0
    return (
        txns.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count(F.when(is_approved, F.lit(1))).alias("approved"),
            F.sum(F.when(is_approved, F.col("amount"))).alias("approved_amount"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count_distinct("card_id").alias("cards"),
        )
    )


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(COUNT(CASE WHEN declined = 0 THEN 1 END) AS BIGINT) AS approved,
       CAST(SUM(CASE WHEN declined = 0 THEN amount END) AS DECIMAL(22,2)) AS approved_amount,
       MIN(timestamp) AS first_seen, MAX(timestamp) AS last_seen,
       CAST(COUNT(DISTINCT card_id) AS BIGINT) AS cards
FROM card_txns WHERE user_id IS NOT NULL GROUP BY user_id
"""


def monthly_country_revenue(txns: DataFrame, companies: DataFrame) -> DataFrame:
    """Approved revenue and payments per calendar month and company country.

    The fact is reduced to one row per (company, month) before the join, so
    the join and the final grouping handle only that small aggregate.
    """
    month = F.trunc(payment_day(), "month")
    per_company = approved(txns).groupBy(F.col("business_id").alias("company_id"), month.alias("month")).agg(
        F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("payments")
    )
    return (
        per_company.join(companies.select("company_id", "country"), "company_id")
        .groupBy("month", "country")
        .agg(
            F.sum("amount_sum").cast("decimal(22,2)").alias("total_amount"),
            F.sum("payments").alias("approved_transactions"),
        )
    )


MONTHLY_COUNTRY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', t.timestamp) AS DATE) AS month, c.country,
       CAST(SUM(t.amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(COUNT(*) AS BIGINT) AS approved_transactions
FROM card_txns t JOIN companies c ON t.business_id = c.company_id
WHERE t.declined = 0
GROUP BY 1, 2
"""


def decline_reason_breakdown(txns: DataFrame) -> DataFrame:
    """Declined payments per (decline reason, channel), with each pair's share of its channel's declines.

    The share is a window over the small aggregated result, one partition per
    channel, after partial aggregation has reduced the payments.
    """
    counts = (
        txns.where(F.col("declined") == 1)
        .groupBy("decline_reason", "channel")
        .agg(F.count(F.lit(1)).alias("declines"), F.sum("amount").alias("declined_amount"))
    )
    channel = Window.partitionBy("channel")
    return counts.select(
        "decline_reason",
        "channel",
        "declines",
        "declined_amount",
        (F.col("declines") / F.sum("declines").over(channel)).alias("share_of_channel"),
    )


DECLINE_REASON_BREAKDOWN_SQL = """
WITH d AS (
  SELECT decline_reason, channel, CAST(COUNT(*) AS BIGINT) AS declines,
         CAST(SUM(amount) AS DECIMAL(22,2)) AS declined_amount
  FROM card_txns WHERE declined = 1 GROUP BY 1, 2)
SELECT decline_reason, channel, declines, declined_amount,
       declines / SUM(declines) OVER (PARTITION BY channel) AS share_of_channel
FROM d
"""


def company_revenue_trend(txns: DataFrame, companies: DataFrame) -> DataFrame:
    """Approved revenue per company and month, with the previous calendar month's and the change.

    The previous month's revenue is 0 when the company sold nothing that
    month and NULL for its first month with a sale.  Payments without a
    timestamp form a NULL month, which has no previous month.  The fact is reduced to
    one row per (company, month) before the window, so the window sorts at
    most one row per company and month however busy a company is.
    """
    month = F.trunc(payment_day(), "month")
    monthly = approved(txns).groupBy(F.col("business_id").alias("company_id"), month.alias("month")).agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("approved_transactions")
    )
    by_month = Window.partitionBy("company_id").orderBy(F.asc_nulls_last("month"))
    earlier_month, earlier_amount = F.lag("month").over(by_month), F.lag("total_amount").over(by_month)
    previous = (
        F.when(F.col("month").isNull() | earlier_month.isNull(), F.lit(None))
        .when(earlier_month == F.add_months(F.col("month"), -1), earlier_amount)
        .otherwise(F.lit(0))
        .cast("decimal(22,2)")
    )
    trend = monthly.withColumn("previous_month_amount", previous)
    return trend.join(companies.select("company_id", "company_name"), "company_id").select(
        "company_id",
        "company_name",
        "month",
        "total_amount",
        "approved_transactions",
        "previous_month_amount",
        (F.col("total_amount") - F.col("previous_month_amount")).alias("change"),
    )


COMPANY_REVENUE_TREND_SQL = """
WITH m AS (
  SELECT business_id AS company_id, CAST(date_trunc('month', timestamp) AS DATE) AS month,
         SUM(amount) AS total_amount, CAST(COUNT(*) AS BIGINT) AS approved_transactions
  FROM card_txns WHERE declined = 0 GROUP BY 1, 2),
w AS (
  SELECT *, lag(month) OVER (PARTITION BY company_id ORDER BY month NULLS LAST) AS earlier_month,
         lag(total_amount) OVER (PARTITION BY company_id ORDER BY month NULLS LAST) AS earlier_amount
  FROM m)
SELECT w.company_id, c.company_name, w.month, CAST(w.total_amount AS DECIMAL(22,2)) AS total_amount,
       w.approved_transactions,
       CAST(CASE WHEN w.month IS NULL OR earlier_month IS NULL THEN NULL
                 WHEN earlier_month = CAST(w.month - INTERVAL 1 MONTH AS DATE) THEN earlier_amount
                 ELSE 0 END AS DECIMAL(22,2)) AS previous_month_amount,
       w.total_amount - CASE WHEN w.month IS NULL OR earlier_month IS NULL THEN NULL
                 WHEN earlier_month = CAST(w.month - INTERVAL 1 MONTH AS DATE) THEN earlier_amount
                 ELSE 0 END AS change
FROM w JOIN companies c ON c.company_id = w.company_id
"""
