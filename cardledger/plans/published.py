"""Results that later sessions find by name: two tables and a view that keeps up with the payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators.sinks import materialize_table
from cardledger.plans.cards import card_status
from cardledger.plans.products import transaction_products

#: Mean purchase per company, with contacts.  A lasting view can only be stated over named tables.
MARKETING_VIEW = """
CREATE VIEW {namespace}.VistaMarketing AS
WITH totals AS (SELECT business_id, SUM(amount) AS total, COUNT(amount) AS n FROM {namespace}.transactions GROUP BY business_id)
SELECT company_id, company_name AS company, phone, country,
       CAST(ROUND(try_divide(CAST(total AS DECIMAL(22,2)), n), 2) AS DECIMAL(12,2)) AS sales_average
FROM {namespace}.companies JOIN totals ON company_id = business_id
ORDER BY sales_average DESC NULLS LAST, company_id
"""

OBJECTS = {"credit_card_status": "table", "transaction_products": "table", "VistaMarketing": "view"}


def publish(txns: DataFrame, companies: DataFrame, products: DataFrame, namespace: str, location: str) -> None:
    """Save the payments and companies, and over them ``OBJECTS``, as named objects of ``namespace``.

    The two tables keep the rows of now.  The view follows ``<namespace>.transactions``.  If any name is
    taken, nothing is written and its object stays as it was.
    """
    spark = txns.sparkSession
    taken = [name for name in (*OBJECTS, "transactions", "companies") if spark.catalog.tableExists(f"{namespace}.{name}")]
    if taken:
        raise ValueError(f"names taken in {namespace}: {', '.join(taken)}")
    payments = materialize_table(txns, f"{namespace}.transactions", f"{location}/transactions")
    materialize_table(companies, f"{namespace}.companies", f"{location}/companies")
    materialize_table(card_status(payments), f"{namespace}.credit_card_status", f"{location}/credit_card_status")
    materialize_table(transaction_products(payments, products), f"{namespace}.transaction_products", f"{location}/transaction_products")
    spark.sql(MARKETING_VIEW.format(namespace=namespace))


def append_payments(batch: DataFrame, namespace: str) -> None:
    """Add the rows of ``batch``, as they are, to the named payments."""
    named = f"{namespace}.transactions"
    batch.select(batch.sparkSession.table(named).columns).write.insertInto(named)


def row_counts(spark: SparkSession, namespace: str) -> dict[str, int]:
    """Rows of each published object, as a new session sees them."""
    session = spark.newSession()
    return {name: session.table(f"{namespace}.{name}").count() for name in OBJECTS}
