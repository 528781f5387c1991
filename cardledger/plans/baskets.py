"""What customers buy together, and what to offer them next."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.products import product_tokens
from cardledger.operators.ordered import with_rank
from cardledger.operators.sinks import write_table
from cardledger.operators.topn import latest_n_per_key
from cardledger.plans.companies import approved
from cardledger.plans.sql_snippets import tokens_sql
from cardledger.session import new_run_dir


def _bought(txns: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``product_id`` for each known product on an approved payment's list."""
    listed = approved(txns).select(*columns, F.explode(F.array_distinct(product_tokens("product_ids"))).alias("product_id"))
    return listed.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")


def products_bought_together(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of products on one approved payment id: how often, and how much more than by chance.

    The products of an id form one sorted list, and each product is paired with those after it and
    with itself, so one count gives the pairs, the single products and the number of baskets.
    """
    baskets = _bought(txns, products, "id").groupBy("id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
    firsts = baskets.select("basket", F.posexplode("basket").alias("place", "product_a"))
    pairs = firsts.select("place", "product_a", F.explode(F.slice("basket", F.col("place") + 1, F.size("basket"))).alias("product_b"))
    opens = (F.col("place") == 0) & (F.col("product_a") == F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"), F.count_if(opens).alias("baskets"))
    counts = write_table(counted, new_run_dir(txns.sparkSession, "product_pairs"))
    n_baskets = counts.agg(F.coalesce(F.sum("baskets"), F.lit(0))).first()[0]
    single = counts.where("product_a = product_b")
    of_a = single.select("product_a", F.col("together").cast("double").alias("n_a"))
    of_b = single.select("product_b", F.col("together").cast("double").alias("n_b"))
    return counts.where("product_a < product_b").join(of_a, "product_a").join(of_b, "product_b").select(
        "product_a",
        "product_b",
        "together",
        (F.col("together") / F.col("n_a")).alias("share_of_a"),
        (F.col("together") / F.col("n_b")).alias("share_of_b"),
        (F.col("together") * F.lit(float(n_baskets)) / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH listed AS (SELECT id, unnest({tokens_sql('product_ids')}) AS product FROM card_txns WHERE declined = 0),
bridge AS (SELECT DISTINCT id, product FROM listed WHERE product IN (SELECT id FROM products)),
single AS (SELECT product, COUNT(*) AS n FROM bridge GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS together
  FROM bridge a JOIN bridge b ON a.id = b.id AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, together, together / a.n AS share_of_a, together / b.n AS share_of_b,
       together * (SELECT COUNT(DISTINCT id) FROM bridge)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.product = product_a JOIN single b ON b.product = product_b
"""

#: Related products kept for each product, and the number of purchases by which rare pairs are held back.
RELATED, CAUTION = 10, 25

#: Up to so many products, what the model knows of them is sent to every task.
SENT_PRODUCTS = 250_000


@dataclass(frozen=True)
class Recommender:
    """What past purchases say, as three saved tables.

    * ``bought``: ``user_id`` and ``product_id`` of every purchase, once
    * ``popular``: ``product_id``, its ``buyers`` and its ``place`` by them
    * ``related``: ``product_id``, ``offer`` and ``boost``, the logarithm of how much more than by chance both are bought together
    """

    bought: DataFrame
    popular: DataFrame
    related: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recommender:
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in ("bought", "popular", "related")))


def purchases(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct ``user_id`` and ``product_id`` of the approved payments that have a user and a time."""
    known = txns.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return _bought(known, products, "user_id").select("user_id", "product_id").distinct()


def train_recommender(txns: DataFrame, products: DataFrame, cutoff: dt.date, path: str) -> Recommender:
    """Learn from the payments before ``cutoff`` and save the model below ``path``."""
    past = txns.where(F.col("user_id").isNotNull() & (F.col("timestamp") < F.lit(dt.datetime.combine(cutoff, dt.time())).cast("timestamp_ntz")))
    bought = write_table(purchases(past, products), f"{path}/bought")
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    write_table(with_rank(buyers, [F.desc("buyers"), F.asc("product_id")], "place"), f"{path}/popular")
    pairs = products_bought_together(past, products)
    by_chance = F.col("together") / F.col("lift")
    boosted = pairs.withColumn("boost", F.log((F.col("together") + CAUTION) / (by_chance + CAUTION))).where("boost > 0")
    both_ways = boosted.select(F.col("product_a").alias("product_id"), F.col("product_b").alias("offer"), "boost").unionByName(
        boosted.select(F.col("product_b").alias("product_id"), F.col("product_a").alias("offer"), "boost")
    )
    write_table(latest_n_per_key(both_ways, "product_id", [F.desc("boost"), F.asc("offer")], RELATED).drop("position"), f"{path}/related")
    return Recommender.load(txns.sparkSession, path)


def recommend(model: Recommender, k: int = 10) -> DataFrame:
    """The ``k`` best products that each customer of the model has not bought; fewer only if there are no more.

    Candidates are the products related to past purchases and the most popular ones.  Someone who
    bought n products has at least ``k`` new ones among the n + k most popular, so the candidates grow
    with the purchases and not with users times products.  A product's score is the logarithm of its buyers
    plus its boosts.

    There are many more candidates than purchases.  So the purchases are dealt by user first, and their candidates are
    found, added up and ranked where they are, as long as the catalogue is small enough to be sent to every task.
    """
    sent = F.broadcast if model.popular.count() <= SENT_PRODUCTS else lambda table: table
    ranked, pairs = sent(model.popular), sent(model.related)
    bought = model.bought.repartition("user_id")
    sizes = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    places = sizes.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") + k)).alias("place"))
    new, known = F.lit(True).alias("new"), F.lit(False).alias("new")
    popular = places.join(ranked, "place").select("user_id", "product_id", F.lit(0.0).alias("boost"), new)
    related = bought.join(pairs, "product_id").select("user_id", F.col("offer").alias("product_id"), "boost", new)
    candidates = popular.unionByName(related).unionByName(bought.select("user_id", "product_id", F.lit(0.0).alias("boost"), known))
    offers = candidates.groupBy("user_id", "product_id").agg(F.sum("boost").alias("boost"), F.bool_and("new").alias("new")).where("new")
    scored = offers.join(ranked, "product_id").select("user_id", "product_id", F.round(F.log("buyers") + F.col("boost"), 9).alias("score"))
    best = latest_n_per_key(scored, "user_id", [F.desc("score"), F.asc("product_id")], k, "rank")
    return best.select("user_id", "rank", "product_id")
