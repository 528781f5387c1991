"""Connected components with the Large-Star / Small-Star algorithm.

Each row of the input is an item (for example a card) joining up to two
vertices (for example its IBAN and its owner).  Items sharing a vertex belong
together, directly or through a chain.  Items and vertex values become the
nodes of one graph whose edges are (item, vertex) pairs, so no pairs of items
are ever formed, however many items share a vertex.

The graph is then contracted into stars with the alternating Large-Star and
Small-Star operations of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014): each operation links nodes to the smallest node of a
neighbourhood, the edge count never grows, and the number of rounds grows
with the square of the logarithm of the component size at worst, not with
the length of the longest chain.  When every edge joins a leaf to its
component's smallest node, that node names the component.

Each operation is a grouped minimum (partial aggregation per task, so a node
with a huge number of neighbours is no hot spot) and one join on the node
key.  The minimums are written before that join: both sides then come
straight from a shuffle, and Spark can split the join partition of a huge node.
The edge table is written every round too.  All of it goes below the cluster's
shared folder, which cuts the lineage and lets a long job survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.sinks import write_table
from cardledger.session import new_run_dir


def _written(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared folder and read it back."""
    return write_table(df, new_run_dir(df.sparkSession, "graph"))


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of its neighbourhood."""
    arcs = _both_directions(edges)
    smallest = _written(arcs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    linked = arcs.join(smallest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.where(F.col("u") != F.col("v")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = _written(oriented.groupBy("u").agg(F.min("v").alias("m")))
    neighbours = oriented.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centres = smallest.select("u", F.col("m").alias("v"))
    return neighbours.unionByName(centres).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf with a single neighbour to a smaller centre that is no leaf.

    Both conditions are checked in one Spark action.
    """
    oriented = edges.select(F.greatest("u", "v").alias("leaf"), F.least("u", "v").alias("centre"))
    links = oriented.groupBy("leaf").agg(F.count(F.lit(1)).alias("links"))
    shared_leaves = links.where(F.col("links") > 1).select("leaf")
    centres_with_parents = oriented.select(F.col("centre").alias("leaf")).distinct().join(links, "leaf", "left_semi")
    return shared_leaves.unionByName(centres_with_parents).limit(1).count() == 0


def star_centres(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Map every node of ``edges`` (columns ``u`` and ``v``) to the smallest node of its component.

    Returns ``node`` and ``centre``, with a row for the centre itself.
    ``max_rounds`` only guards against a runaway job; the algorithm needs far
    fewer rounds.
    """
    graph = _written(edges.where(F.col("u") != F.col("v")).distinct())
    for _ in range(max_rounds):
        if _is_star_forest(graph):
            break
        graph = _written(small_star(large_star(graph)))
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    oriented = graph.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("centre"))
    return oriented.unionByName(oriented.select(F.col("centre").alias("node"), "centre").distinct())


def connected_components(
    edges: DataFrame, item: str, vertex_a: str, vertex_b: str, max_rounds: int = 100
) -> DataFrame:
    """Label every item with the smallest item id of its component, as ``group_id``.

    ``edges`` holds one row per item with two nullable vertex columns; an item
    with no vertex forms its own component.
    """
    items = edges.select(F.col(item).alias("item")).where(F.col("item").isNotNull()).distinct()
    node = F.concat(F.lit("item:"), F.col(item))
    graph = (
        edges.select(node.alias("u"), F.concat(F.lit("vertex:"), F.col(vertex_a)).alias("v"))
        .unionByName(edges.select(node.alias("u"), F.concat(F.lit("vertex:"), F.col(vertex_b)).alias("v")))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull())
    )
    membership = (
        star_centres(graph, max_rounds)
        .where(F.col("node").startswith("item:"))
        .select(F.substring(F.col("node"), len("item:") + 1, 1 << 30).alias("item"), "centre")
    )
    labelled = items.join(membership, "item", "left").withColumn("centre", F.coalesce("centre", F.concat(F.lit("item:"), "item")))
    smallest = labelled.groupBy("centre").agg(F.min("item").alias("group_id"))
    return labelled.join(smallest, "centre").select(F.col("item").alias(item), "group_id")
