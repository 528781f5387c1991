"""Approximate nearest neighbours by largest inner product.

A forest of random-projection trees is fitted on a bounded sample: each node
splits its vectors at the median of a random projection, the widest of a few.  Every vector of the
table is then dealt to its leaf in each tree.  A query walks all trees with one
shared priority queue, so the leaves just across a near boundary come before those
far away, whichever tree they are in.  The candidates of the first leaves are reranked
by their exact inner product.  How deep the trees are and how many leaves a query visits
follow from the recall measured on the sample.

Trees find neighbours by angle.  To find the largest inner product among
vectors of different lengths, each vector gets one more component that brings it to
the same length; queries have 0 there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.sinks import write_table
from cardledger.session import new_run_dir

#: Deepest trees, sampled vectors that a leaf needs at least, and the comparisons that sending a query to a leaf costs.
MAX_DEPTH, PER_LEAF, VISIT = 10, 16, 100

#: Directions tried for each node, and the vectors that they are tried on.
DIRECTIONS, SPREAD_OF = 8, 1000

#: Candidates whose rounded products are this close to the last place are compared exactly too.
ROUNDING = 1e-6


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass
class Forest:
    """Trees of equal depth; level by level, each node has a direction and a limit."""

    length: float
    directions: np.ndarray  # tree, node, component
    limits: np.ndarray  # tree, node

    @property
    def leaves(self) -> int:
        return self.limits.shape[1] + 1

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int = 0) -> Forest:
        random, nodes = np.random.default_rng(seed), (1 << depth) - 1
        length = float(np.linalg.norm(sample, axis=1).max(initial=0)) or 1.0
        forest = cls(length, np.zeros((trees, nodes, sample.shape[1] + 1)), np.zeros((trees, nodes)))
        points = forest.lifted(sample)
        for tree in range(trees):
            rows = {0: np.arange(len(points))}
            for node in range(nodes):
                own = rows.pop(node)
                tried = random.normal(size=(DIRECTIONS, points.shape[1]))
                if len(own) > 1:
                    pairs = points[random.choice(own, (DIRECTIONS, 2))]
                    apart = pairs[:, 0] - pairs[:, 1]
                    tried = np.where(apart.any(axis=1, keepdims=True), apart, tried)
                tried /= np.linalg.norm(tried, axis=1, keepdims=True)
                # The wider the vectors spread, the fewer lie close to the boundary.
                some = points[own[:SPREAD_OF]]
                direction = tried[np.argmax((some @ tried.T).std(axis=0)) if len(own) else 0]
                projected = points[own] @ direction
                forest.directions[tree, node], forest.limits[tree, node] = direction, np.median(projected) if len(own) else 0.0
                right = projected > forest.limits[tree, node]
                rows[2 * node + 1], rows[2 * node + 2] = own[~right], own[right]
        return forest

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors brought to length 1 by one more component."""
        scaled = vectors / self.length
        return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))])

    def up_to(self, depth: int) -> Forest:
        """The same trees cut off below ``depth``."""
        nodes = (1 << depth) - 1
        return Forest(self.length, self.directions[:, :nodes], self.limits[:, :nodes])

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in every tree; leaves are numbered through all trees."""
        points, trees = self.lifted(vectors), len(self.limits)
        found = np.zeros((len(points), trees), np.int64)
        for tree in range(trees):
            node = np.zeros(len(points), np.int64)
            while self.leaves > 1 and len(node) and node[0] < self.leaves - 1:
                projected = np.einsum("ij,ij->i", points, self.directions[tree, node])
                node = 2 * node + 1 + (projected > self.limits[tree, node])
            found[:, tree] = node - (self.leaves - 1) + tree * self.leaves
        return found

    def search(self, query: np.ndarray, probes: int) -> list[int]:
        """The leaves that a query reaches first.

        One queue holds the branches of all trees that were passed by, by the widest boundary on the way
        to them.  The nearest is followed down to its leaf, and the branches passed by there join the queue.
        """
        point = np.append(query / np.linalg.norm(query), 0.0)
        queue, found = [(0.0, tree, 0) for tree in range(len(self.limits))], []
        while queue and len(found) < probes:
            width, tree, node = heappop(queue)
            while node < self.leaves - 1:
                margin = float(point @ self.directions[tree, node]) - self.limits[tree, node]
                heappush(queue, (max(width, abs(margin)), tree, 2 * node + 1 + (margin <= 0)))
                node = 2 * node + 1 + (margin > 0)
            found.append(node - (self.leaves - 1) + tree * self.leaves)
        return found


def fitted(sample: np.ndarray, rows: int, k: int, trees: int, recall: float, asked: int = 100) -> tuple[Forest, int]:
    """A forest for ``rows`` vectors like those of ``sample``, and the leaves to visit for each query.

    About ``asked`` sampled vectors are kept out of the forest, and their true neighbours in the sample are known.  For each depth, so many leaves
    are visited that the share ``recall`` of them is found.  The depth with the least work is taken: the
    vectors compared, and for each visit as much as comparing ``VISIT`` vectors.
    """
    asking = np.arange(len(sample)) % max(2, len(sample) // asked) == 1
    queries, others = sample[asking], sample[~asking]
    deepest = max(0, min(MAX_DEPTH, int(np.log2(max(1, len(others) / PER_LEAF)))))
    forest = Forest.fit(others, trees, deepest)
    true = np.argsort(-(queries @ others.T), axis=1)[:, :k]
    best = None
    for depth in range(deepest + 1):
        tried = forest.up_to(depth)
        leaves = tried.leaf_of(others)
        needed = []
        for query, neighbours in zip(queries, true, strict=True):
            place = np.empty(trees * tried.leaves, np.int64)
            place[tried.search(query, len(place))] = np.arange(len(place))
            needed.append(place[leaves[neighbours]].min(axis=1))
        reached = np.sort(np.concatenate(needed)) if needed else np.zeros(0, np.int64)
        probes = int(reached[int(np.ceil(recall * len(reached))) - 1]) + 1 if len(reached) else 1
        work = probes * (rows / tried.leaves + VISIT)
        if best is None or work < best[0]:
            best = work, tried, probes
    return best[1:]


def _takes_part(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _best(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """The ``k`` members with the largest exact inner product for each query of a leaf."""
    if not len(queries) or not len(members):
        return pa.table({"query": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    asked, held = _matrix(queries["embedding"]), _matrix(members["embedding"])
    names, ids, out = queries["query"].to_numpy(), members["vec_id"].to_numpy(), []
    for at in range(0, len(asked), 256):
        rounded = asked[at : at + 256] @ held.T
        last = np.partition(rounded, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        row, member = np.nonzero(rounded >= (last - ROUNDING * np.maximum(1, np.abs(last)))[:, None])
        exact = (asked[at + row] * held[member]).sum(axis=1)
        order = np.lexsort((ids[member], -exact, row))
        row, member, exact = row[order], member[order], exact[order]
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        out.append((names[at + row[nth < k]], ids[member[nth < k]], exact[nth < k]))
    return pa.table(dict(zip(("query", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, trees: int = 4, recall: float = 0.96, sample: int = 20_000, block: int = 65_536) -> DataFrame:
    """Find the ``k`` rows of ``vectors`` with the largest inner product for each row that ``queries`` marks.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (in double precision), nearest first and ties by smaller id.  A
    row is no neighbour of itself; with fewer candidates, all found are returned.

    * Vectors that are null, zero, or hold null or non-finite components take no part,
      nor do rows without id or with another number of components than most.
    * Rows that repeat an id and its vector count once.
    * Equal vectors tie, so only the ``k + 1`` smallest ids among them can be found, and
      equal queries are searched once.  This keeps a very common vector from
      filling a leaf.

    The forest is fitted on at most ``sample`` vectors, and so that the share ``recall`` of their neighbours is
    found; all vectors are dealt to its leaves.  A leaf with more than about ``block`` vectors is
    compared in several tasks.  Clustered vectors need few leaves.  For random directions in many
    dimensions no index saves much: a query then visits a large share of the leaves.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & _takes_part(F.col("embedding")))
    size = usable.agg(F.mode(F.size("embedding"))).first()[0]
    usable = usable.where(F.size("embedding") == F.lit(size)).select(F.col("vec_id").cast("long"), "embedding", queries.alias("asked")).dropDuplicates(["vec_id", "embedding"])
    usable = write_table(usable, new_run_dir(spark, "vectors"))
    nth = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    members = write_table(usable.select("vec_id", "embedding", nth.alias("nth")).where(F.col("nth") <= k + 1).drop("nth"), new_run_dir(spark, "members"))
    taken = members.orderBy(F.xxhash64("vec_id")).limit(sample).select("embedding").toArrow()["embedding"]
    rows = members.count()
    forest, probes = fitted(_matrix(taken) if len(taken) else np.zeros((0, 1)), rows, k, trees, recall)
    blocks = -(-rows // (block * forest.leaves)) or 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = forest.leaf_of(_matrix(batch.column("embedding")))
                rows = batch.take(pa.array(np.repeat(np.arange(len(batch)), trees)))
                part = rows.column("vec_id").to_numpy() % blocks
                yield pa.record_batch([pa.array(leaves.ravel() * blocks + part), *rows.columns], ["leaf", "vec_id", "embedding"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = np.array([forest.search(query, probes) for query in _matrix(batch.column("embedding"))])
                rows = batch.take(pa.array(np.repeat(np.arange(len(batch)), leaves.shape[1] * blocks)))
                at = (leaves[:, :, None] * blocks + np.arange(blocks)).ravel()
                yield pa.record_batch([pa.array(at), *rows.columns], ["leaf", "query", "embedding"])

    kind = usable.schema["embedding"].dataType.simpleString()
    asked = usable.where("asked").groupBy("embedding").agg(F.min("vec_id").alias("query")).select("query", "embedding")
    held = members.mapInArrow(deal, f"leaf long, vec_id long, embedding {kind}").groupBy("leaf")
    found = asked.mapInArrow(ask, f"leaf long, query long, embedding {kind}").groupBy("leaf").cogroup(held).applyInArrow(lambda q, m: _best(q, m, k + 1), "query long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    best = found.distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    lists = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    answers = write_table(lists.join(asked, "query").select("embedding", "found"), new_run_dir(spark, "answers"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    ranked = usable.where("asked").select(F.col("vec_id").alias("query_id"), "embedding").join(answers, "embedding").select("query_id", F.posexplode(others).alias("at", "other"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("other.vec_id").alias("vec_id"), F.col("other.score").alias("score"))
