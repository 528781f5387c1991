"""Near-duplicate documents from 64-bit SimHash fingerprints.

Documents whose fingerprints differ in a few bits are linked, and linked documents
form groups.  Equal fingerprints are one point, however many documents have them.
Links between points are found with vantage-point trees under the Hamming
distance: a node holds the points near its vantage point on one side and the far
ones on the other, and by the triangle inequality a point within the radius of
the boundary looks for partners on both sides, every other point on its own.

The top of the tree is fitted on a bounded sample and deals all points to shards.
A point belongs to one shard and also visits those that its neighbours may belong
to.  Each shard goes on with its own tree and compares exactly at the leaves.  It
returns a spanning forest of its links, not the links: a dense group of n points
adds n rows.  Groups that reach across shards are then joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import text_bytes
from cardledger.operators.graph import star_centres
from cardledger.operators.sinks import write_table
from cardledger.session import new_run_dir

#: Points in a leaf, which are compared one by one.
LEAF = 64
#: Sampled points that a shard needs at least, so that its boundary is worth fitting.
PER_SHARD = 8
#: Vantage points tried for a split, and the points that they are tried on.
VANTAGE_POINTS, TRIED_ON = 8, 1024
#: Seed of the shingles' XXH64 hashes.
SEED = 42

#: A node splits by distance from its vantage point: up to its limit goes near, more goes far.
Node = tuple[int, int, "Node | int", "Node | int"]


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's word shingles, repeats included.

    A text with fewer words has one shingle of all of them; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles, 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), SEED) for i in range(at, min(at + (1 << 16), shingles))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``point``, the fingerprint as a signed 64-bit number, of every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            texts = (data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True))
            points = np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(batch))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "point": pa.array(points.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, "doc_id long, point long")


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage).astype(np.int64)


def _split(points: np.ndarray, radius: int) -> tuple[np.uint64, int]:
    """A vantage point and a limit of the distance from it.

    Points within ``radius`` of the limit are needed on both sides, so of several vantage points and all
    limits that leave a quarter of the points on either side, those with the fewest such points are taken.
    If there are none, the limit is the median distance, lowered if needed so that some point is farther.
    """
    some = points[:: -(-len(points) // TRIED_ON)]
    best = None
    for vantage in some[:: -(-len(some) // VANTAGE_POINTS)]:
        up_to = np.concatenate([np.zeros(radius, np.int64), np.cumsum(np.bincount(_distance(some, vantage), minlength=65)), np.full(radius, len(some))])
        near = up_to[radius:-radius] if radius else up_to
        shared = up_to[2 * radius :] - up_to[: len(up_to) - 2 * radius]
        for limit in np.flatnonzero((4 * near >= len(some)) & (4 * near <= 3 * len(some))).tolist():
            if best is None or shared[limit] < best[0]:
                best = shared[limit], vantage, limit
    if best is not None:
        distances = _distance(points, best[1])
        if distances.min() <= best[2] < distances.max():
            return best[1:]
    distances = _distance(points, points[0])
    return points[0], min(int(np.median(distances)), int(distances.max()) - 1)


def top_of_tree(sample: np.ndarray, shards: int, radius: int) -> Node | int:
    """The upper part of a vantage-point tree whose leaves are numbered shards."""
    numbers = iter(range(shards))

    def grow(points: np.ndarray, leaves: int) -> Node | int:
        if leaves < 2 or len(points) < 2:
            return next(numbers)
        vantage, limit = _split(points, radius)
        near = _distance(points, vantage) <= limit
        left = min(max(1, round(leaves * near.mean())), leaves - 1)
        return int(vantage), limit, grow(points[near], left), grow(points[~near], leaves - left)

    return grow(np.unique(sample), shards)


def visits(points: np.ndarray, tree: Node | int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every shard that a neighbour of a point may belong to: the point's index, the shard, and whether it is the point's own."""
    found = []

    def descend(node: Node | int, at: np.ndarray, own: np.ndarray) -> None:
        if isinstance(node, int):
            found.append((at, np.full(len(at), node), own))
        elif len(at):
            vantage, limit, near, far = node
            distances = _distance(points[at], np.uint64(vantage))
            to_near, to_far = distances <= limit + radius, distances > limit - radius
            descend(near, at[to_near], (own & (distances <= limit))[to_near])
            descend(far, at[to_far], (own & (distances > limit))[to_far])

    descend(tree, np.arange(len(points)), np.ones(len(points), bool))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _forest(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node but the smallest of its component, and that smallest one."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    u, v = ends[: len(u)], ends[len(u) :]
    label = np.arange(len(nodes))
    while True:
        smaller, new = np.minimum(label[u], label[v]), label.copy()
        for side in (u, v):
            np.minimum.at(new, side, smaller)
            np.minimum.at(new, label[side], smaller)
        new = new[new]
        if (new == label).all():
            linked = label != np.arange(len(nodes))
            return nodes[linked], nodes[label[linked]]
        label = new


def linked_points(members: np.ndarray, visitors: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect the indices of ``visitors`` that lie within ``radius`` of a common member, itself a visitor.

    Returns pairs of indices into ``visitors`` that connect what links connect.
    ``members`` holds indices into ``visitors``.
    """
    links: list[tuple[np.ndarray, np.ndarray]] = []
    todo = [(members, np.arange(len(visitors)))]
    while todo:
        own, seeking = todo.pop()
        if not len(own) or not len(seeking):
            continue
        if len(own) <= LEAF:
            for member in own.tolist():
                near = seeking[_distance(visitors[seeking], visitors[member]) <= radius]
                links.append((np.full(len(near), member), near))
        else:
            vantage, limit = _split(visitors[own], radius)
            of_own, of_seeking = _distance(visitors[own], vantage), _distance(visitors[seeking], vantage)
            todo.append((own[of_own <= limit], seeking[of_seeking <= limit + radius]))
            todo.append((own[of_own > limit], seeking[of_seeking > limit - radius]))
        if sum(len(u) for u, _ in links[-LEAF:]) > 1 << 20:
            links = [_forest(*map(np.concatenate, zip(*links, strict=True)))]
    return _forest(*map(np.concatenate, zip(*links, strict=True))) if links else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, sample: int = 32_768, shard: int = 65_536) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at most ``max_bits`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest ``doc_id`` of the group.

    * Null and empty texts have fingerprint 0, which is linked like any other.
    * A row without ``doc_id`` links nothing; it is given the group of documents with
      its fingerprint, or null if there is none.
    * Rows that repeat an id each get the group of their own text.

    The top of the tree is fitted on at most ``sample`` distinct fingerprints, taken
    by hash; every fingerprint is dealt and compared.  ``shard`` is the
    number of points aimed at in a shard.  Each level of the tree above the shards copies the
    points near its boundary, so few large shards move fewer rows than many small ones; a
    point takes 16 bytes.
    """
    spark = docs.sparkSession
    marked = write_table(fingerprints(docs, shingle), new_run_dir(spark, "fingerprints"))
    points = write_table(marked.where("doc_id IS NOT NULL").groupBy("point").agg(F.min("doc_id").alias("node")), new_run_dir(spark, "points"))
    shards = max(1, -(-points.count() // shard))
    taken = points.select("point").orderBy(F.xxhash64("point")).limit(sample).toPandas()["point"].to_numpy(np.int64)
    tree = top_of_tree(taken.view(np.uint64), min(shards, sample // PER_SHARD), max_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, to, own = visits(batch.column("point").to_numpy().view(np.uint64), tree, max_bits)
            rows = batch.take(pa.array(at))
            yield pa.record_batch([rows.column("point"), rows.column("node"), pa.array(to), pa.array(own)], ["point", "node", "shard", "own"])

    def compare(points: pa.Table) -> pa.Table:
        u, v = linked_points(np.flatnonzero(points["own"].to_numpy()), points["point"].to_numpy().view(np.uint64), max_bits)
        nodes = points["node"].to_numpy()
        return pa.table({"u": nodes[u], "v": nodes[v]})

    links = points.mapInArrow(deal, "point long, node long, shard long, own boolean").groupBy("shard").applyInArrow(compare, "u long, v long")
    centres = star_centres(links)
    groups = points.join(centres, "node", "left").select("point", F.coalesce("centre", "node").alias("component_id"))
    hexadecimal = F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint")
    return marked.join(groups, "point", "left").select("doc_id", hexadecimal, "component_id")
