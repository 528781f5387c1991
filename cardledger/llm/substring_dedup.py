"""Removing word sequences that an earlier document already has.

A window is ``window`` consecutive words of one document.  A window is a repeat
if the same words also start somewhere in a document with a smaller id; every
word that a repeat covers is removed.  All windows are judged on the input.

Hashing every window of a large corpus would shuffle as many hashes as there
are words.  Instead, short anchors are hashed only at positions whose remainder
modulo a period lies in a difference cover: for any two positions there is a
shift below the period that brings both onto the cover.  Two equal windows
therefore share an anchor at the same shift, wherever they stand.  The job has
three steps over the same blocks of documents:

1. Each block sends its distinct anchors to the anchor's bucket, which answers
   with those that another block has too.
2. Anchors that occur again are extended: the windows around them are sent
   with the smallest document id that has them, and the buckets answer with
   those that a smaller document of another block has.
3. Each block marks the words that its repeated windows cover.

A block names an anchor or a window once, however many of its documents have it,
so a passage that a third of the corpus shares adds one entry per block and
no task receives a whole group of copies.  The three steps read one shuffle of the
texts, which Spark reuses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import Words, split_words

#: Period and difference cover: every remainder is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}


def _cover(window: int) -> tuple[int, np.ndarray]:
    """The longest period that leaves anchors of at least half a window, and its cover as flags."""
    period = max(p for p in COVERS if p <= (window + 1) // 2)
    flags = np.zeros(period, bool)
    flags[list(COVERS[period])] = True
    return period, flags


def _packed(keys: np.ndarray, columns: dict[str, np.ndarray], names: dict[str, int | np.ndarray]) -> pa.Table:
    """One row for each run of equal keys, with that run's values as bytes; ``names`` are added as they are."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    bounds = np.append(first, len(keys)).astype(np.int64) * 8
    out = {k: pa.array(np.full(len(first), v, np.int64) if np.isscalar(v) else v[first].astype(np.int64)) for k, v in names.items()}
    for name, values in columns.items():
        packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))])
        out[name] = packed.cast(pa.binary())
    return pa.table(out)


def _unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column, and the row each came from."""
    rows = column.to_pylist()
    values = np.frombuffer(b"".join(rows), kind)
    return values, np.repeat(np.arange(len(rows)), [len(r) // 8 for r in rows])


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash; sorted hashes have sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _contains(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return sorted_values[at] == wanted


class _Block:
    """The documents of one block, smallest id first; those without an id come last and have no windows."""

    def __init__(self, docs: pa.Table):
        docs = docs.set_column(docs.column_names.index("text"), "text", docs["text"].cast(pa.large_string())).sort_by([("doc_id", "ascending")])
        self.ids = docs["doc_id"]
        self.words: Words = split_words(docs["text"])
        self.hashes = self.words.hashes()
        self.with_id = int(self.words.first[len(docs) - docs["doc_id"].null_count])
        self.id_of_word = np.repeat(docs["doc_id"].fill_null(0).to_numpy(), np.diff(self.words.first))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        starts, hashes = self.words.windows(self.hashes, length)
        known = np.searchsorted(starts, self.with_id)
        return starts[:known], hashes[:known]

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        period, cover = _cover(window)
        starts, hashes = self.windows(window - period + 1)
        in_text = starts - np.repeat(self.words.first[:-1], np.diff(self.words.first))[starts]
        on_cover = cover[in_text % period]
        return starts[on_cover], hashes[on_cover]


def _send_anchors(docs: pa.Table, window: int, buckets: int) -> pa.Table:
    hashes = np.unique(_Block(docs).anchors(window)[1])
    return _packed(bucket := _bucket(hashes, buckets), {"hashes": hashes}, {"block": int(docs["block"][0].as_py()), "bucket": bucket})


def _shared_anchors(sent: pa.Table) -> pa.Table:
    """Answer each block with its anchors that another block has too."""
    hashes, row = _unpacked(sent["hashes"], np.uint64)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    again = np.zeros(len(hashes), bool)
    again[1:] = ordered[1:] == ordered[:-1]
    again[:-1] |= again[1:]
    found = np.zeros(len(hashes), bool)
    found[order] = again
    blocks = sent["block"].to_numpy()[row[found]]
    return _packed(blocks, {"hashes": hashes[found]}, {"block": blocks})


def _send_windows(docs: pa.Table, shared: pa.Table, window: int, buckets: int) -> pa.Table:
    """Extend anchors that occur again to the windows around them."""
    if not len(docs):
        return _packed(np.zeros(0), {"hashes": np.zeros(0), "ids": np.zeros(0)}, {"block": 0, "bucket": np.zeros(0)})
    block, (period, _) = _Block(docs), _cover(window)
    at, anchors = block.anchors(window)
    distinct, counts = np.unique(anchors, return_counts=True)
    elsewhere = np.sort(_unpacked(shared["hashes"], np.uint64)[0])
    repeated = at[_contains(elsewhere, anchors) | _contains(distinct[counts > 1], anchors)]
    up_to = np.zeros(len(block.words) + period + 1, np.int64)
    up_to[repeated + 1] = 1
    up_to = np.cumsum(up_to)
    starts, hashes = block.windows(window)
    candidates = up_to[starts + period] > up_to[starts]
    starts, hashes = starts[candidates], hashes[candidates]
    hashes, first = np.unique(hashes, return_index=True)
    bucket = _bucket(hashes, buckets)
    ids = block.id_of_word[starts[first]]
    return _packed(bucket, {"hashes": hashes, "ids": ids}, {"block": int(docs["block"][0].as_py()), "bucket": bucket})


def _later_windows(sent: pa.Table) -> pa.Table:
    """Answer each block with its windows that a smaller document of another block has."""
    hashes, row = _unpacked(sent["hashes"], np.uint64)
    ids, _ = _unpacked(sent["ids"], np.int64)
    _, group = np.unique(hashes, return_inverse=True)
    smallest = np.full(group.max() + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids)
    later = smallest[group] < ids
    blocks = sent["block"].to_numpy()[row[later]]
    return _packed(blocks, {"hashes": hashes[later]}, {"block": blocks})


def _remove_covered(docs: pa.Table, later: pa.Table, window: int) -> pa.Table:
    if not len(docs):
        return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "kept_text": pa.array([], pa.string())})
    block = _Block(docs)
    words, (starts, hashes) = block.words, block.windows(window)
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    ids = block.id_of_word[starts]
    repeats = _contains(np.sort(_unpacked(later["hashes"], np.uint64)[0]), hashes) | (ids[first][group] < ids)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts[repeats], 1)
    np.add.at(change, starts[repeats] + window, -1)
    kept = np.cumsum(change)[:-1] == 0
    before = np.concatenate([[0], np.cumsum(kept)])
    start, end, raw = words.start[kept], words.end[kept], words.data.tobytes()
    texts = []
    for i, j in zip(before[words.first[:-1]].tolist(), before[words.first[1:]].tolist(), strict=True):
        texts.append(b" ".join([raw[a:b] for a, b in zip(start[i:j].tolist(), end[i:j].tolist(), strict=True)]))
    n_words = np.diff(words.first)
    n_kept = before[words.first[1:]] - before[words.first[:-1]]
    return pa.table({"doc_id": block.ids, "n_words": n_words, "n_removed": n_words - n_kept, "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})


def n_blocks(docs: DataFrame, block_bytes: int) -> int:
    """Blocks of about ``block_bytes`` of text each, but at least two for each shuffle partition."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()[0]
    return max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // block_bytes))


def remove_repeated_passages(docs: DataFrame, window: int = 13, block_bytes: int = 64 << 20) -> DataFrame:
    """Remove the words of every window that a document with a smaller id has too.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text`` (the remaining words, joined by one space).

    * A null text has no words, and its kept text is empty, as for an empty text.
    * Rows without ``doc_id`` keep all their words and remove nothing elsewhere.
    * Rows that repeat an id are judged alike: none removes anything from another.
    * Texts shorter than a window keep everything.

    A larger corpus makes more blocks, not larger ones: each has about ``block_bytes`` of
    text or less, and the task that reads it needs about ten times as much memory.
    """
    parts = n_blocks(docs, block_bytes)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("block")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).select("doc_id", "text", block)
    sent, answer = "block long, bucket long, hashes binary", "block long, hashes binary"
    anchors = texts.groupBy("block").applyInArrow(lambda t: _send_anchors(t, window, parts), sent)
    shared = anchors.groupBy("bucket").applyInArrow(_shared_anchors, answer)
    windows = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(lambda t, s: _send_windows(t, s, window, parts), sent + ", ids binary")
    later = windows.groupBy("bucket").applyInArrow(_later_windows, answer)
    return texts.groupBy("block").cogroup(later.groupBy("block")).applyInArrow(
        lambda t, s: _remove_covered(t, s, window), "doc_id long, n_words long, n_removed long, kept_text string"
    )
