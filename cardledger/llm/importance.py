"""Drawing the documents that are most like a target collection.

Words and word pairs are hashed into buckets.  How much more often the target uses a
bucket than the corpus does gives the bucket's gain, and the mean gain of a document's
features is its weight.  Adding Gumbel noise to the weights and taking the highest
sums draws documents without replacement, in proportion to their importance.

The lowest sum still drawn is found by narrowing an interval: each step counts how many
documents lie above some thresholds, over the written scores.  Only the drawn rows are
sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import SLICE, slices
from cardledger.operators.ordered import with_rank
from cardledger.operators.sinks import write_table
from cardledger.session import new_run_dir

#: Words are runs of letters, digits and characters beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
NO_WORD = re.compile(rb"[^0-9a-z\x80-\xff]")

#: Thresholds counted by one job.
THRESHOLDS = 64


def features(text: str | None, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the buckets of all words and pairs of neighbours, about a megabyte of text at a time."""
    data, at, before = (text or "").encode().lower(), 0, None
    while at < len(data):
        gap = NO_WORD.search(data, at + SLICE)
        to = gap.start() if gap else len(data)
        words, at = WORD.findall(data, at, to), to
        if not words:
            continue
        single = list(map(crc32, words))
        spaced = list(map(crc32, repeat(b" "), single))
        pairs = map(crc32, words, [before, *spaced[:-1]]) if before is not None else map(crc32, words[1:], spaced)
        yield len(words), np.array([*single, *pairs], np.int64) % buckets
        before = spaced[-1]


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` lie in each bucket."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                for _, found in features(text, buckets):
                    seen += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(filled), pa.array(seen[filled])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, with one feature added to each."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    ratios = ((t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down; 0 without features."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                words = count = total = 0
                for n, found in features(text, len(gains)):
                    words, count, total = words + n, count + len(found), total + int(gains[found].sum())
                rows.append((words, count, total // count if count else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(work, "doc_id long, n_words long, n_features long, weight long")


def kth_smallest(values: DataFrame, value: Column, k: int) -> int:
    """The ``k``-th smallest whole number among ``values``, from 1, by counting below ever closer thresholds."""
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = max(1, (high - low) // THRESHOLDS)
        tried = list(range(low, high, step))
        counts = values.agg(*(F.count_if(value <= t).alias(f"t{i}") for i, t in enumerate(tried))).first()
        reached = next((i for i, n in enumerate(counts) if n >= k), len(tried))
        low, high = tried[reached - 1] + 1 if reached else low, tried[reached] if reached < len(tried) else high
    return low


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that follows from the seed and the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` or more, by importance for the texts of ``target``.

    Returns one row per input row: ``doc_id``, ``n_features``, ``weight``, ``score`` (weight and noise)
    and ``rank``, the place among the drawn ones (highest score first, ties to the smaller id), null if
    not drawn.

    Null and empty texts have no features and weight 0, and count as too short.  Rows that
    repeat an id compete as separate documents.  Null ids share one noise value and come
    before others in ties.  An empty table gives an empty result; an empty target leaves
    weights that favour rare words.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    scored = write_table(document_weights(docs, gains).withColumn("score", score), new_run_dir(docs.sparkSession, "scores"))
    long_enough = scored.where(F.col("n_words") >= min_words)
    wanted = long_enough.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    doc_id = F.coalesce("doc_id", F.lit(-(1 << 63)))
    cutoff = -kth_smallest(long_enough, -F.col("score"), wanted)
    tied = long_enough.where(F.col("score") == cutoff)
    last = kth_smallest(tied, doc_id, wanted - long_enough.where(F.col("score") > cutoff).count())
    drawn = (F.col("n_words") >= min_words) & ((F.col("score") > cutoff) | (F.col("score") == cutoff) & (doc_id <= last))
    ranked = with_rank(scored.where(drawn).select(columns), [F.desc("score"), F.asc("doc_id")])
    # Rows that repeat the last id drawn may exceed the wanted number.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
