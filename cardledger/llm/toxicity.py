"""Scoring texts for toxicity with subword embeddings.

A word is the bag of its character n-grams, each with an embedding.  The
embeddings of a text are averaged and go through a linear softmax, and both parts
are trained together.  A misspelled word shares most n-grams with the word it
stands for, and so most of its score.

A few words make a text toxic, and an average over a long text would drown them.
Texts are therefore scored by their worst passage of a few words.  A second,
one-dimensional fit turns that into a probability.  It uses labelled texts that the
embeddings were not trained on, whose scores are as unsure as those of new texts.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.tokens import Remembered
from cardledger.llm.words import slices
from cardledger.operators.sinks import write_table
from cardledger.session import new_run_dir

#: Embeddings, shared by n-grams of equal hash; components of each; lengths of n-grams.
BUCKETS, SIZE, GRAMS = 1 << 18, 8, (3, 4, 5)
#: Bytes of a word that are looked at together; longer words are read as several.
WORD = 40
#: Words in a passage.
PASSAGE = 5
#: One in this many labelled texts of either class is kept for the probability curve.
CURVE_SHARE = 5


def subwords(word: bytes) -> list[int]:
    """Buckets of a word and its n-grams, with its ends marked."""
    found = []
    for at in range(0, len(word), WORD):
        part = b"<" + word[at : at + WORD] + b">"
        found += [zlib.crc32(part) % BUCKETS, *(zlib.crc32(part[i : i + n]) % BUCKETS for n in GRAMS for i in range(len(part) - n + 1))]
    return found


def fit_embeddings(bags: list[np.ndarray], toxic: np.ndarray, epochs: int = 4, batch: int = 32, rate: float = 0.5, seed: int = 0) -> np.ndarray:
    """Train embeddings and softmax together (AdaGrad) and return how much each bucket speaks for toxic.

    ``bags`` holds the buckets of each text, repeats included.
    """
    random = np.random.default_rng(seed)
    embeddings, softmax, bias = random.normal(0, 0.1, (BUCKETS, SIZE)), np.zeros((SIZE, 2)), np.zeros(2)
    past, past_softmax = np.full(BUCKETS, 1e-8), 1e-8
    texts = []
    for bag in bags:
        buckets, counts = np.unique(bag, return_counts=True)
        texts.append((buckets, counts / max(1, counts.sum())))
    used = np.array([i for i, (buckets, _) in enumerate(texts) if len(buckets)], np.int64)
    for _ in range(epochs):
        order = random.permutation(used)
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            buckets, shares = (np.concatenate(x) for x in zip(*(texts[r] for r in rows), strict=True))
            sizes = [len(texts[r][0]) for r in rows]
            means = np.add.reduceat(embeddings[buckets] * shares[:, None], np.cumsum([0, *sizes[:-1]]))
            scores = means @ softmax + bias
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), toxic[rows]] -= 1
            by_bucket = np.argsort(buckets, kind="stable")
            ordered = buckets[by_bucket]
            first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            gradient = np.add.reduceat((np.repeat(error @ softmax.T, sizes, axis=0) * shares[:, None])[by_bucket], first)
            changed = ordered[first]
            past[changed] += (gradient**2).mean(axis=1)
            embeddings[changed] -= rate * gradient / np.sqrt(past[changed])[:, None]
            of_softmax = means.T @ error
            past_softmax += (of_softmax**2).mean()
            softmax -= rate * of_softmax / np.sqrt(past_softmax)
            bias -= 0.1 * rate * error.mean(axis=0)
    return (embeddings @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)


def fit_probability(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve over passage scores, each class weighing the same.

    The targets stay short of 0 and 1 (Platt), so that separable classes give a finite slope.
    """
    spread = scores.std() or 1.0
    x = np.column_stack([scores / spread, np.ones(len(scores))])
    n = np.bincount(toxic, minlength=2)
    target = np.where(toxic == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    weight = 1 / n[toxic]
    fitted = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        slope = x.T @ (weight * (p - target)) + 1e-6 * fitted
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        fitted -= step * min(1, 2 / np.abs(step).max(initial=1e-12))
    return float(fitted[0] / spread), float(fitted[1])


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """What each bucket adds to a passage's score, and the curve that makes it a probability."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @functools.cached_property
    def _remembered(self) -> Remembered:
        def score(words: list[bytes]) -> list[complex]:
            return [complex(self.weights[found].sum(), len(found)) for found in map(subwords, words)]

        return Remembered(score)

    def __reduce__(self) -> tuple:
        return ToxicityModel, (self.weights, self.slope, self.shift)

    def passage_scores(self, texts: list[str | None]) -> np.ndarray:
        """The highest average over the subwords of a passage of each text; 0 without words."""
        words = [(t or "").encode().lower().split() for t in texts]
        out = np.zeros(len(texts))
        for i, found in enumerate(self._remembered.of(words)):
            if found:
                sums = np.concatenate([[0], np.cumsum(found)])
                length = min(PASSAGE, len(found))
                passages = sums[length:] - sums[:-length]
                out[i] = (passages.real / passages.imag).max()
        return out

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.passage_scores(texts) + self.shift, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> ToxicityModel:
    """Train on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``: 0 or 1) marks.

    The model is fitted on at most ``per_class`` documents of either class, taken by a
    hash of their id.  A fifth of either class is kept for the probability curve; if a class
    has fewer than five documents, all serve for both.  Rows without id or label are left out, and
    an id that is labelled both ways counts as toxic.  Without examples of both classes every text scores 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)]
    nth = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = picked[0].unionByName(picked[1]).withColumn("for_curve", nth % CURVE_SHARE == 0)
    chosen = write_table(chosen, new_run_dir(docs.sparkSession, "labelled"))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("text", "toxic", "for_curve")
    sample = write_table(texts, new_run_dir(docs.sparkSession, "examples"))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.array([s for w in (t or "").encode().lower().split() for s in subwords(w)], np.int32).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "bag"])

    classes = sample.groupBy("for_curve").agg(F.count_distinct("toxic").alias("n")).collect()
    apart = [r["n"] for r in classes] == [2, 2]
    rows = (sample.where("NOT for_curve") if apart else sample).mapInArrow(bags, "toxic int, bag binary").toPandas()
    toxic = rows["toxic"].to_numpy(np.int64)
    if len(np.unique(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0)
    model = ToxicityModel(fit_embeddings([np.frombuffer(b, np.int32) for b in rows["bag"]], toxic))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column("toxic"), pa.array(model.passage_scores(batch.column("text").to_pylist()))], ["toxic", "score"])

    scored = (sample.where("for_curve") if apart else sample).mapInArrow(scores, "toxic int, score double").toPandas()
    return ToxicityModel(model.weights, *fit_probability(scored["score"].to_numpy(), scored["toxic"].to_numpy(np.int64)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *keep: Column) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``score``, the probability that a text is toxic, of every row.

    Null and empty texts have no passage and score what a passage of score 0 does.
    Repeated rows and null ids are returned as they are.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([*batch.columns[1:], pa.array(model.probabilities(batch.column("text").to_pylist()))], [*batch.schema.names[1:], "score"])

    rows = docs.select(F.col("text").cast("string"), F.col("doc_id").cast("long"), *keep)
    return rows.mapInArrow(work, rows.drop("text").withColumn("score", F.lit(0.0)).schema)
