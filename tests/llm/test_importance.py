"""Importance resampling against a plain calculation over small invented texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from cardledger.llm import importance

SCHEMA = "doc_id long, text string, score string, rank int"
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _features(text: str | None, buckets: int) -> tuple[int, list[int]]:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), [zlib.crc32(f.encode()) % buckets for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_weights_scores_and_ranks(spark):
    draw = random.Random(8)
    vocabulary = ["Éa", "b2", "C-d", "été", "x", "yy", "zzz", "No", "éÀ"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 60))) for _ in range(200)] + [None, "", "x " * 500, "w" * 5000]
    target = ["x yy zzz"] * 20 + [None]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, min_words=20, buckets=50)

    corpus, wanted = (Counter(b for t in side for b in _features(t, 50)[1]) for side in (texts, target))
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 50) / ((corpus[b] + 1) * (wanted.total() + 50)))) for b in range(50)]
    rows = []
    for i, text in enumerate(texts):
        n_words, found = _features(text, 50)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        noise = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), n_words))
    eligible = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: n for n, r in enumerate(eligible[: len(eligible) * 30 // 100], 1)}
    assert {tuple(r) for r in got.collect()} == {(*r[:4], ranks.get(r[0])) for r in rows}


def test_ties_repeated_ids_and_empty_tables(spark):
    rows = [(i % 3 if i < 90 else None, "same words " * 10, None, None) for i in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    target = docs.limit(0)
    got = importance.resample(docs, target).collect()
    assert len(got) == 100 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 26))
    assert max(r["score"] for r in got if not r["rank"]) <= min(r["score"] for r in got if r["rank"])
    assert importance.resample(docs.limit(0), docs).count() == 0


def test_kth_smallest(spark):
    draw = random.Random(1)
    values = [draw.choice([draw.randint(-(1 << 62), 1 << 62), draw.randint(0, 9)]) for _ in range(60)]
    table = spark.createDataFrame([(v,) for v in values], "v long")
    assert [importance.kth_smallest(table, F.col("v"), k) for k in (1, 30, 60)] == [sorted(values)[k - 1] for k in (1, 30, 60)]


def test_long_texts_are_read_in_parts(monkeypatch):
    text = "alpha BETA, é7 " * 400
    whole = [b for _, found in importance.features(text, 1000) for b in found]
    monkeypatch.setattr(importance, "SLICE", 100)
    parts = list(importance.features(text, 1000))
    assert len(parts) > 10 and sorted(b for _, found in parts for b in found) == sorted(whole) == sorted(_features(text, 1000)[1])
