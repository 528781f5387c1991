"""The embedding fit equals the same training written out word by word."""

from __future__ import annotations

import math

import numpy as np

from cardledger.llm import toxicity


def _plain_fit(bags: list[list[int]], toxic: list[int], epochs: int, batch: int, rate: float) -> dict[int, float]:
    random = np.random.default_rng(0)
    table = random.normal(0, 0.1, (toxicity.BUCKETS, toxicity.SIZE))
    size, used = range(toxicity.SIZE), sorted({b for bag in bags for b in bag})
    embeddings = {b: table[b].tolist() for b in used}
    softmax, bias, past, past_softmax = [[0.0, 0.0] for _ in size], [0.0, 0.0], dict.fromkeys(used, 1e-8), 1e-8
    for _ in range(epochs):
        order = random.permutation([i for i, bag in enumerate(bags) if bag]).tolist()
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            gradient, of_softmax, errors = {}, [[0.0, 0.0] for _ in size], [0.0, 0.0]
            for r in rows:
                mean = [sum(embeddings[b][k] for b in bags[r]) / len(bags[r]) for k in size]
                odds = [math.exp(sum(mean[k] * softmax[k][c] for k in size) + bias[c]) for c in (0, 1)]
                error = [odds[c] / sum(odds) - (toxic[r] == c) for c in (0, 1)]
                for b in bags[r]:
                    into = gradient.setdefault(b, [0.0] * toxicity.SIZE)
                    for k in size:
                        into[k] += (error[0] * softmax[k][0] + error[1] * softmax[k][1]) / len(bags[r])
                for c in (0, 1):
                    errors[c] += error[c] / len(rows)
                    for k in size:
                        of_softmax[k][c] += mean[k] * error[c]
            for b, found in gradient.items():
                past[b] += sum(g * g for g in found) / toxicity.SIZE
                embeddings[b] = [e - rate * g / math.sqrt(past[b]) for e, g in zip(embeddings[b], found, strict=True)]
            past_softmax += sum(g * g for pair in of_softmax for g in pair) / (2 * toxicity.SIZE)
            for k in size:
                softmax[k] = [softmax[k][c] - rate * of_softmax[k][c] / math.sqrt(past_softmax) for c in (0, 1)]
            bias = [bias[c] - 0.1 * rate * errors[c] for c in (0, 1)]
    return {b: sum(embeddings[b][k] * (softmax[k][1] - softmax[k][0]) for k in size) for b in used}


def test_fit_equals_plain_training():
    bags = [[1, 2, 2, 7], [3], [], [2, 9, 9, 9, 4], [7, 1], [5, 3, 5]]
    toxic = [1, 0, 1, 1, 0, 0]
    fitted = toxicity.fit_embeddings([np.array(b, np.int32) for b in bags], np.array(toxic), epochs=3, batch=2, rate=0.5)
    for bucket, want in _plain_fit(bags, toxic, epochs=3, batch=2, rate=0.5).items():
        assert math.isclose(fitted[bucket], want, rel_tol=1e-4, abs_tol=1e-6)


def test_curve_uses_texts_kept_apart(spark, monkeypatch):
    """Of 40 labelled texts, 32 train the embeddings and 8 the curve; with three of a class, all serve for both."""
    sizes = []
    fit, curve = toxicity.fit_embeddings, toxicity.fit_probability
    monkeypatch.setattr(toxicity, "fit_embeddings", lambda bags, toxic: sizes.append(len(bags)) or fit(bags, toxic))
    monkeypatch.setattr(toxicity, "fit_probability", lambda scores, toxic: sizes.append(len(scores)) or curve(scores, toxic))
    docs = spark.createDataFrame([(i, f"word{i % 2} other{i}", i % 2) for i in range(40)], "doc_id long, text string, toxic int")
    toxicity.train(docs, docs)
    toxicity.train(docs, docs.where("toxic = 0 OR doc_id < 6"))
    assert sizes == [32, 8, 23, 23]
