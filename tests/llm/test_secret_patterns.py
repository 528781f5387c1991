"""The patterns against Python's ``re``, long texts, and how often the spelling model errs."""

from __future__ import annotations

import hashlib
import random
import re

from cardledger.llm import secrets
from cardledger.llm.spellings import ordinary_strings, random_strings


def _with_re(text: str) -> str:
    """The spans of the three patterns, found in the whole text."""
    spans = []
    for number, (kind, (pattern, group, least)) in enumerate(secrets.PATTERNS.items()):
        found = re.finditer(pattern, text, re.ASCII)
        spans += [(m.start(), number, f"{kind}:{m.start()}:{m.end()}") for m in found if len(m.group(group)) >= least]
    return ",".join(span for _, _, span in sorted(spans))


def test_patterns_find_what_re_finds(spark):
    # All credentials here are made up for the test.
    draw = random.Random(11)
    pieces = ["password", "Token", "api_key", "API-key", "ſecret", "=", ":", " ", "  ", "\n", '"', "'", ", ", "é", "𝄞", "x", "hunter22", "AKIA" + "Q7" * 9]
    pieces += ["0123abcdef" * 3, "deadbeef", "AKIA", "-", "secret: ", 'passwd" = "', "the words between them"]
    texts = ["".join(draw.choices(pieces, k=k)) for k in (3, 10, 40) for _ in range(150)] + ["".join(draw.choices(pieces, k=4000)) for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.base for r in secrets.find_secrets(docs, secrets.spelling_model(spark)).collect()}
    assert [i for i, text in enumerate(texts) if got[i] != _with_re(text)] == []


def test_long_log_of_hashes(spark):
    """A megabyte with a find in every line is read part by part, so its finds are not all compared with each other."""
    hashes = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(25_000)]
    docs = spark.createDataFrame([(1, " ".join(hashes)), (2, ",".join(hashes))], "doc_id long, text string")
    model = secrets.spelling_model(spark)
    want = ",".join(f"hex:{41 * i}:{41 * i + 40}" for i in range(len(hashes)))
    assert {r.spans for r in secrets.find_secrets(docs, model).collect()} == {want}
    redacted = {r.doc_id: r.text for r in secrets.redact_secrets(docs, model).collect()}
    assert redacted == {1: " ".join(["[SECRET]"] * len(hashes)), 2: ",".join(["[SECRET]"] * len(hashes))}


def test_share_of_errors_on_strings_not_trained_on(spark):
    least = secrets.LEAST_LENGTH
    keys = random_strings(count=60, length=24, seed=77)
    ordinary = [w for w in dict.fromkeys(ordinary_strings(count=120, seed=78)) if len(w) >= least]
    ordinary += ["sha256-abcdefghijklmnopqrstuvwxyz", "qwertyuiopasdfghjklzxcvbnm", "GATTACAGATTACAGGCATCGATTAGC", "AbstractSingletonProxyFactoryBean"]
    docs = spark.createDataFrame(list(enumerate(f"a {w} b" for w in [*keys, *ordinary])), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.spans for r in secrets.find_secrets(docs, secrets.spelling_model(spark)).collect()}
    missed = [k for i, k in enumerate(keys) if not found[i]]
    alarms = [w for i, w in enumerate(ordinary, len(keys)) if "random" in found[i]]
    assert len(missed) <= 0.01 * len(keys), missed
    assert len(alarms) <= 0.01 * len(ordinary) and not set(ordinary[-4:]) & set(alarms), alarms
