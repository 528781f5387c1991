"""Rearranged texts against Python slices, with odd texts and in parts."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cardledger.llm import fill_in_middle, words

TEXTS = ["", None, "a", "é𝄞日本 x\n\ty", "holds <M> already", "ab" * 3000, *(f"text {i} with ünits" for i in range(80))]


def _expected(doc_id: int | None, text: str | None) -> tuple[str, str]:
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, whether, which = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or "<M>" in text or whether % 100 >= 90:
        return "plain", text
    a, b = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    if which % 100 < 20:
        return "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_forms_and_restored_texts(spark):
    rows = [*enumerate(TEXTS), (7, TEXTS[7]), (None, "no id"), (None, None)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, `first.form` string").repartition(3)
    done = fill_in_middle.fill_in_middle(docs).withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form")))
    got = sorted(((r.doc_id, r.form, r.output, r.restored, r.n) for r in done.collect()), key=str)
    assert got == sorted(((i, *_expected(i, t), t or "", len(t or "")) for i, t in rows), key=str)
    assert {form for _, form, *_ in got} == {"plain", "psm", "spm"}
    for r in done.where("form != 'plain'").collect():
        assert r.restored[r.prefix_chars : r.prefix_chars + r.middle_chars] == r.output.rsplit("<M>", 1)[1]
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_long_texts_go_through_in_parts():
    text = "aé𝄞" * (words.SLICE // 2)
    for first, second in ((0, len(text)), (5, words.SLICE + 3), (words.SLICE, words.SLICE), (len(text), len(text))):
        pieces = fill_in_middle.cut(pa.array([text]), np.array([first]), np.array([second]))
        assert [p[0].as_py() for p in pieces] == [text[:first], text[first:second], text[second:]]
