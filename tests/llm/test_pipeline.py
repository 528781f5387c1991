"""The whole pipeline over a small invented table with nulls, repeated rows and unusual column names."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, `crawl.date` string, _row string, text_hash string, `a``b` int"


def _rows() -> list[tuple]:
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdefghi") for _ in range(draw.randint(2, 8))) for _ in range(900)]
    texts = ["\n".join(" ".join(draw.sample(words, 30)) for _ in range(6)) for _ in range(12)]
    shared = "\n".join(texts[0].split("\n")[:3])
    # The credential is made up for the test.
    texts += [texts[1], f"{texts[2]}\n{shared}\nmore", f"{texts[3]} password=hunter2222", None, "", "too short"]
    rows = [(i, t, "en", f"host{i % 2}", len(t or ""), "2024-01-01", "r", "h", i) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[4], None, None, None, None, None, None, None)]


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    stage = docs
    for name, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, str(tmp_path))
        assert stage.columns == docs.columns, name
        stage.write.parquet(f"{tmp_path}/{name}")
        stage = spark.read.parquet(f"{tmp_path}/{name}")
    kept = {r.doc_id: r for r in stage.collect()}
    # All lines of document 12 stood in document 1, so it is empty; the other short ones went.
    assert set(kept) == {*range(15), None} and stage.count() == 16 and kept[12].text == ""
    assert kept[7]["crawl.date"] == "2024-01-01" and kept[7]["a`b"] == 7 and kept[7].text == rows[7][1]
    assert rows[0][1].split("\n")[0] not in kept[13].text and kept[14].text.endswith(" [SECRET]")
    assert all(r.n_chars in (None, len(r.text)) for r in kept.values())
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full")
    assert {r.doc_id for r in packed.collect()} == set(kept)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
