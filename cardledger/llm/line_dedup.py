"""Removing passages of lines that stood earlier in the corpus.

Every three consecutive lines with a word form a window; windows overlap.  A
window's first occurrence, by document id and place, stays.  In all later ones
the lines are removed, and where repeated windows overlap their lines are merged
into one passage.  Single common lines ("Read more") stay, since a repeat takes three
lines in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import Words, slices, split_lines
from cardledger.operators.columns import all_columns
from cardledger.operators.sinks import write_table
from cardledger.session import new_run_dir


def _filled_lines(texts: pa.Array) -> tuple[Words, Words]:
    """All lines, and those that have a word."""
    lines, with_word = split_lines(texts)
    before = np.concatenate([[0], np.cumsum(with_word)])
    return lines, Words(lines.data, lines.start[with_word], lines.end[with_word], before[lines.first])


def _windows(docs: DataFrame, length: int) -> DataFrame:
    """Each window's hash, document and place (the number of its first line among those with a word)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = _filled_lines(batch.column("text"))[1]
            starts, hashes = lines.windows(lines.hashes(), length)
            text = lines.text_of_word[starts]
            rows = batch.select(["doc_id", "text_hash"]).take(pa.array(text))
            yield pa.record_batch([*rows.columns, pa.array(starts - lines.first[text]), pa.array(hashes.view(np.int64))], ["doc_id", "text_hash", "place", "window"])

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return texts.mapInArrow(work, "doc_id long, text_hash long, place long, window long")


def _cut(texts: pa.Array, places: pa.Array, length: int) -> pa.Array:
    """The texts without the lines that the windows at ``places`` cover; null places leave a text as it is."""
    lines, filled = _filled_lines(texts)
    counts = np.array([len(p) if p else 0 for p in places.to_pylist()])
    at = np.repeat(filled.first[:-1], counts) + places.flatten().to_numpy()
    covered = np.unique(at[:, None] + np.arange(length))
    removed = np.isin(lines.start, filled.start[covered])
    kept = []
    for text, (a, b, n) in enumerate(zip(lines.first[:-1].tolist(), lines.first[1:].tolist(), counts.tolist(), strict=True)):
        if n:
            spans = zip(lines.start[a:b][~removed[a:b]].tolist(), lines.end[a:b][~removed[a:b]].tolist(), strict=True)
            kept.append(b"\n".join([lines.data[i:j].tobytes() for i, j in spans]).decode())
        else:
            kept.append(texts[text].as_py())
    return pa.array(kept, pa.string())


def remove_repeated_lines(docs: DataFrame, length: int = 3) -> DataFrame:
    """Remove every passage of ``length`` or more lines that occurred before, in the same document or a smaller one.

    Returns all rows and columns of ``docs``, with ``text`` changed where lines went.
    Lines are compared exactly; lines without a word are skipped over and stay.

    * A text that loses every line becomes empty; no row is dropped.
    * Null texts, empty ones, texts with fewer than ``length`` lines and rows without
      ``doc_id`` stay as they are.
    * Rows that repeat both id and text are one document, and all change alike.

    Windows are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    windows = write_table(_windows(docs, length), new_run_dir(spark, "windows"))
    first = F.min(F.struct("doc_id", "text_hash", "place")).alias("first")
    repeated = write_table(windows.groupBy("window").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").select("window", "first"), new_run_dir(spark, "repeated"))
    later = windows.join(repeated, "window").where(F.struct("doc_id", "text_hash", "place") != F.col("first"))
    places = write_table(later.groupBy("doc_id", "text_hash").agg(F.collect_list("place").alias("places")), new_run_dir(spark, "places"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, lambda batch: pc.struct_field(batch.column("row"), "text").cast(pa.string())):
            row = batch.column("row")
            fields = {row.type.field(i).name: column for i, column in enumerate(row.flatten())}
            fields["text"] = _cut(fields["text"].cast(pa.string()), batch.column("places"), length)
            yield pa.record_batch(list(fields.values()), list(fields))

    keyed = docs.select(F.struct(*all_columns(docs)).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    # The texts are shuffled at every size, so small runs show what large ones need.
    return keyed.join(places.hint("merge"), ["doc_id", "text_hash"], "left").select("row", "places").mapInArrow(work, docs.schema)
