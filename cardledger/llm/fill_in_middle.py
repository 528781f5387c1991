"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut at two drawn places into prefix, middle and suffix, and these are put
in another order behind marks.  A draw depends on the document's id alone, so every run
gives the same result.  The texts of a batch are cut together: all their characters form
one column, and each one's number in its text tells which piece it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import SLICE, slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def characters(texts: pa.Array) -> pa.LargeListArray:
    """The characters of every text as a list; they share the memory of the texts."""
    data, bounds = text_bytes(texts)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    each = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data))
    return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(starts, bounds), pa.int64()), each)


def cut(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Each text's characters before number ``first``, those before ``second``, and the rest, as three columns.

    A text of more than a megabyte goes through in parts of that many characters.
    """
    if len(texts) == 1 and (texts[0].as_py() or "")[SLICE:]:
        text = texts[0].as_py()
        parts = [cut(pa.array([text[at : at + SLICE]]), first - at, second - at) for at in range(0, len(text), SLICE)]
        return [pa.array(["".join(part[piece][0].as_py() for part in parts)], pa.large_string()) for piece in range(3)]
    lists = characters(texts)
    flat, parent = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    ordinal = np.arange(len(flat)) - lists.offsets.to_numpy()[parent]
    role = (ordinal >= first[parent]).astype(np.int8) + (ordinal >= second[parent])
    pieces = []
    for piece in range(3):
        chosen = role == piece
        offsets = np.concatenate([[0], np.cumsum(np.bincount(parent[chosen], minlength=len(texts)))])
        rebuilt = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), flat.filter(pa.array(chosen)))
        pieces.append(pc.binary_join(rebuilt, pa.scalar("", pa.large_string())))
    return pieces


def rearranged(texts: pa.Array, forms: pa.Array, first: np.ndarray, second: np.ndarray) -> pa.Array:
    """Every text in its form: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or else unchanged."""
    prefix, middle, suffix = cut(texts, first, second)
    mark = {m: pa.scalar(m, pa.large_string()) for m in (PREFIX, SUFFIX, MIDDLE)}
    nothing = pa.scalar("", pa.large_string())
    psm = pc.binary_join_element_wise(mark[PREFIX], prefix, mark[SUFFIX], suffix, mark[MIDDLE], middle, nothing)
    spm = pc.binary_join_element_wise(mark[SUFFIX], suffix, mark[PREFIX], prefix, mark[MIDDLE], middle, nothing)
    plain = pc.fill_null(texts.cast(pa.large_string()), "")
    return pc.if_else(pc.equal(forms, "psm"), psm, pc.if_else(pc.equal(forms, "spm"), spm, plain))


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that follow from the seed and the id; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, rearranged_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """Rearrange most texts; returns one row per input row.

    ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars`` and ``middle_chars`` (null for plain texts)
    and ``output``.  ``rearranged_percent`` of the texts are cut, and of these
    ``spm_percent`` begin with the suffix.  Texts that hold a mark stay plain, so that
    ``restored`` always gives back the text.

    Null texts count as empty, and empty ones stay plain.  Repeated rows are handled alike.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            first, second = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("first", "second"))
            output = rearranged(batch.column("text"), batch.column("form"), first, second)
            columns = [batch.column(c) for c in ("doc_id", "n", "form", "first", "second")]
            yield pa.record_batch([*columns, output.cast(pa.string())], ["doc_id", "n", "form", "first", "second", "output"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    drawn = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("n", F.length("text").cast("long"))
    one, other, whether, which = draws(F.col("doc_id"), seed)
    holds_mark = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("n") == 0) | holds_mark | (whether % 100 >= rearranged_percent)
    places = one % (F.col("n") + 1), other % (F.col("n") + 1)
    form = F.when(plain, "plain").when(which % 100 < spm_percent, "spm").otherwise("psm")
    drawn = drawn.withColumns({"form": form, "first": F.least(*places), "second": F.greatest(*places)})
    done = drawn.mapInArrow(work, "doc_id long, n long, form string, first long, second long, output string")
    cut_at = {"prefix_chars": F.col("first"), "middle_chars": F.col("second") - F.col("first")}
    return done.select("doc_id", "n", "form", *(F.when(F.col("form") != "plain", c).alias(name) for name, c in cut_at.items()), "output")


def restored(output: Column, form: Column) -> Column:
    """The original text, from the rearranged one and its form."""
    pieces = F.split(output, "<[PSM]>")
    first, second, middle = (F.element_at(pieces, i) for i in (2, 3, 4))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))
