"""Counting the tokens of documents of any length.

Documents are encoded whole, except huge ones: those are encoded in overlapping
chunks with token offsets, so that memory stays bounded.  Two neighbouring
chunks are spliced at a boundary proved stable: a space after another character
inside their overlap, at which both encodings break and whose neighbouring
tokens agree on either side.  Where an overlap has no such place, it is
widened until it has one or the chunks together reach the end of the text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tokens import text_encoder, text_groups

#: Characters in a chunk, and in the overlap first tried.
CHUNK, OVERLAP = 32_768, 256

#: Start, end and id of each token.
Tokens = tuple[list[int], list[int], list[int]]


def _splice(text: str, left: Tokens, right: Tokens, begin: int, end: int) -> int | None:
    """The stable boundary nearest the middle of ``text[begin:end]``, which both encodings cover."""
    middle = (begin + end) // 2
    places = [p for p in range(begin + 1, end) if text[p] == " " and not text[p - 1].isspace()]
    for p in sorted(places, key=lambda p: abs(p - middle)):
        a, b = bisect_left(left[0], p), bisect_left(right[0], p)
        broken = left[1][a - 1] <= p and right[1][b - 1] <= p if a and b else False
        if broken and a < len(left[0]) and b < len(right[0]):
            if all(x[a - 1] == y[b - 1] and x[a] == y[b] for x, y in zip(left, right, strict=True)):
                return p
    return None


def count_in_chunks(text: str, encode: Callable[[str], Tokens], chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens that ``encode`` gives the whole text, from encodings of its chunks.

    ``encode`` returns start, end and id of each token of a string.  The count is
    exact for tokenizers whose tokens never join a character to a space after it.
    """

    def encoded(begin: int, end: int) -> Tokens:
        starts, ends, ids = encode(text[begin:end])
        return [s + begin for s in starts], [e + begin for e in ends], ids

    total, counted_to, width = 0, 0, overlap
    end = min(chunk, len(text))
    left = encoded(0, end)
    while end < len(text):
        begin = max(end - width, counted_to)
        next_end = min(begin + width + chunk, len(text))
        right = encoded(begin, next_end)
        at = _splice(text, left, right, begin, end)
        if at is not None:
            total += bisect_left(left[0], at) - bisect_left(left[0], counted_to)
            counted_to, left, end, width = at, right, next_end, overlap
            continue
        if begin == counted_to:  # no boundary in all of the left chunk: the longer right one replaces it
            left, end = right, next_end
        width *= 4
    return total + len(left[0]) - bisect_left(left[0], counted_to)


def count_tokens(docs: DataFrame, tokenizer: bytes, limit: int, chunk: int = CHUNK) -> DataFrame:
    """Count the tokens of every text with a ``tokenizers`` definition (the contents of its JSON file).

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens).  No begin, end or other
    special tokens are added; special strings inside a text count as the library
    encodes them.  Null and empty texts have no bytes and no tokens.  Repeated rows
    and null ids are returned as they are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)

        def offsets(text: str) -> Tokens:
            tokens = encoder.tokenizer.encode(text, add_special_tokens=False)
            starts, ends = zip(*tokens.offsets, strict=True) if tokens.offsets else ((), ())
            return list(starts), list(ends), tokens.ids

        for ids, texts in text_groups(batches):
            short = encoder.ids([t if len(t) <= chunk else "" for t in texts])
            counts = [len(x) // 4 if len(t) <= chunk else count_in_chunks(t, offsets, chunk) for t, x in zip(texts, short, strict=True)]
            yield pa.record_batch({"doc_id": ids, "n_tokens": pa.array(counts, pa.int64()), "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64())})

    counted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_tokens long, n_bytes long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
