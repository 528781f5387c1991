"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so
words are found in the bytes of a whole Arrow column without decoding it.
Each word gets a 64-bit hash, and sequences of words get hashes made from
those.  Equal words have equal hashes in every task; different ones collide
with a chance of about 2**-64 for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
#: Bytes hashed at a time, which bounds the working arrays; longer words are hashed one by one.
CHUNK = 1 << 19

#: Bytes of text handled at a time.
SLICE = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITESPACE)] = True
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUE = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int) -> np.ndarray:
    out = np.full(CHUNK + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE)
_INVERSE_POWER = _powers(pow(_BASE, -1, 1 << 64))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins and the last one ends; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.cast(pa.large_string()).combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], texts: Callable[[pa.RecordBatch], pa.Array] = lambda batch: batch.column("text")) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about a megabyte of ``texts`` each, or one longer text."""
    for batch in batches:
        sizes, at = np.cumsum(pc.fill_null(pc.binary_length(texts(batch)), 0).to_numpy(zero_copy_only=False)), 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE, "right")))
            yield batch.slice(at, to - at)
            at = to


@dataclass
class Words:
    """The words of some texts, or other parts of them, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions in ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial over its bytes, then mixed."""
        out, at = np.empty(len(self), np.uint64), 0
        while at < len(self):
            origin = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, origin + CHUNK, "right")))
            if self.end[at] - origin > CHUNK:
                out[at] = xxhash.xxh64_intdigest(self.data[origin : self.end[at]].tobytes())
            else:
                values = _BYTE_VALUE[self.data[origin : self.end[to - 1]]]
                values *= _POWER[: len(values)]
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
                start, end = self.start[at:to] - origin, self.end[at:to] - origin
                out[at:to] = _mix((sums[end] - sums[start]) * _INVERSE_POWER[start])
            at = to
        return out

    def windows(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of ``length`` words inside one text, and the windows' hashes."""
        n = len(self) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = np.repeat(self.first[1:], np.diff(self.first))
        starts = np.flatnonzero(np.arange(n) + length <= last[:n])
        total = np.zeros(n, np.uint64)
        for k in range(length):
            total *= _STEP
            total += hashes[k : n + k]
        return starts, _mix(total[starts])


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Find the words of every text; a null text has none."""
    data, bounds = text_bytes(texts)
    inside = ~_IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, np.searchsorted(start, bounds))


def split_lines(texts: pa.Array | pa.ChunkedArray) -> tuple[Words, np.ndarray]:
    """Every line of every text, and whether it has a word; an empty text has one empty line."""
    data, bounds = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    text_of_break = np.searchsorted(bounds, breaks, "right") - 1
    order = np.argsort(np.concatenate([np.arange(len(bounds) - 1), text_of_break]), kind="stable")
    start = np.concatenate([bounds[:-1], breaks + 1])[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(text_of_break, minlength=len(bounds) - 1) + 1)]) if len(bounds) > 1 else np.zeros(1, np.int64)
    end = np.append(start[1:] - 1, 0)[: len(start)]
    end[first[1:] - 1] = bounds[1:]
    seen = np.concatenate([[0], np.cumsum(~_IS_SPACE[data])])
    return Words(data, start, end, first), seen[end] > seen[start]


def repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its text has it more than once, and whether it had it before."""
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    often, before = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    before[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, before
