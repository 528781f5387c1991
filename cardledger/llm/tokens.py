"""Token ids of many texts, encoding each distinct word once.

Public tokenizers spend most of their time merging the pieces of words they have
seen before.  Where the vocabulary proves that no token reaches across a space,
a text's ids are those of its words put together.  Each distinct word is then
encoded by the tokenizer library once and remembered by the Python worker,
within a bound, and the result is the same as for the whole text.  Arrow finds the
distinct words of a group of texts and puts the ids together, so that Python
handles each word once for a group and not wherever it stands.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardledger.llm.words import slices

#: New words that the library encodes as one string.
TOGETHER = 100

#: Words remembered by each Python worker, and the longest word remembered.
REMEMBERED, LONGEST = 1_000_000, 64

#: Pre-tokenizers whose matches never hold a space after another character,
#: so that a space beside a non-space always begins a new match.
WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
)
#: Normalizers that treat both sides of a space independently.
LOCAL_NORMALIZERS = (
    None,
    {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
)

#: Marks that begin a new match after a letter in ``WORD_SPLITTERS``.
MARKS = ".,;:!?"
#: ASCII and Latin letters that stay letters in ``LOCAL_NORMALIZERS``.  The capital İ does not: its
#: lower-case form ends in a combining dot, which begins a match that goes on with the mark.
LETTERS = frozenset(c for c in map(chr, range(0x250)) if c.isalpha() and c.lower().isalpha())

_SPACE_INSIDE_SPACES = re.compile(r"\s \s")
_SPACE_BESIDE_CHARACTER = re.compile(r"(?<=\S) | (?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The contents of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names.

    Jobs read it once where they are called and send it along with their tasks.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Remembered:
    """Encodings by word: ``encode`` is called once for each word not remembered."""

    def __init__(self, encode: Callable[[list[str]], list]):
        self.encode, self.known = encode, {}

    def of(self, texts: list[list[str]]) -> Iterator[list]:
        """The encodings of the words of each text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        missing = list(set().union(*texts).difference(self.known))
        self.known.update(zip(missing, self.encode(missing), strict=True))
        for words in texts:
            yield list(map(self.known.__getitem__, words))
        for word in missing:
            if len(word) > LONGEST:
                del self.known[word]


class TextEncoder:
    """Ids as the ``tokenizers`` library gives them, without added special tokens, truncation or padding."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        self.by_word = (
            spec["pre_tokenizer"] in WORD_SPLITTERS
            and spec["normalizer"] in LOCAL_NORMALIZERS
            and not any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in spec["added_tokens"])
        )
        # Where spaces are kept, the token that begins with one begins the word behind it.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False) if self.by_word and spec["pre_tokenizer"] == WORD_SPLITTERS[0] and not spec["normalizer"] else {}
        self.begins_with_space = np.zeros(max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])], default=0) + 1, bool)
        self.begins_with_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.marks = dict(zip(MARKS, self.encode(list(MARKS)), strict=True))
        self.first = Remembered(self.encode)
        self.after_space = Remembered(self._encode_after_space)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_joined(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids behind a space, from one string of them all; nothing if the ids can't be told apart."""
        (ids,) = self.encode(["".join(" " + w for w in words)])
        begins = (4 * np.flatnonzero(self.begins_with_space[np.frombuffer(ids, "<u4")])).tolist()
        if len(begins) == len(words):
            yield from ((w, ids[a:b]) for w, a, b in zip(words, begins, [*begins[1:], len(ids)], strict=True))

    def _encode_after_space(self, words: list[str]) -> list[bytes]:
        """Encode each word behind a space; one that ends in a mark is put together from the bare word and the mark."""
        known = self.after_space.known
        bare = [w[:-1] if w[-1:] in self.marks and w[-2:-1] in LETTERS else w for w in words]
        missing = list(set(bare).difference(known))
        joined = [w for w in missing if w and w == w.strip() and " " not in w] if self.begins_with_space.any() else []
        for at in range(0, len(joined), TOGETHER):
            known.update(self._encode_joined(joined[at : at + TOGETHER]))
        alone = [w for w in missing if w not in known]
        known.update(zip(alone, self.encode([" " + w for w in alone]), strict=True))
        return [known[b] if len(b) == len(w) else known[b] + self.marks[w[-1]] for b, w in zip(bare, words, strict=True)]

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The same as ``encode``, faster for many texts that share words."""
        if not self.by_word:
            yield from self.encode(texts)
            return
        if any(map(_SPACE_INSIDE_SPACES.search, texts)):
            split = [_SPACE_BESIDE_CHARACTER.split(t) if _SPACE_INSIDE_SPACES.search(t) else t.split(" ") for t in texts]
            words = pa.array(split, pa.large_list(pa.large_string()))
        else:
            words = pc.split_pattern(pa.array(texts, pa.large_string()), " ").cast(pa.large_list(pa.large_string()))
        first, distinct = words.offsets, words.values.dictionary_encode()
        (begins,) = self.first.of([words.values.take(first[:-1]).to_pylist()])
        (encoded,) = self.after_space.of([distinct.dictionary.to_numpy(zero_copy_only=False).tolist()])
        _, places, ids = pa.array(encoded, pa.large_binary()).take(distinct.indices).buffers()
        place, ids = np.frombuffer(places, np.int64), memoryview(ids)
        first = first.to_numpy()
        for begin, start, end in zip(begins, place[first[:-1] + 1].tolist(), place[first[1:]].tolist(), strict=True):
            yield begin + ids[start:end]


@functools.lru_cache(maxsize=4)
def text_encoder(definition: bytes) -> TextEncoder:
    """One encoder for each tokenizer and Python worker, so that tasks share what it remembers."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """The ``doc_id`` column and the texts (null: empty) of a few megabytes at a time."""
    for batch in slices(batches):
        yield batch.column("doc_id"), [t or "" for t in batch.column("text").to_pylist()]
