"""SentencePiece encoding that keeps track of the original bytes, and decoding.

A SentencePiece model first normalises a text: at each place the longest prefix
that its compiled character map knows is replaced, spaces become a visible mark,
and one such mark may be put in front.  ``PieceCodec`` does this itself and
records for every normalised byte which original byte it came from.  The model
then splits the normalised text into pieces, and the record projects each piece
to the span of original bytes it stands for.

No piece of such a model reaches across the start of a word, which the codec
checks in the vocabulary.  Each distinct word is therefore encoded once and
remembered, with the same result as encoding the whole text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cardledger.llm.tokens import Remembered, text_groups

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceCodec:
    """Encodes with byte spans and decodes, as the model in ``definition`` (the contents of its file) does."""

    def __init__(self, definition: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(definition)
        self.rules = dict(model.normalizer_spec.precompiled_charsmap and sentencepiece.SentencePieceNormalizer(model_proto=definition).Decompile())
        self.longest = max(map(len, self.rules), default=0)
        self.begins_rule = {k[0] for k in self.rules}
        self.prefix = MARK if model.normalizer_spec.add_dummy_prefix else ""
        self.collapse = model.normalizer_spec.remove_extra_whitespaces
        self.space = MARK if model.normalizer_spec.escape_whitespaces else " "
        self.by_word = self.space == MARK and not any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in model.pieces)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.piece_bytes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces])
        self.exact_spans = any(p.type == kinds.BYTE for p in model.pieces)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=definition)
        self.end_id = self.decoder.eos_id()
        plain = model.normalizer_spec
        plain.precompiled_charsmap, plain.add_dummy_prefix, plain.remove_extra_whitespaces, plain.escape_whitespaces = b"", False, False, False
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.remembered = Remembered(self._encode)

    def _encode(self, normalised: list[str]) -> list[bytes]:
        return [np.array(ids, "<i4").tobytes() for ids in self.pieces.encode(normalised, num_threads=1)] if normalised else []

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the original byte it came from."""
        if not self.rules and not self.collapse:
            if not text:
                return "", np.zeros(1, np.int64)
            raw = np.frombuffer(text.encode(), np.uint8)
            width = np.where(raw == 32, len(self.space.encode()), 1)
            source = np.repeat(np.arange(len(raw)), width)
            return self.prefix + text.replace(" ", self.space), np.concatenate([np.zeros(len(self.prefix.encode()), np.int64), source, [len(raw)]])
        out, source, at, byte = [], [], 0, 0
        while at < len(text):
            width = 1
            if text[at] in self.begins_rule:
                width = next((n for n in range(min(self.longest, len(text) - at), 0, -1) if text[at : at + n] in self.rules), 1)
            old = text[at : at + width]
            for new in self.rules.get(old, old):
                if not (self.collapse and new == " " and (not out or out[-1] == " ")):
                    out.append(new)
                    source.append(byte)
            at, byte = at + width, byte + len(old.encode())
        end = byte
        while self.collapse and out and out[-1] == " ":
            out.pop()
            end = source.pop()
        if not out:
            return "", np.zeros(1, np.int64)
        out, source = [*self.prefix, *(self.space if c == " " else c for c in out)], [source[0]] * len(self.prefix) + source
        return "".join(out), np.append(np.repeat(source, [len(c.encode()) for c in out]), end)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text without begin or end, and the original byte at which each piece ends, after the first one's begin."""
        normalised = [self.normalise(t) for t in texts]
        words = [_WORD.findall(n) if self.by_word else [n] for n, _ in normalised]
        for (text, source), parts in zip(normalised, self.remembered.of(words), strict=True):
            ids = np.frombuffer(b"".join(parts), "<i4")
            if self.exact_spans:
                bounds = np.concatenate([[0], np.cumsum(self.piece_bytes[ids])])
            else:  # an unknown piece is as long as what it replaces
                surfaces = [p.surface for p in self.pieces.encode(text, return_type="proto").pieces]
                bounds = np.concatenate([[0], np.cumsum([len(s.encode()) for s in surfaces])]).astype(np.int64)
            yield ids, source[bounds]


@functools.lru_cache(maxsize=2)
def piece_codec(definition: bytes) -> PieceCodec:
    """One codec for each model and Python worker, so that tasks share what it remembers."""
    return PieceCodec(definition)


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every text with a SentencePiece model, then decode the ids again.

    Returns one row per input row: ``doc_id``; ``ids``, closed by the end id; for
    each id but the last its span of the text's UTF-8 bytes, ``begins`` (inclusive)
    and ``ends`` (exclusive); and ``decoded``, the text that the ids decode to.
    Characters that the model lacks are encoded byte by byte, and each of these ids spans
    its own byte.
    Null texts are encoded as empty ones: the end id alone, no spans and an empty
    decoded text.  Repeated rows and null ids are returned as they are.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)

        def lists(values: list[np.ndarray]) -> pa.Array:
            bounds = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
            return pa.ListArray.from_arrays(bounds, np.concatenate(values).astype(np.int32))

        for doc_ids, texts in text_groups(batches):
            encoded = list(codec.encode(texts))
            ids = [np.append(i, codec.end_id) for i, _ in encoded]
            decoded = [codec.decoder.decode(i.tolist()) for i in ids]
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": lists(ids), "begins": lists([b[:-1] for _, b in encoded]), "ends": lists([b[1:] for _, b in encoded]), "decoded": pa.array(decoded, pa.string())}
            )

    columns = "doc_id long, ids array<int>, begins array<int>, ends array<int>, decoded string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, columns)
