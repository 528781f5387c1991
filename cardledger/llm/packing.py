"""Packing tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut; the pieces are then packed by length.
How many pieces have each length is a table with one row per length, so the plan
is made from counts, however many documents there are:

1. Dominance reduction (Martello and Toth): going from long to short, a piece
   whose best companions are beyond doubt is put with them for good.  It goes
   alone where nothing fits beside it, or with the longest piece that fits where
   that fills the sequence or where no two pieces fit.  Any other packing can
   swap its choice for this one without using more sequences.
2. Best fit, longest first, packs the remaining counts.

Pieces are numbered within their length by task and order, and each looks up
its place in the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.tokens import text_encoder, text_groups
from cardledger.operators.sinks import write_table
from cardledger.session import new_run_dir

#: Places for the pieces of one length, from number ``first`` on: ``each`` of them
#: stand one after another in a sequence from ``offset``, then come those of the next sequence.
PLACES = ("length", "first", "each", "sequence", "offset")


def _reduce(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Take groups of pieces that an optimal packing can hold out of ``counts``; returns how often each group occurs."""
    fixed, full = [], len(counts) - 1
    for long in range(full, 0, -1):
        while counts[long]:
            counts[long] -= 1
            present = np.flatnonzero(counts)
            counts[long] += 1
            fitting = present[present <= full - long]
            if not len(fitting):
                times, group = int(counts[long]) if long not in present or 2 * long > full else 1, (long,)
            else:
                best, least = int(fitting[-1]), int(fitting[0])
                second = least if counts[least] - (least == long) > 1 else int(present[1]) if len(present) > 1 else full
                if long + best < full and long + least + second <= full:
                    break
                times, group = int(counts[long] // 2 if best == long else min(counts[long], counts[best])), (long, best)
            for length in group:
                counts[length] -= times
            fixed.append((times, group))
    return fixed


def plan_packing(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack ``counts[n]`` pieces of each length ``n`` into sequences of ``len(counts) - 1``.

    Returns the places (rows of ``PLACES``, by length and first number) and the
    number of sequences.
    """
    counts, full = counts.astype(np.int64).copy(), len(counts) - 1
    numbered: dict[int, int] = defaultdict(int)
    places, sequences = [], 0
    open_by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)

    def place(length: int, pieces: int, each: int, sequence: int, offset: int) -> None:
        places.append((length, numbered[length], each, sequence, offset))
        numbered[length] += pieces

    for times, group in _reduce(counts):
        offset = 0
        for length in group:
            place(length, times, 1, sequences, offset)
            offset += length
        sequences += times
    for length in range(full, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r, groups in open_by_room.items() if r >= length and groups), default=0)
            if room:
                first, many = open_by_room[room].pop()
            else:
                room, first, many = full, sequences, -(-left // (full // length))
                sequences += many
            each = min(room // length, left)
            used = min(many, left // each)
            place(length, used * each, each, first, full - room)
            left -= used * each
            open_by_room[room - each * length].append((first, used))
            if used < many:
                open_by_room[room].append((first + used, many - used))
    return np.array(sorted(places), np.int64).reshape(-1, len(PLACES)), sequences


def cut_into_pieces(docs: DataFrame, tokenizer: bytes, end_id: int, size: int) -> DataFrame:
    """Tokenise every text, close it with ``end_id`` and cut it into pieces of at most ``size`` tokens.

    Only the first piece of a document may be shorter than ``size``.  Besides the
    piece and its tokens, each row has the number of its task and its own number
    among the task's pieces of that length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = text_encoder(tokenizer), TaskContext.get().partitionId(), [0] * (size + 1)
        end = np.array([end_id], "<u4").tobytes()
        for ids, texts in text_groups(batches):
            rows = []
            for doc, encoded in enumerate(encoder.ids(texts)):
                tokens = encoded + end
                length = len(tokens) // 4
                start, stop = 0, length % size or size
                for piece in range(-(-length // size)):
                    n = stop - start
                    rows.append((doc, piece, start, n, zlib.crc32(tokens[4 * start : 4 * stop]), seen[n]))
                    seen[n] += 1
                    start, stop = stop, stop + size
            doc, *columns = np.array(rows, np.int64).T
            yield pa.record_batch([ids.take(pa.array(doc)), *map(pa.array, columns), pa.array(np.full(len(rows), task))], ["doc_id", "piece", "start", "length", "ids_crc32", "number", "task"])

    columns = "doc_id long, piece long, start long, length long, ids_crc32 long, number long, task long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, columns)


def pack_documents(docs: DataFrame, tokenizer: bytes, end_id: int = 0, size: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset`` (its place
    in the sequence; places follow each other without gaps).

    Null and empty texts are documents of the end id alone.  Repeated rows are packed
    as often as they occur; a null id stays null.  An empty table gives no rows.

    The pieces are written below the cluster's shared folder first, so that a task
    that runs again cannot number them differently.  At most ``size`` counts
    reach the driver.
    """
    spark = docs.sparkSession
    pieces = write_table(cut_into_pieces(docs, tokenizer, end_id, size), new_run_dir(spark, "pieces"))
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    counts = np.zeros(size + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        counts[row["length"]] = row["pieces"]
    places, _ = plan_packing(counts)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            _, first, each, sequence, offset = places[np.searchsorted(keys, length << 48 | number, "right") - 1].T
            nth = number - first
            placed = {"sequence_id": sequence + nth // each, "offset": offset + nth % each * length}
            yield pa.record_batch([*(batch.column(c) for c in kept), *map(pa.array, placed.values())], [*kept, *placed])

    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    numbered = pieces.join(before, ["length", "task"]).select(*kept, (F.col("number") + F.col("before")).alias("number"))
    columns = "doc_id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInArrow(look_up, columns).withColumn("piece", F.col("piece").cast("int"))
