"""Quality rules for documents and for the hosts they come from.

Each document is measured over its whole text and fails if it is too short or
mostly repeats itself.  Documents that are mostly symbols or repeated lines count
as failures of their host too.  A host's failure rate is shrunk towards the rate
of all hosts by a beta prior fitted to the hosts themselves, so that a host with
three documents isn't condemned for two bad ones.  Hosts whose shrunken rate is
too high lose all their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import WHITESPACE, repeats, slices, split_lines, split_words
from cardledger.operators.columns import all_columns
from cardledger.operators.sinks import write_table
from cardledger.session import new_run_dir

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True
#: Bytes that begin a character and are no white space.
_BEGINS_CHARACTER = np.ones(256, bool)
_BEGINS_CHARACTER[0x80:0xC0] = False
_BEGINS_CHARACTER[list(WHITESPACE)] = False


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """``MEASURES`` of each text.

    Words are counted, their characters, and the characters of ``SYMBOLS``; lines
    with a word, and those among them that equal an earlier line of the text; and
    words inside three-word windows that the text has twice or more.
    """
    words, (lines, with_word) = split_words(texts), split_lines(texts)
    edges = lines.start[lines.first[:-1]], lines.end[lines.first[1:] - 1]

    def per_text(flags: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[last] - total[first]

    starts, windows = words.windows(words.hashes(), 3)
    often, _ = repeats(windows, words.text_of_word[starts])
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[starts[often] + k] = True
    filled = np.flatnonzero(with_word)
    duplicate = np.zeros(len(lines), bool)
    duplicate[filled] = repeats(lines.hashes()[filled], lines.text_of_word[filled])[1]
    by_word, by_line = (words.first[:-1], words.first[1:]), (lines.first[:-1], lines.first[1:])
    columns = (
        np.diff(words.first),
        per_text(_BEGINS_CHARACTER[words.data], *edges),
        per_text(_IS_SYMBOL[words.data], *edges),
        per_text(with_word, *by_line),
        per_text(duplicate, *by_line),
        per_text(covered, *by_word),
    )
    return dict(zip(MEASURES, columns, strict=True))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``MEASURES`` of every row; a null text has no words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            measures = measure_texts(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), batch.column("source"), *map(pa.array, measures.values())], ["doc_id", "source", *measures])

    columns = "doc_id long, source string, " + ", ".join(f"{m} long" for m in MEASURES)
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string")).mapInArrow(work, columns)


def failed_base(n_words: Column | np.ndarray, n_repeat_words: Column | np.ndarray) -> Column | np.ndarray:
    """Under 50 words, or over half of them inside repeated windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def base_failed() -> Column:
    return failed_base(F.col("n_words"), F.col("n_repeat_words"))


def rule_failed() -> Column:
    """What counts against a host: a base failure, over a tenth symbols, or over half of the lines repeated."""
    return base_failed() | (10 * F.col("n_symbols") > F.col("word_chars")) | (2 * F.col("n_dup_lines") > F.col("n_lines"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Mean and strength (in documents) of the beta distribution that the hosts' failure rates suggest.

    ``hosts`` has ``n`` documents and ``failed`` ones by host.  The strength follows
    from how much more the rates vary than chance alone would make them (moments
    weighted by documents).  Without hosts or without failures the mean is 0.
    """
    n, failed = F.col("n"), F.col("failed")
    total = hosts.agg(F.sum(n).alias("n"), F.sum(failed).alias("failed"), F.sum(failed * failed / n).alias("squares"), F.sum(n.cast("double") * n).alias("sizes"), F.count(n).alias("hosts")).first()
    mean = total["failed"] / total["n"] if total["n"] else 0.0
    by_chance = (total["hosts"] - 1) / total["n"] if total["n"] else 0.0
    spread = 1 - total["sizes"] / total["n"] ** 2 - by_chance if total["n"] else 0.0
    if not 0 < mean < 1 or spread <= 0:
        return mean, 1.0
    correlation = ((total["squares"] / total["n"] - mean**2) / (mean * (1 - mean)) - by_chance) / spread
    return mean, 1 / min(max(correlation, 1e-4), 0.5) - 1


def distrusted_hosts(measured: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """``source`` of the hosts whose shrunken failure rate exceeds ``max_rate``."""
    by_host = measured.where("source IS NOT NULL").groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.count_if(rule_failed()).alias("failed"))
    hosts = write_table(by_host, new_run_dir(measured.sparkSession, "hosts"))
    mean, strength = beta_prior(hosts)
    return hosts.where((F.col("failed") + mean * strength) / (F.col("n") + strength) > max_rate).select("source")


def judge(docs: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns one row per input row: ``doc_id``, ``MEASURES``, ``base_failed``, and
    ``kept``: false after a base failure or if the host is distrusted.

    Null texts count as empty and fail.  A null ``source`` is no host, so only the
    document's own rules apply.  Repeated rows are judged, and counted, one by one.
    """
    measured = write_table(measure(docs), new_run_dir(docs.sparkSession, "measures"))
    hosts = distrusted_hosts(measured, max_rate).withColumn("distrusted", F.lit(True))
    verdict = (~base_failed() & F.col("distrusted").isNull()).alias("kept")
    return measured.join(hosts, "source", "left").select("doc_id", *MEASURES, base_failed().alias("base_failed"), verdict)


def keep_good(docs: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    hosts = distrusted_hosts(measure(docs), max_rate)

    def text(batch: pa.RecordBatch) -> pa.Array:
        return pc.struct_field(batch.column("row"), "text").cast(pa.string())

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = measure_texts(text(batch))
            good = pa.array(~failed_base(found["n_words"], found["n_repeat_words"]))
            yield pa.RecordBatch.from_struct_array(batch.column("row").filter(good))

    rows = docs.select(F.struct(*all_columns(docs)).alias("row"))
    return rows.mapInArrow(passing, docs.schema).join(hosts, "source", "left_anti").select(all_columns(docs))
