"""Finding credentials in texts, with Spark SQL functions only.

Three patterns find credentials by their form: values assigned to names such as
``password``, access keys, and long hexadecimal strings.  Other long strings are
judged by how they are spelled.  Two Markov models hold how often one character
follows another, one in random strings and one in ordinary identifiers.  A string is
reported if the first model explains it better by a clear margin.  Both are trained
from labelled samples kept apart from the texts, so what a text holds never depends on
the others and a key is found however often it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.spellings import ordinary_strings, random_strings
from cardledger.operators.columns import all_columns

#: Kinds in the order in which spans that start together are listed.  Each has a
#: pattern, the group that holds the value, and the value's least length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
SPELLED = "random"
KINDS = (*PATTERNS, SPELLED)

#: Characters of the strings that the models judge, which may begin anywhere but must be this long.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STRING = r"[A-Za-z0-9+/_=-]{%d,}"
LEAST_LENGTH = 20

#: Least log likelihood ratio of a string that counts as random.  At 5, ``spelling_model`` misses about one in
#: 140 random strings of 20 lower-case letters, the hardest kind, and fewer of longer ones or larger alphabets.
MARGIN = 5.0

#: Texts are judged in parts of about this many characters, so that long ones take time in proportion to their length.
PART = 4000
#: A part ends where no find can go on: behind a character that no pattern knows, or a single space without ``:`` or ``=`` beside it.
PARTS = r"""(?s).{1,%d}+.*?(?:[^A-Za-z0-9+/_.=\x20:"'-]|(?<![\x20:=])\x20(?![\x20:=])|\z)""" % PART

SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _sums(items: Column) -> Column:
    """The sums of the first item, the first two and so on."""
    return F.aggregate(items, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(x + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)))))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _matches(part: Column, kind: str, pattern: str) -> Column:
    """``start``, ``kind`` (its number), ``end`` and ``value`` of the pattern's matches in a part.

    Positions follow from the lengths of the matches and of the text between them.
    """

    def placed(values: Column) -> Column:
        between = F.slice(F.split(part, pattern, -1), 1, F.size(values))
        ends = _sums(F.zip_with(between, values, lambda gap, match: F.length(gap) + F.length(match)))
        number = F.lit(KINDS.index(kind)).alias("kind")
        return F.zip_with(values, ends, lambda m, end: F.struct((end - F.length(m)).alias("start"), number, end.alias("end"), m.alias("value")))

    values = F.regexp_extract_all(part, F.lit(pattern), F.lit(0))
    return _let(values, lambda v: F.when(F.size(v) > 0, placed(v)).otherwise(F.array().cast(SPANS)))


def _base(part: Column) -> Column:
    """What the patterns find in a part, if the value is long enough."""

    def long_enough(kind: str) -> Column:
        pattern, group, least = PATTERNS[kind]
        return F.filter(_matches(part, kind, pattern), lambda s: F.length(F.regexp_extract(s["value"], pattern, group)) >= least)

    return F.concat(*map(long_enough, PATTERNS))


def labelled_samples(spark: SparkSession) -> DataFrame:
    """``value`` and ``secret``: random strings as secrets and ordinary ones, none from the texts to be searched."""

    def labelled(values: list[str], secret: bool) -> DataFrame:
        return spark.range(1).select(F.explode(F.split(F.lit(" ".join(values)), " ")).alias("value"), F.lit(secret).alias("secret"))

    return labelled(random_strings(), True).unionAll(labelled(ordinary_strings(), False))


def spelling_model(spark: SparkSession) -> list[float]:
    """The model trained on ``labelled_samples``, whose random strings cover all alphabets of keys."""
    return train(labelled_samples(spark), even=0.0)


def _codes(value: Column) -> Column:
    """The number of each character in ``ALPHABET``, from 1; 0 for others."""
    return F.transform(F.split(value, ""), lambda c: F.when(c != "", F.instr(F.lit(ALPHABET), c)).otherwise(0))


def train(samples: DataFrame, even: float = 0.5) -> list[float]:
    """How much likelier each character after another is in secrets than in ordinary strings, as logarithms.

    ``samples`` has ``value`` and ``secret``.  The result is a table with a row for each
    character before and a column for each after it, in the order of ``ALPHABET`` behind one for
    all others.  Only its counts, twice as many at most, reach the Spark driver.

    What followed a character rarely or never is estimated from how often it occurs at all.
    Known secrets may be of few forms, but in a random string any character may follow.
    That model therefore gives the share ``even`` of its probability evenly to all.
    """
    codes = samples.where("value IS NOT NULL AND secret IS NOT NULL").select("secret", _codes(F.col("value")).alias("codes"))
    steps = F.zip_with(F.slice("codes", 1, F.size("codes") - 1), F.slice("codes", 2, F.size("codes")), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    counted = codes.where(F.size("codes") > 1).select("secret", F.explode(steps).alias("step")).groupBy("secret", "step").count().collect()
    size = len(ALPHABET) + 1
    seen = {secret: [[0] * size for _ in range(size)] for secret in (True, False)}
    for row in counted:
        seen[row["secret"]][row["step"]["a"]][row["step"]["b"]] = row["count"]

    def chance(secret: bool, a: int, b: int) -> float:
        anywhere = (sum(row[b] for row in seen[secret]) + 1 / size) / (sum(map(sum, seen[secret])) + 1)
        observed = (seen[secret][a][b] + anywhere) / (sum(seen[secret][a]) + 1)
        return even / size + (1 - even) * observed if secret else observed

    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in range(size) for b in range(size)]


def _log_ratio(value: Column, table: Column) -> Column:
    codes = _codes(value)
    steps = F.zip_with(F.slice(codes, 1, F.length(value) - 1), F.slice(codes, 2, F.length(value)), lambda a, b: F.element_at(table, a * (len(ALPHABET) + 1) + b + 1))
    return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x)


def _with_parts(docs: DataFrame, text: Column, model: list[float], margin: float) -> DataFrame:
    """Add ``_parts`` of the text (null: none): each one's ``text``, its ``base`` and its ``spans`` (those and the strings that look random), sorted."""
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in model)), " ").cast("array<double>")

    def judged(part: Column, base: Column) -> Column:
        def looks_random(s: Column) -> Column:
            apart = ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
            return apart & (_log_ratio(s["value"], table) > margin)

        random = F.filter(_matches(part, SPELLED, STRING % LEAST_LENGTH), looks_random)
        return F.struct(part.alias("text"), F.sort_array(base).alias("base"), F.sort_array(F.concat(base, random)).alias("spans"))

    parts = F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(PARTS), F.lit(0))
    return docs.withColumn("_parts", F.transform(parts, lambda part: _let(_base(part), lambda base: judged(part, base))))


def _in_text(found: str) -> Column:
    """The spans ``found`` in all parts, with their places in the whole text."""
    ends = _sums(F.transform("_parts", lambda part: F.length(part["text"])))

    def moved(part: Column, end: Column) -> Column:
        before = end - F.length(part["text"])
        return F.transform(part[found], lambda s: F.struct((s["start"] + before).alias("start"), s["kind"].alias("kind"), (s["end"] + before).alias("end")))

    return F.flatten(F.zip_with("_parts", ends, moved))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, model: list[float], margin: float = MARGIN) -> DataFrame:
    """Find the secrets of every text.

    Returns one row per input row: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the
    finds of each pattern; ``base``, their spans; and ``spans``, those and the strings that
    ``model`` (see ``spelling_model``) explains better as random by more than ``margin``.  Spans are
    listed as ``kind:start:end`` in characters, the end exclusive.

    Null and empty texts have none.  Repeated rows and null ids are returned as they are.
    """
    found = _with_parts(docs.select(F.col("doc_id").cast("long"), "text"), F.col("text"), model, margin)
    found = found.select("doc_id", _in_text("base").alias("_base"), _in_text("spans").alias("_spans"))
    kinds = F.transform("_base", lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, number)) for number in range(len(PATTERNS))]
    counts = [count.cast("long").alias(f"n_{kind}") for count, kind in zip(counts, PATTERNS, strict=True)]
    return found.select("doc_id", *counts, listed(F.col("_base")).alias("base"), listed(F.col("_spans")).alias("spans"))


def redact_secrets(docs: DataFrame, model: list[float], margin: float = MARGIN, mark: str = "[SECRET]") -> DataFrame:
    """The rows and columns of ``docs`` with ``mark`` in place of each secret; other texts stay as they are."""
    found = _with_parts(docs.select(F.struct(*all_columns(docs)).alias("_row")), F.col("_row.text"), model, margin)
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))

    def redacted(part: Column) -> Column:
        def step(done: Column, span: Column) -> Column:
            text = F.concat(done["text"], F.substring(part["text"], done["end"] + 1, span["start"] - done["end"]), F.lit(mark))
            return F.struct(F.greatest(done["end"], span["end"]).alias("end"), F.when(span["start"] >= done["end"], text).otherwise(done["text"]).alias("text"))

        rest = F.aggregate(part["spans"], start, step, lambda done: F.concat(done["text"], F.substring(part["text"], done["end"] + 1, F.length(part["text"]))))
        return F.when(F.size(part["spans"]) > 0, rest).otherwise(part["text"])

    any_found = F.exists("_parts", lambda part: F.size(part["spans"]) > 0)
    changed = F.when(any_found, F.array_join(F.transform("_parts", redacted), "")).otherwise(F.col("_row.text"))
    return found.select(*(changed.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))
