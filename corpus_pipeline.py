"""From raw documents to training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  ``run`` writes every
stage's result below the cluster's shared folder and hands the written table to the next
one, so that a lost executor costs at most the stage at work.  All stages but the last return
the columns of ``documents``:

1. ``quality`` drops documents that fail their own rules or come from distrusted hosts.
2. ``lines`` removes passages of lines that occurred before.
3. ``near_duplicates`` keeps the document with the smallest id of each group.
4. ``secrets`` replaces credentials by a mark.
5. ``packing`` cuts and packs the texts into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm import line_dedup, packing, quality_rules, secrets, simhash
from cardledger.llm.tokens import tokenizer_file
from cardledger.operators.columns import all_columns
from cardledger.operators.sinks import write_table
from cardledger.session import new_run_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is such a column, brought in line with the changed texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_bad_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of documents and hosts.

    Null and empty texts have no words and go.  Repeated rows are judged one by one.  An empty table stays empty.
    """
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, without passages of three or more lines that occurred before.

    No row is dropped.  Null texts and rows without id stay as they are; rows that repeat id and text
    change alike.  An empty table stays empty.
    """
    return _recounted(line_dedup.remove_repeated_lines(docs, length=3))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate group.

    Rows that repeat an id are told apart by their texts, each in its own group; of equal ones one stays.
    Rows without id all stay.  Texts without words, null ones included, are near duplicates of each other.
    An empty table stays empty.
    """
    row_key = F.xxhash64("doc_id", "text")
    with_id = docs.where("doc_id IS NOT NULL")
    groups = simhash.near_duplicate_groups(with_id.select(row_key.alias("doc_id"), "text"), shingle=3, max_bits=2)
    groups = groups.groupBy(F.col("doc_id").alias("_key")).agg(F.min("component_id").alias("_group"))
    ids = with_id.select(row_key.alias("_key"), "doc_id").groupBy("_key").agg(F.min("doc_id").alias("_id"))
    first = groups.join(ids.hint("merge"), "_key").groupBy("_group").agg(F.min(F.struct("_id", "_key")).alias("_first")).select("_first._key")
    rows = with_id.select(F.struct(*all_columns(docs)).alias("_row"), row_key.alias("_key"))
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_row.text"))
    kept = rows.join(first.hint("merge"), "_key", "left_semi").withColumn("_nth", nth).where("_nth = 1").select("_row.*")
    return kept.unionByName(docs.where("doc_id IS NULL"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, with a mark in place of each secret.

    No row is dropped, and null texts stay null.  Repeated rows change alike.  An empty table stays empty.
    """
    return _recounted(secrets.redact_secrets(docs, secrets.spelling_model(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of at most 2048 tokens.

    Null texts count as empty and give a piece that holds the end mark alone.  Repeated rows are packed one by
    one.  An empty table gives no pieces.
    """
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, size=2048)


STAGES = [
    ("quality", drop_bad_quality),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's written result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), new_run_dir(spark, name))
    return docs
