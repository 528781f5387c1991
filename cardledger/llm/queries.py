"""The corpus operators with their production parameters, over the tables of a folder.

Every function takes ``(spark, tables_dir)``, reads ``<table>.parquet`` there and returns
one row per document (or per piece or neighbour), with digests in place of long texts.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import fill_in_middle, html_text, importance, line_dedup, nearest, packing, piece_codec, quality_rules, secrets, simhash, substring_dedup, token_counts, toxicity
from cardledger.llm.tokens import tokenizer_file


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _sha256(text: str | Column) -> Column:
    return F.sha2(F.col(text) if isinstance(text, str) else text, 256)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document after those of 13-word windows that an earlier document has are removed."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's SentencePiece ids and what they decode to; ``n_spanned`` bytes of the text are covered by pieces."""
    coded = piece_codec.encode_and_decode(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    spanned = F.coalesce(F.try_element_at("ends", F.lit(-1)) - F.try_element_at("begins", F.lit(1)), F.lit(0))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha256(ids).alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256"), spanned.cast("long").alias("n_spanned"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a 2048-token context."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), limit=2048)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether its own rules and its host's record keep it."""
    judged = quality_rules.judge(_table(spark, tables_dir, "documents"))
    return judged.select(*(c for c in judged.columns if c != "n_lines"), "n_lines")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a model trained on four fifths of the labels; ``held_out`` marks the other fifth."""
    documents = _table(spark, tables_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    model = toxicity.train(documents, _table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 3-word shingles are linked by at most 2 bits."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to each one whose id is divisible by 20."""
    return nearest.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without passages of three or more lines that occurred before."""
    return line_dedup.remove_repeated_lines(_table(spark, tables_dir, "documents"), length=3)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, by pattern and by how long strings are spelled."""
    documents = _table(spark, tables_dir, "documents")
    found = secrets.find_secrets(documents, secrets.spelling_model(spark))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", _sha256("base").alias("base_sha256"), "spans")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0, size=2048)


def texts_with_missing_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged for training on missing middles, and the texts rebuilt from that."""
    done = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    rebuilt = fill_in_middle.restored(F.col("output"), F.col("form"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", _sha256("output").alias("output_sha256"), _sha256(rebuilt).alias("restored_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's texts."""
    return importance.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
