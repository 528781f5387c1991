"""Append newly arrived Parquet files to a table exactly once.

A Structured Streaming file source over the landing folder records in its
checkpoint which files each micro-batch took, so a restarted load neither
re-reads a loaded file nor skips one.  The micro-batch itself only names its
files: each file's layout is checked against the declared schema from its
Parquet footer (metadata only, several at a time), matching files are read whole and written to
the table folder ``batch_id=<n>``, and mismatching files are recorded as
refused with none of their rows loaded.  A replayed batch rewrites its own
folder, so loaded rows are never duplicated and never rewritten otherwise.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
#: Footers read at the same time.
FOOTERS = 16

REFUSALS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def _layout(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _loader(spark: SparkSession, schema: T.StructType, table_dir: str, refused_dir: str):
    wanted = _layout(schema)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        named = batch.select(F.col("_metadata.file_path").alias("file_path")).distinct()
        files = sorted(unquote(r.file_path) for r in named.collect())
        with ThreadPoolExecutor(FOOTERS) as pool:
            layouts = list(pool.map(lambda path: _layout(spark.read.parquet(path).schema), files))
        good, refused = [], []
        for path, found in zip(files, layouts, strict=True):
            if found == wanted:
                good.append(path)
            else:
                refused.append((path, f"layout {found} differs from {wanted}"))
        if good:
            spark.read.schema(schema).parquet(*good).write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COLUMN}={batch_id}")
        if refused:
            spark.createDataFrame(refused, REFUSALS).write.mode("overwrite").parquet(f"{refused_dir}/{BATCH_COLUMN}={batch_id}")

    return load_batch


def load_new_files(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    table_dir: str,
    refused_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Load every file that arrived since the last run; return the whole table.

    Spark's driver reads the layouts of ``max_files_per_trigger`` files at a time.  The
    checkpoint carries the rest over to the next batch of the same run.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(landing_dir).select("_metadata")
    query = (
        arrivals.writeStream.foreachBatch(_loader(spark, schema, table_dir, refused_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_loaded(spark, table_dir, schema)


def read_loaded(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The loaded table (every batch folder), in the declared layout."""
    try:
        return spark.read.parquet(table_dir).select(*schema.fieldNames())
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], schema)
        raise
