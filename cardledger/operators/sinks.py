"""Writing results: whole tables, named snapshots and per-run namespaces.

A corrected table is written to a new folder and read back from there; the
read-back is a fresh scan of the written files, so later changes to the
sources cannot alter it and the lineage of the result is cut at the write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def create_namespace(spark: SparkSession, location: str, prefix: str = "run") -> str:
    """Create a fresh catalog namespace stored at ``location``; return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE NAMESPACE {name} LOCATION '{location}'")
    return name


def materialize_table(df: DataFrame, table: str, location: str) -> DataFrame:
    """Save ``df`` as the new named table ``table`` stored at ``location``.

    The table is a snapshot: it holds the rows as they were at write time.
    Saving to a name that already exists fails and leaves that table as it was.
    """
    df.write.mode("errorifexists").format("parquet").option("path", location).saveAsTable(table)
    return df.sparkSession.table(table)
