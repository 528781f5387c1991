"""Delimited text files read into typed tables.

Files have one header row, fields enclosed in double quotes with inner quotes
doubled, and ``\\N`` for NULL.  Columns are matched by position to a declared
layout; nothing is inferred.  A quoted empty field is an empty string.  The
reader is strict: a line with the wrong number of fields or a value that does
not parse as its column type fails the read.

Spark parses lazily, so a malformed line surfaces only when the column holding
it is read.  ``load_delimited`` therefore writes the parsed rows to a staging
Parquet folder (an action that parses every column of every line) and returns
the staged table: either every line parsed, or the job failed and nothing is
returned.  Large files split across tasks; quoted line breaks need
``multi_line=True``, which reads each file in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_MARK = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def _plain(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Lazy, strict reader of quoted delimited files with a header row."""
    reader = (
        spark.read.schema(_plain(schema))
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("multiLine", multi_line)
    )
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def load_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    staging_path: str,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Parse the files completely into ``staging_path`` and return the typed table."""
    read_delimited(spark, paths, schema, sep=sep, multi_line=multi_line).write.mode("errorifexists").parquet(staging_path)
    return spark.read.schema(_plain(schema)).parquet(staging_path)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` in the layout ``read_delimited`` expects: header, all fields quoted."""
    (
        df.write.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_MARK)
        .option("emptyValue", '""')
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("lineSep", "\n")
        .csv(path)
    )
