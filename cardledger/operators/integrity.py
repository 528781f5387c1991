"""Key, reference and declared-length checks as distributed jobs.

Parquet tables enforce no constraints, so the rules a database would enforce
on write are checked here and return the offending rows:

* key: a NULL key, or a key held by more than one row (one grouped count);
* reference: a non-NULL foreign key naming no parent key (one anti join, or a
  left join to the parent's distinct keys when every row needs a flag);
* length: a text longer, in characters, than declared (one narrow pass per
  table, no shuffle, reading the lengths from the schema metadata).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.operators.sinks import write_table
from cardledger.schemas import declared_lengths
from cardledger.session import new_run_dir


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Keys that are NULL or repeated, with the number of rows holding each."""
    return (
        df.groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("key").isNull() | (F.col("rows") > 1))
    )


def primary_key_violations(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per table and NULL or repeated key, with the rows holding it.

    ``tables`` maps a table name to its DataFrame and key column.
    """
    parts = [
        key_counts(df, key).select(
            F.lit(name).alias("table_name"), F.col("key").cast("string").alias("key_value"), "rows"
        )
        for name, (df, key) in tables.items()
    ]
    return union_all(parts)


def orphan_references(child: DataFrame, references: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """``column`` and ``value`` (as text) of all non-NULL references in ``child`` that name no parent.

    ``references`` maps a column of ``child`` to its parent and the parent's key.  One job reads
    the child once and reduces it to its distinct reference values (partial aggregation
    per task, so a value held by a third of the rows is one row per task), and only those
    meet the parent keys.  The result is written below the shared folder: later joins read a
    small table, so Spark can split a value that many rows hold.
    """
    named = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in references]
    values = child.select(F.explode(F.array(*named)).alias("named")).select("named.*").where("value IS NOT NULL").distinct()
    parents = union_all([
        parent.select(F.lit(c).alias("column"), F.col(key).cast("string").alias("value")) for c, (parent, key) in references.items()
    ])
    orphans = values.join(parents, ["column", "value"], "left_anti")
    return write_table(orphans, new_run_dir(child.sparkSession, "orphans"))


def orphans_of(orphans: DataFrame, child: DataFrame, column: str) -> DataFrame:
    """The ``orphan_references`` of one column, under its own name and type."""
    return orphans.where(F.col("column") == column).select(F.col("value").cast(child.schema[column].dataType).alias(column))


def foreign_key_violations(links: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Distinct child rows whose non-NULL reference names no parent key.

    ``links`` holds (child table name, child, reference column, parent, parent
    key).  The child's first column identifies the row.
    """
    children: dict[str, tuple[DataFrame, dict[str, tuple[DataFrame, str]]]] = {}
    for child_name, child, column, parent, parent_key in links:
        children.setdefault(child_name, (child, {}))[1][column] = (parent, parent_key)
    parts = []
    for child_name, (child, references) in children.items():
        row_key, orphans = child.columns[0], orphan_references(child, references)
        for column in references:
            parts.append(
                child.join(orphans_of(orphans, child, column), column, "left_semi").select(
                    F.lit(child_name).alias("child_table"),
                    F.col(row_key).cast("string").alias("child_key"),
                    F.lit(column).alias("fk_column"),
                    F.col(column).cast("string").alias("fk_value"),
                )
            )
    return union_all(parts).distinct()


def too_long_columns(schema: T.StructType, columns: Sequence[str]) -> Column:
    """Array of (column_name, length, max_length) for the row's texts that are too long."""
    lengths = declared_lengths(schema)
    checks = [
        F.when(
            F.length(F.col(c)) > F.lit(lengths[c]),
            F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length"), F.lit(lengths[c]).alias("max_length")),
        )
        for c in columns
        if c in lengths
    ]
    if not checks:
        return F.array().cast("array<struct<column_name:string,length:int,max_length:int>>")
    return F.filter(F.array(*checks), lambda v: v.isNotNull())


def is_too_long(schema: T.StructType, columns: Sequence[str]) -> Column:
    """True when any text of the row is longer than declared."""
    return F.size(too_long_columns(schema, columns)) > 0


def length_violations(tables: Mapping[str, tuple[DataFrame, T.StructType]]) -> DataFrame:
    """One row per (table, row key, column) whose text is longer than declared.

    Each table is read once: a single projection builds the list of its row's
    violations and explodes it.  Only violations reach the final shuffle.
    """
    parts = []
    for name, (df, schema) in tables.items():
        row_key = df.columns[0]
        found = df.select(
            F.col(row_key).cast("string").alias("row_key"), F.explode(too_long_columns(schema, df.columns)).alias("v")
        )
        parts.append(
            found.select(
                F.lit(name).alias("table_name"),
                "row_key",
                F.col("v.column_name").alias("column_name"),
                F.col("v.length").alias("length"),
                F.col("v.max_length").alias("max_length"),
            )
        )
    return (
        union_all(parts)
        .groupBy("table_name", "row_key", "column_name")
        .agg(F.max("length").alias("length"), F.max("max_length").alias("max_length"))
    )


def flag_unknown(df: DataFrame, references: Mapping[str, tuple[DataFrame, str]], flags: Mapping[str, str]) -> DataFrame:
    """Add a boolean for each reference: its column is non-NULL and names no parent key.

    ``flags`` names the boolean of each column.  Only the distinct orphan values are joined
    back, so the row count of ``df`` is preserved and the large side is never shuffled on a
    skewed key when the orphan set is small enough to broadcast.
    """
    orphans, columns = orphan_references(df, references), df.columns
    for column in references:
        marked = orphans_of(orphans, df, column).withColumn("__orphan", F.lit(True))
        found = F.coalesce(F.col("__orphan"), F.lit(False)).alias(flags[column])
        df, columns = df.join(marked, column, "left").select(*columns, found), [*columns, flags[column]]
    return df


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
