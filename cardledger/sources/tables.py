"""Read the card-payment tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` file or directory per table.  Reading is
lazy: Catalyst prunes the columns each job uses and pushes its filters into the
Parquet scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder as a lazy DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table of card payments."""
    return read_table(spark, tables_dir, "card_txns")


def companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "companies")


def credit_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "credit_cards")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All card holders: the American and European user files, every row kept."""
    return union_user_files(
        read_table(spark, tables_dir, "users_america"),
        read_table(spark, tables_dir, "users_europe"),
    )


def union_user_files(america: DataFrame, europe: DataFrame) -> DataFrame:
    """Stack the two user files by column name; no row is dropped or merged.

    An id present in both files stays twice; the key check reports it.  The
    union is a narrow operation: no shuffle, partitions are simply concatenated.
    """
    return america.unionByName(europe)
