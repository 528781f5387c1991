"""Building and extending the star schema from delimited source files.

Loading follows the order parents first: users (both files), companies,
cards, transactions, products.  Every file is parsed completely into a staging
folder first; the rules are then checked on the staged tables, and the final
tables are written only when every table passes, so a refused load leaves the
existing tables as they were.  ``load_valid_rows`` loads dirty sources instead: it keeps
what can stand and sets the rest aside.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger import schemas
from cardledger.operators import corrections, integrity
from cardledger.operators.listed import maybe_listed, only_listed, without_listed
from cardledger.operators.sinks import write_table
from cardledger.plans.integrity import batch_violations, card_dimension_violations
from cardledger.session import new_run_dir
from cardledger.sources import delimited

# Field separator of each source file; the transactions file uses ';' because
# its product lists contain commas.
SEPARATORS = {"users": ",", "companies": ",", "credit_cards": ",", "transactions": ";", "products": ","}

LOAD_ORDER = ("users", "companies", "credit_cards", "transactions", "products")

SUMMARY = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("key_violations", T.LongType()),
    T.StructField("reference_violations", T.LongType()),
    T.StructField("length_violations", T.LongType()),
    T.StructField("loaded", T.BooleanType()),
])


def _references(name: str, tables: Mapping[str, DataFrame]) -> dict[str, tuple[DataFrame, str]]:
    """The references of a table: its column, and the parent among ``tables`` with its key."""
    return {ref.column: (tables[ref.parent], ref.key) for ref in schemas.REFERENCES if ref.child == name}


def _rule_counts(name: str, table: DataFrame, staged: Mapping[str, DataFrame]) -> DataFrame:
    """One row: rows read and rows breaking the key, reference and length rules."""
    key = schemas.PRIMARY_KEYS[name]
    references = _references(name, staged)
    length_bad = integrity.is_too_long(schemas.STAR_TABLES[name], table.columns).alias("__too_long")
    flagged = table.select(*references, length_bad)
    flags = {column: f"unknown_{column}" for column in references}
    flagged = integrity.flag_unknown(flagged, references, flags) if references else flagged
    reference_bad = F.lit(False)
    for flag in flags.values():
        reference_bad = reference_bad | F.col(flag)
    repeated = integrity.key_counts(table, key).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("key_violations"))
    return flagged.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(reference_bad, 1)).alias("reference_violations"),
        F.count(F.when(F.col("__too_long"), 1)).alias("length_violations"),
    ).crossJoin(repeated)


def build_star_schema(
    spark: SparkSession,
    files: Mapping[str, str | Sequence[str]],
    tables_dir: str,
    staging_dir: str,
) -> DataFrame:
    """Load the source files into the five typed tables; write them only if all rules hold.

    ``files`` maps each target table (users, companies, credit_cards,
    transactions, products) to its file or files; users takes both user files.
    Returns one summary row per table.  The five files are parsed
    concurrently, and the rule counts of all tables are one Spark action
    whose independent stages run side by side.
    """
    def stage(name: str) -> DataFrame:
        return delimited.load_delimited(
            spark, files[name], schemas.STAR_TABLES[name], f"{staging_dir}/{name}", sep=SEPARATORS[name]
        )

    with ThreadPoolExecutor(max_workers=len(LOAD_ORDER)) as pool:
        staged = dict(zip(LOAD_ORDER, pool.map(stage, LOAD_ORDER)))
    per_table = integrity.union_all([_rule_counts(name, staged[name], staged) for name in LOAD_ORDER])
    by_name = {row.table_name: row.asDict() for row in per_table.collect()}
    counts = [by_name[name] for name in LOAD_ORDER]
    loaded = all(c["key_violations"] == 0 and c["reference_violations"] == 0 and c["length_violations"] == 0 for c in counts)
    if loaded:
        for name in LOAD_ORDER:
            staged[name].write.mode("overwrite").parquet(f"{tables_dir}/{name}")
    return spark.createDataFrame([{**c, "loaded": loaded} for c in counts], SUMMARY)


def _refused_keys(name: str, table: DataFrame, versions: DataFrame, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """``row_key`` and sorted ``reasons`` of the keys that can't be loaded.

    ``versions`` has the distinct rows of repeated keys, and ``loaded`` the parents already loaded.
    """
    key, references = F.col(schemas.PRIMARY_KEYS[name]).alias("row_key"), _references(name, loaded)
    flags = {column: f"__unknown_{column}" for column in references}
    too_long = integrity.is_too_long(schemas.STAR_TABLES[name], table.columns).alias("__too_long")
    rows = table.select(schemas.PRIMARY_KEYS[name], *references, too_long)
    rows = integrity.flag_unknown(rows, references, flags) if references else rows
    labels = F.array(
        F.when(F.col(schemas.PRIMARY_KEYS[name]).isNull(), "missing_key"),
        F.when(F.col("__too_long"), "too_long"),
        *(F.when(F.col(flag), "missing_parent") for flag in flags.values()),
    )
    broken = rows.select(key, F.explode(F.array_compact(labels)).alias("reason"))
    conflicting = versions.groupBy(key).agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
    found = broken.unionByName(conflicting.select("row_key", F.lit("conflicting_rows").alias("reason")))
    return found.groupBy("row_key").agg(F.sort_array(F.collect_set("reason")).alias("reasons"))


def load_valid_rows(tables: Mapping[str, DataFrame], tables_dir: str, refused_dir: str) -> DataFrame:
    """Load every row of dirty sources that can stand in a schema without violations.

    ``tables`` maps each target table to its source rows.  Equal rows collapse to one.  A key is
    refused, with all its rows, for these reasons: ``conflicting_rows`` (it still has several
    rows), ``too_long`` (a text exceeds its declared length), ``missing_parent`` (a reference names no
    loaded row) and ``missing_key`` (it is NULL).  Parents are loaded first, so a refused company
    takes its payments with it.

    The loaded tables go to ``<tables_dir>/<name>``, and the refused rows with their reasons to
    ``<refused_dir>/<name>``.  Returns one row per refused key: ``table_name``, ``row_key``, ``reasons``.

    Only rows of repeated keys are compared with each other, and rows are dropped by the keys that
    are refused or repeated.  Only rows that may have such a key are shuffled.
    """
    loaded: dict[str, DataFrame] = {}
    report = []
    for name in LOAD_ORDER:
        table, key = tables[name], schemas.PRIMARY_KEYS[name]
        work_dir = new_run_dir(table.sparkSession, f"load_{name}")
        counts = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
        repeated = write_table(counts.where("__rows > 1").select(key), f"{work_dir}/repeated")
        versions = write_table(only_listed(table, repeated, key).distinct(), f"{work_dir}/versions")
        refused = write_table(_refused_keys(name, table, versions, loaded), f"{work_dir}/refused")
        refused_keys = refused.select(F.col("row_key").alias(key))
        single = without_listed(table.where(F.col(key).isNotNull()), refused_keys.unionByName(repeated).distinct(), key)
        collapsed = versions.join(refused_keys, key, "left_anti")
        loaded[name] = write_table(single.unionByName(collapsed.select(table.columns)), f"{tables_dir}/{name}")
        held = maybe_listed(table, refused_keys, key).join(refused, F.col(key).eqNullSafe(F.col("row_key"))).select(*table.columns, "reasons")
        write_table(held, f"{refused_dir}/{name}")
        report.append(refused.select(F.lit(name).alias("table_name"), F.col("row_key").cast("string"), "reasons"))
    return integrity.union_all(report)


#: Columns of the earlier payments database that have another name in the star schema, by target table.
EARLIER_NAMES = {
    "companies": {"id": "company_id"},
    "credit_cards": {},
    "transactions": {"company_id": "business_id", "credit_card_id": "card_id"},
}


def migrate_earlier_tables(tables: Mapping[str, DataFrame], tables_dir: str) -> dict[str, DataFrame]:
    """Write the earlier database's companies, cards and payments in the star schema's layout.

    ``tables`` maps each target table to its earlier rows.  Every row is kept.  Values take the types
    of the target, and columns that the earlier database lacks are NULL.
    """
    migrated = {}
    for name, names in EARLIER_NAMES.items():
        rows = tables[name].withColumnsRenamed(names)
        empty = rows.sparkSession.createDataFrame([], schemas.plain(schemas.STAR_TABLES[name]))
        migrated[name] = write_table(corrections.insert_rows(empty, rows), f"{tables_dir}/{name}")
    return migrated


def _load_valid_rows_sql() -> str:
    """The refused keys, table by table in load order, as common table expressions."""
    sources = {"users": "(SELECT * FROM users_america UNION ALL SELECT * FROM users_europe)", "transactions": "card_txns"}
    steps, report = [], []
    for name in LOAD_ORDER:
        key = schemas.PRIMARY_KEYS[name]
        too_long = " OR ".join(f"length({c}) > {n}" for c, n in schemas.declared_lengths(schemas.STAR_TABLES[name]).items())
        broken = [f"SELECT {key}, 'too_long' FROM {name}_rows WHERE {too_long}"]
        broken += [
            f"SELECT {key}, 'missing_parent' FROM {name}_rows WHERE {ref.column} NOT IN (SELECT {ref.key} FROM {ref.parent}_loaded)"
            for ref in schemas.REFERENCES
            if ref.child == name
        ]
        steps += [
            f"{name}_rows AS (SELECT DISTINCT * FROM {sources.get(name, name)})",
            f"{name}_refused AS (SELECT row_key, list_sort(list(DISTINCT reason)) AS reasons FROM ("
            f"SELECT {key} AS row_key, 'conflicting_rows' AS reason FROM {name}_rows GROUP BY {key} HAVING COUNT(*) > 1 "
            f"UNION ALL {' UNION ALL '.join(broken)}) GROUP BY row_key)",
            f"{name}_loaded AS (SELECT {key} FROM {name}_rows WHERE {key} NOT IN (SELECT row_key FROM {name}_refused))",
        ]
        report.append(f"SELECT '{name}' AS table_name, CAST(row_key AS VARCHAR) AS row_key, reasons FROM {name}_refused")
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL ".join(report)


LOAD_VALID_ROWS_SQL = _load_valid_rows_sql()


def add_card_dimension(spark: SparkSession, card_rows: DataFrame, txns: DataFrame, table_path: str) -> DataFrame:
    """Create the typed, empty cards table, append the rows, check, write only if clean.

    Returns the violations found (check, row_id, column_name); the table is
    written to ``table_path`` only when there are none.  Rows naming a column
    the layout lacks are an error, as in ``insert_rows``.
    """
    empty = spark.createDataFrame([], schemas.CREDIT_CARDS)
    cards = corrections.insert_rows(empty, card_rows)
    violations = card_dimension_violations(cards, txns)
    violations.write.mode("errorifexists").parquet(f"{table_path}_violations")
    found = spark.read.parquet(f"{table_path}_violations")
    if found.isEmpty():
        cards.write.mode("errorifexists").parquet(table_path)
    return found


def checked_append(
    batch: DataFrame,
    table_path: str,
    companies: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    report_path: str,
) -> tuple[bool, DataFrame]:
    """Append ``batch`` to the Parquet table at ``table_path`` only if it breaks no rule.

    The whole batch is checked first and the broken rules, with the offending
    ids, are written to ``report_path``.  Only an empty report lets the batch
    be appended, as new files in the table folder; otherwise nothing is
    written to the table.  Columns the batch omits are NULL, as in
    ``insert_rows``.  Returns (accepted, report).
    """
    spark = batch.sparkSession
    existing = spark.read.parquet(table_path)
    aligned = corrections.insert_rows(existing.limit(0), batch)
    batch_violations(aligned, existing, companies, cards, users).write.mode("errorifexists").parquet(report_path)
    report = spark.read.parquet(report_path)
    accepted = report.isEmpty()
    if accepted:
        aligned.write.mode("append").parquet(table_path)
    return accepted, report
