"""Numbering and comparing rows in one global order, without gathering them in one task.

A window without partitions, or with one very large partition, sorts its rows in a
single task.  Here the rows are dealt into sorted ranges of about equal size and
written, which freezes each row's place.  What a range needs from the ranges before it
is one number or one row, so that only as many rows as there are ranges are gathered.

Callers may say about how many ``rows`` there are.  A large table is then dealt into
more ranges, not into larger ones, so that the memory of a task does not grow with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.operators.sinks import write_table
from cardledger.session import new_run_dir

#: ``monotonically_increasing_id`` holds the number of the partition above these bits and the row's place below them.
PLACE_BITS = 33

#: About the most rows that one task sorts or groups, where their number is known.
ROWS_PER_TASK = 500_000


def partitions_for(spark: SparkSession, rows: int) -> int | None:
    """How many partitions ``rows`` need; None where the session's usual number is enough."""
    needed = -(-rows // ROWS_PER_TASK)
    return needed if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` together, in enough partitions for ``rows``; as it is where the usual number is enough."""
    parts = partitions_for(df.sparkSession, rows)
    return df.repartition(parts, *keys) if parts else df


def write_in_ranges(df: DataFrame, order: Sequence[Column], rows: int = 0) -> DataFrame:
    """Write ``df`` as sorted ranges; ``_range`` numbers them in ``order`` and ``_place`` the rows in each, from 0."""
    parts = partitions_for(df.sparkSession, rows)
    dealt = df.repartitionByRange(*([parts] if parts else []), *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    place = F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    numbered = dealt.withColumns({"_range": F.shiftright("_at", PLACE_BITS).cast("int"), "_place": place}).drop("_at")
    return write_table(numbered, new_run_dir(df.sparkSession, "ranges"))


def _range_by_range(ranges: DataFrame, rows: int) -> DataFrame:
    """The written ``ranges``, each whole in one task and about one to a task where there are many rows."""
    parts = partitions_for(ranges.sparkSession, rows)
    return ranges.repartitionByRange(parts, "_range") if parts else ranges


def with_rank(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Number all rows from 1 in ``order``; rows that tie get different numbers."""
    ranges = write_in_ranges(df, order)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_range", before.alias("_before"))
    return ranges.join(starts, "_range").select(*(F.col(f"`{c}`") for c in df.columns), (F.col("_before") + F.col("_place") + 1).alias(rank))


def with_totals_before(df: DataFrame, order: Sequence[Column], values: Sequence[str], before: str = "before", rows: int = 0) -> DataFrame:
    """Add the struct ``before``: the sum of each of ``values`` over all rows that come before in ``order``; 0 for the first.

    The difference between two rows is what lies between them.  So one pass over the sorted
    rows gives the sum over any span of time, however many rows it holds.
    """
    ranges = write_in_ranges(df, order, rows)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("_range").agg(*(F.sum(v).alias(v) for v in values))
    starts = sums.select("_range", *(F.sum(v).over(earlier.orderBy("_range")).alias(f"_start_{i}") for i, v in enumerate(values)))
    within = earlier.partitionBy("_range").orderBy("_place")
    running = _range_by_range(ranges, rows).withColumns({f"_running_{i}": F.sum(v).over(within) for i, v in enumerate(values)})
    running = running.join(F.broadcast(starts), "_range")
    none = F.lit(0)
    totals = (F.coalesce(f"_start_{i}", none) + F.coalesce(f"_running_{i}", none) for i in range(len(values)))
    return running.select(*(F.col(f"`{c}`") for c in df.columns), F.struct(*(t.alias(v) for t, v in zip(totals, values, strict=True))).alias(before))


def with_previous(
    df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], previous: str = "previous", rows: int = 0
) -> DataFrame:
    """Add the struct ``previous``: ``columns`` of the row just before it among those with the same ``key``, by ``order``.

    The first row of a key gets NULL.  A key that holds a large share of the rows spans
    several ranges; each range compares its own rows, and its first row is compared with the
    last row of the range before.
    """
    ranges = write_in_ranges(df, [F.col(key), *map(F.col, order)], rows)
    carried = F.struct(F.col(key).alias("_key"), *columns)
    last = ranges.groupBy("_range").agg(F.max_by(carried, "_place").alias("_last"))
    inherited = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_inherited"))
    within = Window.partitionBy("_range").orderBy("_place")
    joined = _range_by_range(ranges, rows).withColumn("_before", F.lag(carried).over(within)).join(F.broadcast(inherited), "_range")
    before = F.coalesce("_before", "_inherited")
    found = F.when(before["_key"] == F.col(key), F.struct(*(before[c].alias(c) for c in columns)))
    return joined.select(*(F.col(f"`{c}`") for c in df.columns), found.alias(previous))


def with_latest(df: DataFrame, key: str, order: Sequence[Column], value: str, latest: str = "latest", rows: int = 0) -> DataFrame:
    """Add ``latest``: the last non-NULL ``value`` up to each row among those with the same ``key``, by ``order``.

    With rows that ask (their value is NULL) between rows that tell, this looks up what held at a
    moment.  A key may span many ranges; each range takes over one value from those before it.
    """
    ranges = write_in_ranges(df, [F.col(key), *order], rows)
    told = F.when(F.col(value).isNotNull(), F.col("_place"))
    ends = ranges.groupBy("_range").agg(
        F.min_by(key, "_place").alias("_first"),
        F.max_by(key, "_place").alias("_last"),
        F.max_by(F.struct(F.col(key).alias("_key"), F.col(value).alias("_value")), told).alias("_told"),
    )
    held = F.last(F.when(F.col("_told._key") == F.col("_last"), F.col("_told._value")), ignorenulls=True)
    ends = ends.withColumn("_held", held.over(Window.partitionBy("_last").orderBy("_range")))
    before = F.lag(F.struct("_last", "_held")).over(Window.orderBy("_range"))
    inherited = ends.withColumn("_before", before).select(
        "_range", "_first", F.when(F.col("_before._last") == F.col("_first"), F.col("_before._held")).alias("_inherited")
    )
    running = F.last(value, ignorenulls=True).over(Window.partitionBy("_range", key).orderBy("_place"))
    joined = _range_by_range(ranges, rows).withColumn("_running", running).join(F.broadcast(inherited), "_range")
    found = F.coalesce("_running", F.when(F.col(key) == F.col("_first"), F.col("_inherited")))
    return joined.select(*(F.col(f"`{c}`") for c in df.columns), found.alias(latest))
