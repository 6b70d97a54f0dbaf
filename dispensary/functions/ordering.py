"""Global positions and consecutive ids without a single-partition window.

A ``row_number()`` over an unpartitioned window moves every row into one task.
Instead, rows are range-partitioned on the ordering (Spark samples the keys
to pick bounds), sorted within each partition, numbered locally by
``monotonically_increasing_id`` (partition id in the high bits, row index in
the low 33 bits), and shifted by the row count of all earlier partitions.
The per-partition counts are a tiny table, broadcast back.

Range bounds come from sampling, which depends on input order, so the
numbered rows are written once with a reliable ``checkpoint()``: the local
numbers and the per-partition counts then read the same partitions, also
after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

_LOW_BITS = (1 << 33) - 1


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    start: Column | int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based rank of each row under ``order`` plus ``start - 1``.

    ``order`` must be total (end with a unique key) for the result to be
    deterministic.  ``start`` may be a literal or a column of a one-row
    DataFrame already joined in.
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(n), *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    shared_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    ranged = ranged.withColumn("_pid", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_pid", "_offset")
    start_col = F.lit(start) if isinstance(start, int) else start
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + start_col).drop(
        "_mid", "_pid", "_local", "_offset")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written rows.

    Used where one result feeds several jobs (range sampling, numbering and
    the final join), so the work behind it runs once and survives executor loss.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Keys with more rows than this are split across range partitions.
HOT_ROWS = 1_000_000


def _split_hot(df: DataFrame, keys: Sequence[str], hot_rows: int) -> tuple[DataFrame, DataFrame]:
    """(rows of ordinary keys, rows of hot keys).

    Hot keys are found with a grouped count; there are at most
    ``rows / hot_rows`` of them, so their list is broadcast.
    """
    hot = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > hot_rows)
           .select(*[F.col(k).alias("_hk_" + k) for k in keys]))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_hk_" + k))
        cond = c if cond is None else cond & c
    tagged = df.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), cond, "left").drop(
        *["_hk_" + k for k in keys])
    return (tagged.filter(F.col("_hot").isNull()).drop("_hot"),
            tagged.filter(F.col("_hot").isNotNull()).drop("_hot"))


def _ranged_hot(hot: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    n = int(hot.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(k) for k in keys] + list(order)
    r = hot.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    r = r.withColumn("_pid", F.shiftright(F.monotonically_increasing_id(), 33))
    return materialize(r)


def _join_by_partition_and_key(rows: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a small per-(partition, key) table onto rows, NULL keys matching NULL keys."""
    renamed = small.select(*[F.col(c).alias("_s_" + c) for c in small.columns])
    cond = F.col("_pid") == F.col("_s__pid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col("_s_" + k))
    joined = rows.join(F.broadcast(renamed), cond)
    extra = [c for c in small.columns if c != "_pid" and c not in keys]
    return joined.select(*rows.columns, *[F.col("_s_" + c).alias(c) for c in extra])


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "position",
                hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add ``name`` = 1-based rank of each row within its key under ``order`` (which must be total).

    Ordinary keys use a window partitioned by key.  A hot key's rows are
    range-partitioned on (key, order), ranked within each partition, and
    shifted by the key's row count in earlier partitions.
    """
    normal, hot = _split_hot(df, keys, hot_rows)
    ranked = normal.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    r = _ranged_hot(hot, keys, order)
    r = r.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*order)))
    counts = r.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select("_pid", *keys, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    r = _join_by_partition_and_key(r, offs, keys).withColumn(name, F.col("_local") + F.col("_off"))
    return ranked.unionByName(r.drop("_pid", "_local", "_off").select(*ranked.columns))


def lag_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], column: str, name: str,
               hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add ``name`` = ``column`` of the previous row within the key under ``order`` (NULL for the first).

    Hot keys are split over range partitions as in ``rank_within``; the first
    row of each partition takes the last value of the key's previous partition.
    """
    normal, hot = _split_hot(df, keys, hot_rows)
    out = normal.withColumn(name, F.lag(column).over(Window.partitionBy(*keys).orderBy(*order)))
    r = _ranged_hot(hot, keys, order)
    w = Window.partitionBy("_pid", *keys).orderBy(*order)
    r = r.withColumn(name, F.lag(column).over(w)).withColumn("_rn", F.row_number().over(w)).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy("_pid", *keys)))
    last = r.filter(F.col("_rn") == F.col("_cnt")).select("_pid", *keys, F.col(column).alias("_last"))
    carry = last.select("_pid", *keys, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_pid")).alias("_carry"))
    r = _join_by_partition_and_key(r, carry, keys).withColumn(
        name, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col(name)))
    return out.unionByName(r.drop("_pid", "_rn", "_cnt", "_carry").select(*out.columns))
