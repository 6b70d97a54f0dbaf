"""Admitting streamed rows: the per-row lateness rule and counting repeats once.

A row is late when its event time is more than ``lateness`` before the
largest event time among all earlier rows, in file order.  The running
maximum is computed without a single-task window: rows are cut into buckets
of consecutive file positions, each bucket's maximum is taken, a prefix
maximum runs over the (small) bucket table, and a window partitioned by
bucket finishes the job within each bucket.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ntz_literal

BUCKET_ROWS = 100_000
FILE_ORDER = ("_file_ts", "_file", "_row")


def with_file_order(df: DataFrame) -> DataFrame:
    """Attach the file-order key from the file scan's metadata columns."""
    return df.select("*", F.col("_metadata.file_modification_time").alias("_file_ts"),
                     F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def late_flags(rows: DataFrame, event: str, lateness: dt.timedelta, prior_max=None,
               bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``_prior`` (largest earlier event time) and ``_late`` to rows carrying the file-order key."""
    files = rows.select("_file_ts", "_file").distinct()
    files = files.withColumn("_ord", F.row_number().over(Window.orderBy("_file_ts", "_file")))
    b = rows.join(F.broadcast(files), ["_file_ts", "_file"]).withColumn(
        "_bucket", F.col("_ord").cast("bigint") * F.lit(1 << 40) + F.floor(F.col("_row") / bucket_rows))
    per_bucket = b.groupBy("_bucket").agg(F.max(event).alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_bucket", F.max("_bmax").over(before).alias("_prefix"))
    within = Window.partitionBy("_bucket").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    b = b.join(F.broadcast(prefix), "_bucket").withColumn("_within", F.max(event).over(within))
    carried = ntz_literal(prior_max)
    prior = F.greatest(carried, F.col("_prefix"), F.col("_within"))
    seconds = int(lateness.total_seconds())
    late = F.coalesce(F.col(event) < prior - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds)),
                      F.lit(False))
    return b.withColumn("_prior", prior).withColumn("_late", late).drop("_ord", "_bucket", "_prefix", "_within")


def admit(rows: DataFrame, event: str, keys: Sequence[str], lateness: dt.timedelta,
          prior_max, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept rows (not late, first of their key, not seen before) and the flagged input.

    ``seen`` holds the keys admitted earlier whose event time is within the
    lateness horizon: an older repeat would itself be late.
    """
    flagged = late_flags(rows, event, lateness, prior_max)
    kept = flagged.filter(~F.col("_late")).dropDuplicates(list(keys))
    kept = kept.join(seen.select(*keys), list(keys), "left_anti")
    return kept, flagged


def next_seen(seen: DataFrame, kept: DataFrame, event: str, keys: Sequence[str], horizon_start) -> DataFrame:
    """Keys to remember after this batch: those whose event time is within the horizon."""
    cols = list(dict.fromkeys([*keys, event]))
    both = seen.select(*cols).unionByName(kept.select(*cols))
    if horizon_start is None:
        return both
    return both.filter(F.col(event) >= ntz_literal(horizon_start))
