"""Durable state of a ``foreachBatch`` stream: commit log, keyed state and batch outputs.

Layout under the job's root folder (all written with Spark, nothing local):

* ``commits/batch_id=N``   one row per committed batch (written last).
* ``out/<name>/batch_id=N`` rows a batch emitted to an append-only output.
* ``state/<name>/batch_id=N`` keyed rows a batch changed.
* ``state/<name>/snapshot_id=N`` compacted current state as of batch N (written by the job every ``compact_every`` batches).
* ``small/<name>/batch_id=N`` small whole tables rewritten each batch (bounded by the lateness horizon).

Only folders of committed batches are ever read, so output of a batch that
died before its commit is ignored and overwritten when the batch is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("max_event", T.TimestampNTZType()),
    T.StructField("rows_read", T.LongType()), T.StructField("rows_late", T.LongType()),
    T.StructField("rows_kept", T.LongType()), T.StructField("snapshots", T.MapType(T.StringType(), T.LongType())),
])


class StreamState:
    def __init__(self, spark: SparkSession, root: str, compact_every: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self._commits: list = []
        self.refresh()

    # -- commit log -------------------------------------------------------------------------
    def refresh(self) -> None:
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        self._commits = sorted(rows, key=lambda r: r.batch_id)

    @property
    def committed(self) -> list[int]:
        return [r.batch_id for r in self._commits]

    @property
    def last(self):
        return self._commits[-1] if self._commits else None

    def commit(self, batch_id: int, max_event, rows_read: int, rows_late: int, rows_kept: int,
               snapshots: dict[str, int]) -> None:
        row = [(batch_id, max_event, rows_read, rows_late, rows_kept, snapshots)]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/commits/batch_id={batch_id}")
        self.refresh()

    def totals(self) -> dict[str, int]:
        return {k: sum(getattr(r, k) or 0 for r in self._commits) for k in ("rows_read", "rows_late", "rows_kept")}

    # -- append-only outputs ----------------------------------------------------------------
    def write_output(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/out/{name}/batch_id={batch_id}")

    def read_output(self, name: str, schema: T.StructType) -> DataFrame:
        paths = [f"{self.root}/out/{name}/batch_id={b}" for b in self.committed]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- small whole tables -----------------------------------------------------------------
    def write_small(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/small/{name}/batch_id={batch_id}")

    def read_small(self, name: str, schema: T.StructType) -> DataFrame:
        if not self._commits:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/small/{name}/batch_id={self.last.batch_id}")

    # -- keyed state ------------------------------------------------------------------------
    def _snapshot_of(self, name: str) -> int | None:
        snap = None
        for r in self._commits:
            if r.snapshots and name in r.snapshots:
                snap = r.snapshots[name]
        return snap

    def read_greatest(self, name: str, keys: Sequence[str], schema: T.StructType, order: Sequence[str]) -> DataFrame:
        """Current row per key for state merged by maximum: the greatest ``order`` over snapshot and deltas.

        Batches append only their own best rows; no batch needs to read the
        state to update it.
        """
        snap = self._snapshot_of(name)
        paths = []
        if snap is not None:
            paths.append(f"{self.root}/state/{name}/snapshot_id={snap}")
        paths += [f"{self.root}/state/{name}/batch_id={b}" for b in self.committed
                  if snap is None or b > snap]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*paths)
        rest = [c for c in schema.fieldNames() if c not in keys and c not in order]
        best = rows.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_m"))
        return best.select(*keys, *[F.col("_m." + c).alias(c) for c in [*order, *rest]]).select(*schema.fieldNames())
