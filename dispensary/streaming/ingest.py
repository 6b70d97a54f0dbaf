"""Request-log ingest: read log files as they arrive, publish typed commands by day.

Each micro-batch counts its rows per day, keeps one row per request_id, and
drops requests already published in earlier batches.  Published commands are
partitioned by day and a repeat always falls on its original's day, so the
anti-join only reads the days present in the batch (partition pruning).
Bodies that are not JSON objects go to a quarantine table instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.action_log import UNKNOWN_ACTION, parse_action_log, parse_rows
from ..sources.schemas import SCHEMAS
from .state import StreamState

LATE_AFTER = dt.timedelta(hours=1)
STATS_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("rows", T.LongType()),
                             T.StructField("requests", T.LongType()), T.StructField("quarantined", T.LongType()),
                             T.StructField("unknown", T.LongType()), T.StructField("late", T.LongType())])


def _published_ids(spark: SparkSession, st: StreamState, days: list) -> DataFrame:
    parts = []
    for name in ("commands", "quarantine"):
        paths = [f"{st.root}/out/{name}/batch_id={b}" for b in st.committed]
        if paths:
            df = spark.read.option("basePath", f"{st.root}/out/{name}").parquet(*paths)
            parts.append(df.filter(F.col("day").isin(days)).select("day", "request_id"))
    if not parts:
        return spark.createDataFrame([], "day date, request_id long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_ingest(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> StreamState:
    reader = spark.readStream.schema(SCHEMAS["api_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        st = StreamState(spark, root)
        if batch_id in st.committed:
            return
        batch = batch.withColumn("day", F.to_date("requested_at")).persist()
        days = [r.day for r in batch.select("day").distinct().collect()]
        rows = batch.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
        fresh = batch.dropDuplicates(["request_id"]).join(
            _published_ids(spark, st, days), ["day", "request_id"], "left_anti")
        parsed = parse_rows(fresh).persist()
        commands = parse_action_log(parsed.filter(F.col("is_object")).drop("v", "is_object", "action")) \
            .withColumn("day", F.to_date("requested_at"))
        quarantine = parsed.filter(~F.col("is_object")).select("request_id", "requested_at", "logged_at", "body", "day")
        late = F.col("logged_at") > F.col("requested_at") + F.expr("INTERVAL 1 HOUR")
        per_day = parsed.groupBy("day").agg(
            F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("is_object")).alias("quarantined"),
            F.count_if(F.col("is_object") & (F.col("action") == UNKNOWN_ACTION)).alias("unknown"),
            F.count_if(late).alias("late"))
        stats = rows.join(per_day, "day", "left").select(
            "day", "rows", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                             for c in ("requests", "quarantined", "unknown", "late")])
        commands.write.mode("overwrite").partitionBy("day").parquet(f"{root}/out/commands/batch_id={batch_id}")
        quarantine.write.mode("overwrite").partitionBy("day").parquet(f"{root}/out/quarantine/batch_id={batch_id}")
        st.write_output("stats", stats, batch_id)
        totals = stats.agg(F.sum("rows")).first()[0] or 0
        st.commit(batch_id, None, totals, 0, 0, {})
        parsed.unpersist()
        batch.unpersist()

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return StreamState(spark, root)


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows read, distinct requests, repeats, quarantined, unknown actions and late arrivals."""
    st = StreamState(spark, root)
    s = st.read_output("stats", STATS_SCHEMA).groupBy("day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "requests", "quarantined", "unknown", "late")])
    return s.select("day", "rows", "requests", (F.col("rows") - F.col("requests")).alias("repeats"),
                    "quarantined", "unknown", "late")


def published_commands(spark: SparkSession, root: str) -> DataFrame:
    st = StreamState(spark, root)
    paths = [f"{st.root}/out/commands/batch_id={b}" for b in st.committed]
    return spark.read.option("basePath", f"{st.root}/out/commands").parquet(*paths)
