"""Streams over the request log: access monitor and server-cart sync.

Each job runs ``readStream`` over the arriving files with ``foreachBatch``;
see ``dispensary.streaming`` for the admission rule and
``dispensary.streaming.state`` for how state and outputs are kept.  The
``*_result`` functions read what the stream has published so far, plus what
is still held open (hours not yet closed), so a caller sees the stream's
complete answer for the rows read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import ntz_literal
from ..operators import accounts as acc
from ..operators import carts
from ..sources.action_log import parse_rows
from ..sources.schemas import SCHEMAS
from .admission import admit, next_seen, with_file_order
from .state import StreamState

LATENESS = dt.timedelta(hours=1)


def run_stream(spark: SparkSession, source: str, schema: T.StructType, root: str, event: str,
               keys: list[str], step, max_files_per_trigger: int | None = None,
               compact_every: int = 16) -> StreamState:
    """Run the stream over every file currently under ``source`` and stop (``availableNow``).

    ``step(state, kept, batch_id, watermark, previous_watermark)`` applies the
    admitted rows of one batch and returns the keyed-state snapshots it wrote.
    Re-running with the same ``root`` resumes after the last committed batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = with_file_order(reader.parquet(source))
    seen_cols = list(dict.fromkeys([*keys, event]))
    seen_schema = T.StructType([schema[k] for k in seen_cols])

    def handle(batch: DataFrame, batch_id: int) -> None:
        st = StreamState(spark, root, compact_every)
        if batch_id in st.committed:
            return
        prev = st.last
        prior_max = prev.max_event if prev else None
        seen = st.read_small("seen", seen_schema)
        kept, flagged = admit(batch, event, keys, LATENESS, prior_max, seen)
        flagged = flagged.persist()
        stats = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if("_late").alias("late"),
                            F.max(event).alias("mx")).first()
        new_max = max([x for x in (prior_max, stats.mx) if x is not None], default=None)
        watermark = new_max - LATENESS if new_max is not None else None
        prev_watermark = prior_max - LATENESS if prior_max is not None else None
        kept = kept.drop("_file_ts", "_file", "_row", "_prior", "_late").persist()
        st.write_small("seen", next_seen(seen, kept, event, keys, watermark), batch_id)
        snapshots = step(st, kept, batch_id, watermark, prev_watermark) or {}
        st.commit(batch_id, new_max, stats.n, stats.late, kept.count(), snapshots)
        kept.unpersist()
        flagged.unpersist()

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return StreamState(spark, root)


def hour_of(c: str) -> F.Column:
    """The wall-clock hour of a timestamp without time zone, as one (no session time zone involved)."""
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def _ts(value) -> F.Column:
    return ntz_literal(value)


# ---------------------------------------------------------------------------------------------
# Access monitor: hourly counts of requests by access label.

HOURS_SCHEMA = T.StructType([T.StructField("hour", T.TimestampNTZType()), T.StructField("access", T.StringType()),
                             T.StructField("requests", T.LongType())])


def access_step(sessions: DataFrame, users: DataFrame):
    def step(st: StreamState, kept: DataFrame, batch_id: int, watermark, _prev):
        parsed = parse_rows(kept)
        labels = acc.classify_access(parsed, acc.resolve_sessions(parsed, sessions, users))
        hours = labels.join(parsed.select("request_id", "requested_at"), "request_id").groupBy(
            hour_of("requested_at").alias("hour"), "access").agg(F.count(F.lit(1)).alias("requests"))
        open_ = st.read_small("open_hours", HOURS_SCHEMA).unionByName(hours).groupBy("hour", "access").agg(
            F.sum("requests").cast("bigint").alias("requests"))
        open_ = open_.persist()
        closes = (F.col("hour") + F.expr("INTERVAL 1 HOUR")) <= _ts(watermark)
        st.write_output("hours", open_.filter(closes), batch_id)
        st.write_small("open_hours", open_.filter(~closes), batch_id)
        open_.unpersist()
        return {}
    return step


def stream_access_log(spark: SparkSession, source: str, sessions: DataFrame, users: DataFrame, root: str,
                      max_files_per_trigger: int | None = None) -> StreamState:
    return run_stream(spark, source, SCHEMAS["api_requests"], root, "requested_at", ["request_id"],
                      access_step(sessions, users), max_files_per_trigger)


def access_log_result(spark: SparkSession, root: str) -> DataFrame:
    """Closed hours the stream emitted, plus the hours it still holds open."""
    st = StreamState(spark, root)
    return st.read_output("hours", HOURS_SCHEMA).unionByName(st.read_small("open_hours", HOURS_SCHEMA))


# ---------------------------------------------------------------------------------------------
# Server-cart sync: each user's applied upload is their latest (requested_at, request_id).

UPLOAD_ORDER = ["requested_at", "request_id"]
UPLOAD_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("requested_at", T.TimestampNTZType()),
                              T.StructField("request_id", T.LongType()), T.StructField("body", T.StringType())])


def cart_sync_step(sessions: DataFrame, users: DataFrame):
    def step(st: StreamState, kept: DataFrame, batch_id: int, _w, _p):
        parsed = parse_rows(kept).filter(F.col("action") == "cart_sync")
        resolved = acc.resolve_sessions(parsed, sessions, users).filter(F.col("user_id").isNotNull())
        ups = parsed.join(resolved.select("request_id", "user_id"), "request_id")
        best = (ups.groupBy("user_id").agg(F.max(F.struct("requested_at", "request_id", "body")).alias("u"))
                .select("user_id", "u.requested_at", "u.request_id", "u.body"))
        best.write.mode("overwrite").parquet(f"{st.root}/state/uploads/batch_id={batch_id}")
        snap = {}
        if (batch_id + 1) % st.compact_every == 0:
            merged = st.read_greatest("uploads", ["user_id"], UPLOAD_SCHEMA, UPLOAD_ORDER).unionByName(best)
            merged = (merged.groupBy("user_id").agg(F.max(F.struct(*UPLOAD_ORDER, "body")).alias("u"))
                      .select("user_id", "u.requested_at", "u.request_id", "u.body"))
            merged.write.mode("overwrite").parquet(f"{st.root}/state/uploads/snapshot_id={batch_id}")
            snap["uploads"] = batch_id
        return snap
    return step


def stream_cart_sync(spark: SparkSession, source: str, sessions: DataFrame, users: DataFrame, root: str,
                     max_files_per_trigger: int | None = None, compact_every: int = 16) -> StreamState:
    return run_stream(spark, source, SCHEMAS["api_requests"], root, "requested_at", ["request_id"],
                      cart_sync_step(sessions, users), max_files_per_trigger, compact_every)


def cart_sync_result(spark: SparkSession, root: str, cart: DataFrame, products: DataFrame) -> DataFrame:
    """The server cart table implied by the applied uploads kept in the stream's state."""
    st = StreamState(spark, root)
    applied = parse_rows(st.read_greatest("uploads", ["user_id"], UPLOAD_SCHEMA, UPLOAD_ORDER)).select(
        "request_id", "user_id", F.try_variant_get(F.col("v"), "$.items", "array<variant>").alias("items"))
    return carts.cart_sync(cart, applied, products)
