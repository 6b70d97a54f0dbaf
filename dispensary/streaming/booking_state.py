"""Status log and expiry of guest bookings, as their change feed streams in.

Both jobs run two queries in turn. The first admits versions by the row-level
lateness rule, which needs the order of the files, and writes them to ``kept``.
The second groups them by booking and keeps each booking's open versions in
Spark's keyed state. No admitted version can precede the watermark, so what lies
before it is final: a timer per booking wakes it up at that moment, and the result
is appended to a file sink, whose commit log makes it exactly-once.

What the watermark has not passed yet is read from the state itself, so that a
caller sees the complete answer for the rows read. One booking's open versions
are handled in one call.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.text import ntz_literal
from ..operators.bookings import EXPIRING, SYSTEM
from ..sources.schemas import SCHEMAS
from .admission import late_flags, with_file_order

EPOCH = dt.datetime(1970, 1, 1)
LATENESS = dt.timedelta(hours=1)
# An admitted version may lie exactly LATENESS behind, and Spark drops rows at the watermark.
WATERMARK = "3600001 milliseconds"
TICK = 900_000_000
FINISHED = ("completed", "cancelled")
TIMES = ("updated_at", "captured_at", "reserved_until")
CHANGES = SCHEMAS["booking_changes"]
NEWEST = T.StructType([T.StructField("newest", T.TimestampNTZType())])

LOG_SCHEMA = "booking_id long, changed_at long, old_status string, new_status string"
LOG_STATE = "untimed string, first string, last string, waiting string, open string"
OPEN_ENTRIES = "array<struct<changed_at: bigint, old_status: string, new_status: string>>"
EXPIRY_SCHEMA = "booking_id long, expired_at long, reserved_until long"
EXPIRY_STATE = "versions string, due long, deadline long, expired boolean"


def time_of(micros: str) -> Column:
    """Microseconds since 1970 as a time without zone, whatever the session's zone."""
    return F.timestamp_add("MICROSECOND", F.col(micros), ntz_literal(EPOCH))


def admit_versions(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Append the versions under source that are not late to ``kept``.

    A batch that is run again after a failure may write its versions twice; both copies reach the keyed state together
    and count once there. The newest time so far is carried from one batch to the next in ``newest``.
    """
    reader = spark.readStream.schema(CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = newest_version(spark, root, batch_id - 1)
        flagged = late_flags(batch, "updated_at", LATENESS, before)
        flagged.filter(~F.col("_late")).select(*CHANGES.fieldNames()).write.mode("append").parquet(f"{root}/kept/batch_id={batch_id}")
        newest = batch.agg(F.greatest(F.max("updated_at"), ntz_literal(before)).alias("newest"))
        newest.write.mode("append").parquet(f"{root}/newest/batch_id={batch_id}")

    (with_file_order(reader.parquet(source)).writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/admission")
     .trigger(availableNow=True).start().awaitTermination())


def newest_version(spark: SparkSession, root: str, batch_id: int | None = None) -> dt.datetime | None:
    """Largest updated_at up to a batch of the admission (None: all batches)."""
    if batch_id is not None and batch_id < 0:
        return None
    path = f"{root}/newest" if batch_id is None else f"{root}/newest/batch_id={batch_id}"
    return spark.read.schema(NEWEST).parquet(path).agg(F.max("newest")).first()[0]


def follow_bookings(spark: SparkSession, source: str, root: str, update: Callable, output: str, state: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Admit the versions under source, then apply ``update`` to each booking's new ones.

    All versions admitted since the last call form one micro-batch, since only whole batches of the admission are in order.
    """
    admit_versions(spark, source, root, max_files_per_trigger)
    # Ship the state function with its helpers, so workers need not import this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    versions = spark.readStream.schema(CHANGES).parquet(f"{root}/kept").select(
        "booking_id", *[F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH), F.col(c)).alias(c) for c in TIMES], "status", "note").withColumn(
        "ts", F.timestamp_micros("updated_at")).withWatermark("ts", WATERMARK)
    (versions.groupBy("booking_id").applyInPandasWithState(update, output, state, "append", GroupStateTimeout.EventTimeTimeout)
     .writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())


def booking_states(spark: SparkSession, root: str) -> DataFrame:
    """The state of every booking that has one: booking_id and the fields of the job's state."""
    rows = spark.read.format("statestore").load(f"{root}/checkpoint")
    return rows.select("key.*", "value.groupState.*")


def version_key(version: list) -> list:
    """Sorts versions by their fields, most significant first and NULL smallest."""
    return [(value is not None, value) for value in version]


def arrived(batches: Iterator[pd.DataFrame]) -> list[list]:
    """New versions as lists: updated_at, captured_at, reserved_until (microseconds), status, note."""
    found = []
    for batch in batches:
        columns = [batch[c].astype("Int64" if c in TIMES else object).astype(object) for c in (*TIMES, "status", "note")]
        found += [[None if pd.isna(v) else v for v in row] for row in zip(*columns)]
    return found


def in_order(versions: list[list]) -> list[list]:
    """Versions in order, equal ones once."""
    ordered = sorted(versions, key=version_key)
    return [v for i, v in enumerate(ordered) if i == 0 or v != ordered[i - 1]]


def changes_between(versions: list[list]) -> list[list]:
    """Changes of status from each version to the next: changed_at, old and new status. NULL on either side gives none."""
    return [[new[0], old[3], new[3]] for old, new in zip(versions, versions[1:])
            if old[3] is not None and new[3] is not None and old[3] != new[3]]


def log_update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Append the status changes that the watermark has passed.

    A version without a time precedes all others and may arrive at any moment. Changes that start from one therefore
    never become final: they stay among the open entries of the state.
    """
    untimed, first, last, waiting = (json.loads(x) for x in tuple(state.get)[:4]) if state.exists else ([], None, None, [])
    new = arrived(batches)
    untimed = in_order(untimed + [v for v in new if v[0] is None])
    waiting = in_order(waiting + [v for v in new if v[0] is not None])
    watermark = state.getCurrentWatermarkMs() * 1000
    passed, waiting = [v for v in waiting if v[0] < watermark], [v for v in waiting if v[0] >= watermark]
    final = changes_between(([last] if last else []) + passed)
    first = first or (passed[0] if passed else None)
    last = passed[-1] if passed else last
    start = changes_between(untimed + ([first] if first else waiting[:1]))
    pending = changes_between(([last] if last else []) + waiting)
    entries = [dict(zip(("changed_at", "old_status", "new_status"), e)) for e in start + pending]
    state.update(tuple(json.dumps(x) for x in (untimed, first, last, waiting, entries)))
    if waiting:
        state.setTimeoutTimestamp(waiting[0][0] // 1000)
    if final:
        yield pd.DataFrame([(*key, *e) for e in final], columns=["booking_id", "changed_at", "old_status", "new_status"])


def first_expiry(versions: list[list]) -> tuple[int, int] | None:
    """First tick at which the version in force is new or confirmed and past its deadline, with that deadline."""
    for i, (since, _, deadline, status, _) in enumerate(versions):
        if status in EXPIRING and deadline is not None:
            tick = max(-(-since // TICK), deadline // TICK + 1) * TICK
            if i + 1 == len(versions) or tick < versions[i + 1][0]:
                return tick, deadline
    return None


def expiry_update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit a booking's expiry once the watermark has passed its tick.

    A booking that can't expire as it stands has no state. An expired one keeps a mark until it is completed or
    cancelled, since later versions must not expire it again. Versions without a time are never in force.
    """
    known, _, _, expired = tuple(state.get) if state.exists else ("[]", None, None, False)
    versions = in_order(json.loads(known) + [v for v in arrived(batches) if v[0] is not None])
    watermark = state.getCurrentWatermarkMs() * 1000
    due = None if expired else first_expiry(versions)
    if due and due[0] < watermark:
        yield pd.DataFrame([(*key, *due)], columns=["booking_id", "expired_at", "reserved_until"])
        due, expired = None, True
    # The newest version before the watermark is in force there; older ones no longer matter.
    passed, waiting = [v for v in versions if v[0] < watermark], [v for v in versions if v[0] >= watermark]
    if waiting or due or expired and passed[-1][3] not in FINISHED:
        state.update((json.dumps(passed[-1:] + waiting), *(due or (None, None)), expired))
        if waiting or due:
            state.setTimeoutTimestamp((due or waiting[-1])[0] // 1000)
    else:
        state.remove()


def stream_status_log(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Follow the change feed under source and append its status changes; a call with the same root goes on where the last one ended."""
    follow_bookings(spark, source, root, log_update, LOG_SCHEMA, LOG_STATE, max_files_per_trigger)


def status_log_result(spark: SparkSession, root: str) -> DataFrame:
    """Entries that the stream appended, and those that versions still open give as they stand."""
    pending = booking_states(spark, root).select("booking_id", F.inline(F.from_json("open", OPEN_ENTRIES)))
    entries = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/out").unionByName(pending)
    return entries.select("booking_id", time_of("changed_at").alias("changed_at"), "old_status", "new_status", F.lit(SYSTEM).alias("changed_by"))


def stream_booking_expiry(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Follow the change feed under source and append expiries; a call with the same root goes on where the last one ended."""
    follow_bookings(spark, source, root, expiry_update, EXPIRY_SCHEMA, EXPIRY_STATE, max_files_per_trigger)


def booking_expiry_result(spark: SparkSession, root: str) -> DataFrame:
    """Expiries that the stream appended, and those due at a tick that the watermark has just reached.

    If a booking was reopened after its mark was dropped, its first expiry counts.
    """
    newest = newest_version(spark, root)
    limit = ntz_literal(newest - LATENESS if newest else None)
    pending = booking_states(spark, root).filter(time_of("due") <= limit).select(
        "booking_id", F.col("due").alias("expired_at"), F.col("deadline").alias("reserved_until"))
    first = spark.read.schema(EXPIRY_SCHEMA).parquet(f"{root}/out").unionByName(pending).groupBy("booking_id").agg(
        F.min(F.struct("expired_at", "reserved_until")).alias("e"))
    return first.select("booking_id", time_of("e.expired_at").alias("expired_at"), time_of("e.reserved_until").alias("reserved_until"))
