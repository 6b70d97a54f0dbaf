"""Guest-booking jobs over the booking change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import materialize
from ..operators import bookings as ops
from ..sources.publish import latest_run, publish, read_published
from ..sources.schemas import SCHEMAS
from ..sources.tables import load_table, load_tables
from .accounts import max_id


def _optional(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A table the snapshots may lack; empty with its declared schema when absent."""
    try:
        return load_table(spark, location, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS[name])


def booking_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Current bookings table from the change feed."""
    return ops.booking_snapshot(load_tables(spark, location).booking_changes)


def overdue_bookings(spark: SparkSession, location: str, as_of: dt.datetime = ops.DEFAULT_AS_OF) -> DataFrame:
    """Bookings past their deadline that are still new or confirmed."""
    return ops.overdue_bookings(booking_snapshot(spark, location), as_of)


def expire_bookings(spark: SparkSession, location: str, as_of: dt.datetime = ops.DEFAULT_AS_OF) -> DataFrame:
    """The bookings table after an expiry sweep at ``as_of``."""
    return ops.expire_bookings(booking_snapshot(spark, location), as_of).select(
        "booking_id", "status", "updated_at", "expired")


def booking_status_changes(spark: SparkSession, location: str) -> DataFrame:
    """Status log derived from the change feed."""
    return ops.booking_status_changes(load_tables(spark, location).booking_changes)


def booking_expiry_sweep(spark: SparkSession, location: str, as_of: dt.datetime = ops.DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Expire overdue bookings at ``as_of``; returns the log entries of this sweep.

    Publishes the new bookings table, the whole status log and this sweep's ``entries`` together.  With ``out_dir`` the
    sweep continues from the bookings and the log last published there, so a repeated sweep at the same time appends nothing.
    """
    snap = ops.with_feed_version(booking_snapshot(spark, location))
    earlier = None
    if out_dir and latest_run(spark, out_dir):
        snap = ops.resume_bookings(read_published(spark, out_dir, "bookings"), snap)
        earlier = read_published(spark, out_dir, "status_log")
    entries = materialize(ops.sweep_log(snap, as_of))
    return publish(spark, "booking_expiry_sweep", {
        "bookings": ops.expire_bookings(snap, as_of).drop("expired"),
        "status_log": earlier.unionByName(entries) if earlier is not None else entries,
        "entries": entries,
    }, out_dir)["entries"]


def active_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Bookings in progress with pickup address and priced product summary."""
    t = load_tables(spark, location)
    items = _optional(spark, location, "booking_items")
    return ops.active_bookings(ops.booking_snapshot(t.booking_changes), items, t.pharmacies, t.products)


def create_bookings(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Process the guests' waiting booking forms; returns one outcome per form.

    Publishes the outcomes together with the new bookings, booking lines, guest carts and guest contacts.
    """
    t = load_tables(spark, location)
    forms = t.cart_events.filter(F.col("kind") == "book").dropDuplicates(["event_id"]).select(
        F.col("event_id").alias("request_id"), "session_id", "customer_name", "customer_phone", "pharmacy_slug",
        F.col("occurred_at").alias("requested_at"))
    current = ops.booking_snapshot(t.booking_changes)
    outcomes = materialize(ops.create_bookings(forms, t.pharmacies, t.cart_items, max_id(t.booking_changes, "booking_id")))
    tables = ops.booked_tables(outcomes, current, t.booking_items, t.cart_items, max_id(t.booking_items))
    return publish(spark, "create_bookings", {"outcomes": outcomes, **tables}, out_dir)["outcomes"]


# DuckDB statements of the same results, used by the test suite.
_SNAPSHOT_SQL = """
WITH d AS (SELECT DISTINCT * FROM booking_changes),
r AS (SELECT d.*, count(*) OVER (PARTITION BY booking_id) AS versions,
             row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST,
               captured_at DESC NULLS LAST, reserved_until DESC NULLS LAST, status DESC NULLS LAST,
               note DESC NULLS LAST) AS rn
      FROM d)
"""

BOOKING_SNAPSHOT_SQL = _SNAPSHOT_SQL + """
SELECT booking_id, order_number, session_id, customer_name, customer_phone, pharmacy_id, status,
       reserved_until, note, created_at, updated_at, versions::BIGINT
FROM r WHERE rn = 1
"""

OVERDUE_BOOKINGS_SQL = _SNAPSHOT_SQL + """
SELECT booking_id, order_number, customer_name, customer_phone, reserved_until
FROM r WHERE rn = 1 AND status IN ('new', 'confirmed') AND reserved_until < TIMESTAMP '2026-07-01 00:00:00'
"""

EXPIRE_BOOKINGS_SQL = _SNAPSHOT_SQL + """
SELECT booking_id,
       CASE WHEN status IN ('new', 'confirmed') AND reserved_until < TIMESTAMP '2026-07-01' THEN 'expired' ELSE status END,
       CASE WHEN status IN ('new', 'confirmed') AND reserved_until < TIMESTAMP '2026-07-01'
            THEN TIMESTAMP '2026-07-01' ELSE updated_at END,
       coalesce(status IN ('new', 'confirmed') AND reserved_until < TIMESTAMP '2026-07-01', false)
FROM r WHERE rn = 1
"""

BOOKING_STATUS_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM booking_changes),
l AS (SELECT booking_id, updated_at, status,
             lag(status) OVER (PARTITION BY booking_id ORDER BY updated_at NULLS FIRST, captured_at NULLS FIRST,
                               reserved_until NULLS FIRST, status NULLS FIRST, note NULLS FIRST) AS old_status
      FROM d)
SELECT booking_id, updated_at, old_status, status, 'system' FROM l
WHERE old_status IS NOT NULL AND status IS NOT NULL AND old_status <> status
"""

BOOKING_EXPIRY_SWEEP_SQL = _SNAPSHOT_SQL + """
SELECT booking_id, TIMESTAMP '2026-07-01 00:00:00', status, 'expired', 'system'
FROM r WHERE rn = 1 AND status IN ('new', 'confirmed') AND reserved_until < TIMESTAMP '2026-07-01 00:00:00'
"""
