"""Streaming jobs run over a folder of snapshots: each call streams the log or feed files once.

A call without ``root`` works in a new folder under the shared work folder;
passing the same ``root`` again resumes that stream after its last committed
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_id, shared_dir
from ..sources.tables import load_tables
from ..streaming import booking_state, cart_state, ingest, jobs


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root or f"{shared_dir(spark)}/streams/{job}/{new_run_id()}"


def log_source(location: str) -> str:
    return f"{location.rstrip('/')}/api_requests*.parquet"


def feed_source(location: str) -> str:
    return f"{location.rstrip('/')}/booking_changes*.parquet"


def stream_access_log(spark: SparkSession, location: str, root: str | None = None,
                      source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly request counts by access label, as the request log streams in."""
    t = load_tables(spark, location)
    root = _root(spark, "stream_access_log", root)
    jobs.stream_access_log(spark, source or log_source(location), t.user_sessions, t.users, root,
                           max_files_per_trigger)
    return jobs.access_log_result(spark, root)


def stream_cart_sync(spark: SparkSession, location: str, root: str | None = None,
                     source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Server carts kept current by streamed uploads."""
    t = load_tables(spark, location)
    root = _root(spark, "stream_cart_sync", root)
    jobs.stream_cart_sync(spark, source or log_source(location), t.user_sessions, t.users, root,
                          max_files_per_trigger)
    return jobs.cart_sync_result(spark, root, t.user_cart, t.products)


def stream_status_log(spark: SparkSession, location: str, root: str | None = None,
                      source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append-only booking status log built as the change feed streams in."""
    root = _root(spark, "stream_status_log", root)
    booking_state.stream_status_log(spark, source or feed_source(location), root, max_files_per_trigger)
    return booking_state.status_log_result(spark, root)


def stream_booking_expiry(spark: SparkSession, location: str, root: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Expiries at 15-minute ticks, as the change feed streams in."""
    root = _root(spark, "stream_booking_expiry", root)
    booking_state.stream_booking_expiry(spark, source or feed_source(location), root, max_files_per_trigger)
    return booking_state.booking_expiry_result(spark, root)


def action_log_ingest(spark: SparkSession, location: str, root: str | None = None,
                      source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the request log: commands by day, quarantine, and per-day counts."""
    root = _root(spark, "action_log_ingest", root)
    ingest.run_ingest(spark, source or log_source(location), root, max_files_per_trigger)
    return ingest.ingest_report(spark, root)


def stream_cart_state(spark: SparkSession, location: str, root: str | None = None,
                      source: str | None = None, max_files_per_trigger: int | None = None, lateness: str = "4 days") -> DataFrame:
    """Browser carts kept current as edit events stream in."""
    root = _root(spark, "stream_cart_state", root)
    source = source or f"{location.rstrip('/')}/cart_events*.parquet"
    cart_state.stream_cart_state(spark, source, root, lateness, max_files_per_trigger)
    return cart_state.current_carts(spark, root)
