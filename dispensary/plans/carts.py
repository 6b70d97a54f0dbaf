"""Cart jobs over the request log, runnable over a folder of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import accounts as acc
from ..operators import cart_events
from ..operators import carts as ops
from ..operators import reports
from ..sources.action_log import parsed_requests
from ..sources.publish import publish
from ..sources.schemas import SCHEMAS
from ..sources.tables import load_tables, table_path


def _context(spark: SparkSession, location: str):
    t = load_tables(spark, location)
    parsed = parsed_requests(t.api_requests)
    resolved = acc.resolve_sessions(parsed, t.user_sessions, t.users)
    return t, parsed, resolved


def cart_totals(spark: SparkSession, location: str) -> DataFrame:
    """Totals and unit word of every uploaded cart list."""
    t = load_tables(spark, location)
    return ops.cart_totals(parsed_requests(t.api_requests))


def cart_sync(spark: SparkSession, location: str) -> DataFrame:
    """The whole server cart table after applying each signed-in user's last upload."""
    t, parsed, resolved = _context(spark, location)
    applied = ops.latest_uploads(ops.uploads(parsed), resolved)
    return ops.cart_sync(t.user_cart, applied, t.products)


def cart_merge(spark: SparkSession, location: str) -> DataFrame:
    """Server carts merged with each signed-in user's last uploaded browser cart."""
    t, parsed, resolved = _context(spark, location)
    applied = ops.latest_uploads(ops.uploads(parsed), resolved)
    server = reports.cart_contents(t.user_cart, t.products)
    return ops.cart_merge(server, applied)


def cart_sync_batch(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Authenticate uploads, rebuild server carts, publish the new cart and per-request outcomes."""
    t, parsed, resolved = _context(spark, location)
    parsed = parsed.persist()
    up = ops.uploads(parsed)
    applied = ops.latest_uploads(up, resolved)
    new_cart = ops.cart_sync(t.user_cart, applied, t.products)
    outcomes = ops.sync_outcomes(up, resolved, t.products)
    written = publish(spark, "cart_sync_batch", {"user_cart": new_cart, "outcomes": outcomes}, out_dir)
    parsed.unpersist()
    return written["outcomes"]


def cart_replay(spark: SparkSession, location: str) -> DataFrame:
    """Every signed-in user's browser cart after all logged edits, in order of the events."""
    events = spark.read.schema(SCHEMAS["cart_events"]).parquet(table_path(location, "cart_events"))
    return cart_events.cart_replay(cart_events.browser_edits(events.dropDuplicates(["event_id"])))
