"""Checkout and order-status jobs, runnable over a folder of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import global_position, materialize
from ..operators import accounts as acc
from ..operators import orders as ops
from ..sources.action_log import parsed_requests
from ..sources.publish import publish
from ..sources.tables import load_tables
from .accounts import max_id


def _context(spark: SparkSession, location: str):
    t = load_tables(spark, location)
    parsed = parsed_requests(t.api_requests)
    resolved = acc.resolve_sessions(parsed, t.user_sessions, t.users)
    return t, parsed, resolved


def resolve_pharmacy(spark: SparkSession, location: str) -> DataFrame:
    """Pharmacy chosen by the free-text pickup field of checkout forms."""
    t = load_tables(spark, location)
    return ops.resolve_pharmacy(parsed_requests(t.api_requests), t.pharmacies)


def validate_contacts(spark: SparkSession, location: str) -> DataFrame:
    """Contact fields of checkout forms, filled from profiles and checked."""
    t, parsed, resolved = _context(spark, location)
    return ops.validate_contacts(parsed, resolved, t.users)


def checkout(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every signed-in checkout request."""
    t, parsed, resolved = _context(spark, location)
    outcomes, _ = ops.checkout(parsed, resolved, t.pharmacies, t.user_cart, t.products, max_id(t.user_orders))
    return outcomes.select("request_id", "user_id", "outcome", "order_id", "order_number",
                           "total_amount", "line_count")


def checkout_batch(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Create orders from carts for all checkout requests and publish orders, lines and carts together."""
    t, parsed, resolved = _context(spark, location)
    parsed = parsed.persist()
    resolved = materialize(resolved)
    outcomes, taken = ops.checkout(parsed, resolved, t.pharmacies, t.user_cart, t.products,
                                   max_id(t.user_orders))
    taken = materialize(taken)
    ok = outcomes.filter(F.col("outcome") == "ok")
    new_orders = ok.select(
        F.col("order_id").alias("id"), "user_id", "order_number", "pharmacy_id", F.lit("new").alias("status"),
        F.col("total_amount").try_cast("decimal(10,2)").alias("total_amount"),
        (F.col("requested_at") + F.expr(f"INTERVAL {ops.HOLD_HOURS} HOURS")).alias("reserved_until"),
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"))
    lines = global_position(taken.withColumnRenamed("id", "cart_line_id"),
                            [F.col("order_id"), F.col("cart_line_id")], "id",
                            start=max_id(t.user_order_items) + 1)
    new_items = lines.select("id", "order_id", "product_id", "quantity", "price")
    carts = t.user_cart.join(ok.select("user_id"), "user_id", "left_anti")
    unauthorized = (parsed.filter((F.col("action") == "checkout") & F.col("is_object")).select("request_id")
                    .join(outcomes.select("request_id"), "request_id", "left_anti")
                    .select("request_id", F.lit(None).cast("bigint").alias("user_id"),
                            F.lit("unauthorized").alias("outcome")))
    report = outcomes.select("request_id", "user_id", "outcome", "order_id", "order_number",
                             "total_amount", "line_count").unionByName(unauthorized, allowMissingColumns=True)
    written = publish(spark, "checkout_batch", {
        "user_orders": t.user_orders.unionByName(new_orders),
        "user_order_items": t.user_order_items.unionByName(new_items),
        "user_cart": carts,
        "outcomes": report,
    }, out_dir)
    parsed.unpersist()
    return written["outcomes"]


def set_order_status(spark: SparkSession, location: str) -> DataFrame:
    """The whole orders table after applying logged admin status commands."""
    t, parsed, resolved = _context(spark, location)
    outcomes = ops.status_outcomes(ops.status_commands(parsed, resolved))
    return ops.set_order_status(t.user_orders, outcomes)


def order_status_apply(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Apply admin status commands, publish the new orders table and per-request outcomes."""
    t, parsed, resolved = _context(spark, location)
    outcomes = ops.status_outcomes(ops.status_commands(parsed.filter(F.col("is_object")), resolved))
    written = publish(spark, "order_status_apply", {
        "user_orders": ops.applied_orders(t.user_orders, outcomes),
        "outcomes": outcomes.select("request_id", "order_id", "outcome"),
    }, out_dir)
    return written["outcomes"]
