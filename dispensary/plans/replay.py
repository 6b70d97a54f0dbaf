"""Replaying the whole request log against the snapshots.

Command kinds run as successive batches, in the order a day of traffic
depends on them: accounts (sign-ups, logins, logouts), cart uploads,
checkouts, order-status commands, catalog maintenance.  Tokens resolve
against the session timeline: sessions opened by logged logins count from
their request time, and a logout ends its session at the logout's time, so
requests made before a logout still resolve.  Interleavings of different
kinds within the log are not reproduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_fields import json_string
from ..functions.ordering import global_position, materialize
from ..operators import accounts as acc
from ..operators import carts
from ..operators import orders as ord_ops
from ..sources.action_log import UNKNOWN_ACTION, parsed_requests
from ..sources.publish import publish
from ..sources.tables import load_tables
from .accounts import max_id
from .maintenance import maintain

# Actions that only read and always succeed once access is granted.
READ_ACTIONS = ("cart_get", "orders_get", "admin_stats", "admin_products_get", "admin_orders_get",
                "admin_users_get")
OK_OUTCOMES = ("ok", "applied")


def _session_timeline(parsed: DataFrame, sessions: DataFrame) -> DataFrame:
    ends = (parsed.filter(F.col("action") == "logout")
            .select(json_string(F.col("v"), "$.token").alias("token"), "requested_at")
            .filter(F.col("token").isNotNull() & (F.col("token") != ""))
            .groupBy("token").agg(F.min("requested_at").alias("_end")))
    j = sessions.join(ends, "token", "left")
    return j.withColumn("expires_at", F.least("expires_at", "_end")).select(*sessions.columns)


def api_replay(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Every request's reply (action, access, outcome, success); all final tables are published."""
    t = load_tables(spark, location)
    parsed = parsed_requests(t.api_requests).persist()

    signups, new_users = acc.register_users(parsed, t.users, max_id(t.users))
    users = t.users.unionByName(new_users)
    logins = acc.classify_logins(parsed, users)
    opened = global_position(acc.record_logins(parsed, logins, signups), [F.col("request_id")], "id",
                             start=max_id(t.user_sessions) + 1)
    sessions = t.user_sessions.unionByName(opened.select(*t.user_sessions.columns))
    users = materialize(users)
    sessions = materialize(sessions)
    resolved = materialize(acc.resolve_sessions(parsed, _session_timeline(parsed, sessions), users))
    removed = acc.purge_sessions(parsed, logins, sessions)
    final_sessions = sessions.join(removed.select(F.col("session_id").alias("id")), "id", "left_anti")
    users = acc.stamp_last_login(users, logins)

    up = carts.uploads(parsed)
    applied = carts.latest_uploads(up, resolved)
    synced = carts.cart_sync(t.user_cart, applied, t.products)
    kept = t.user_cart.join(synced.filter(F.col("request_id").isNull()).select("user_id", "product_id"),
                            ["user_id", "product_id"], "left_semi")
    fresh = synced.filter(F.col("request_id").isNotNull()).join(
        applied.select("request_id", "requested_at"), "request_id")
    fresh = global_position(fresh, [F.col("user_id"), F.col("product_id")], "id", start=max_id(t.user_cart) + 1)
    cart = materialize(kept.unionByName(fresh.select("id", "user_id", "product_id", "quantity", "price",
                                                     F.col("requested_at").alias("added_at"),
                                                     F.col("requested_at").alias("updated_at"))))
    sync_out = carts.sync_outcomes(up, resolved, t.products)

    co_out, taken = ord_ops.checkout(parsed, resolved, t.pharmacies, cart, t.products, max_id(t.user_orders))
    ok = co_out.filter(F.col("outcome") == "ok")
    orders = t.user_orders.unionByName(ok.select(
        F.col("order_id").alias("id"), "user_id", "order_number", "pharmacy_id", F.lit("new").alias("status"),
        F.col("total_amount").try_cast("decimal(10,2)").alias("total_amount"),
        (F.col("requested_at") + F.expr(f"INTERVAL {ord_ops.HOLD_HOURS} HOURS")).alias("reserved_until"),
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at")))
    lines = global_position(taken.withColumnRenamed("id", "cart_line_id"), [F.col("order_id"), F.col("cart_line_id")],
                            "id", start=max_id(t.user_order_items) + 1)
    items = materialize(t.user_order_items.unionByName(lines.select("id", "order_id", "product_id", "quantity", "price")))
    cart = materialize(cart.join(ok.select("user_id"), "user_id", "left_anti"))

    st_out = ord_ops.status_outcomes(ord_ops.status_commands(parsed, resolved))
    orders = materialize(ord_ops.applied_orders(orders, st_out))

    tables, maint_out = maintain(t, parsed, resolved, t.products, t.product_prices, t.pharmacy_stocks, cart, items)

    outcomes = (signups.select("request_id", "outcome")
                .unionByName(logins.select("request_id", "outcome"))
                .unionByName(sync_out.select("request_id", "outcome"))
                .unionByName(co_out.select("request_id", "outcome"))
                .unionByName(st_out.select("request_id", "outcome"))
                .unionByName(maint_out.select("request_id", "outcome")))
    access = acc.classify_access(parsed, resolved)
    replies = access.join(outcomes, "request_id", "left").select(
        "request_id", "action", "access",
        F.when(F.col("access") != "allowed", F.col("access"))
        .when(F.col("action") == "logout", F.lit("ok"))
        .when(F.col("action").isin(*READ_ACTIONS), F.lit("ok"))
        .otherwise(F.coalesce("outcome", F.lit(UNKNOWN_ACTION))).alias("outcome"))
    replies = replies.withColumn("success", F.col("outcome").isin(*OK_OUTCOMES))
    written = publish(spark, "api_replay", {
        "users": users, "user_sessions": final_sessions, "user_orders": orders, **tables, "replies": replies,
    }, out_dir)
    parsed.unpersist()
    return written["replies"]
