"""Cart and order reports, runnable over a folder of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as ops
from ..operators import accounts as acc
from ..operators.replies import reply_documents
from ..sources.action_log import parsed_requests
from ..sources.publish import publish
from ..sources.tables import load_tables


def cart_contents(spark: SparkSession, location: str) -> DataFrame:
    """Server cart lines per account as the cart endpoint shows them."""
    t = load_tables(spark, location)
    return ops.cart_contents(t.user_cart, t.products)


def cart_detail(spark: SparkSession, location: str) -> DataFrame:
    """Cart lines with account, product and line total, for support staff."""
    t = load_tables(spark, location)
    return ops.cart_detail(t.user_cart, t.users, t.products)


def cart_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per-account cart summary."""
    t = load_tables(spark, location)
    return ops.cart_summary(t.user_cart, t.users)


def order_history(spark: SparkSession, location: str) -> DataFrame:
    """Each account's 50 newest orders with address and product summary."""
    t = load_tables(spark, location)
    return ops.order_history(t.user_orders, t.pharmacies, t.user_order_items, t.products)


def orders_with_items(spark: SparkSession, location: str) -> DataFrame:
    """All orders with customer, address, deadline and product summary."""
    t = load_tables(spark, location)
    return ops.orders_with_items(t.user_orders, t.users, t.pharmacies, t.user_order_items, t.products)


def admin_orders(spark: SparkSession, location: str) -> DataFrame:
    """The 200 newest orders with lines, for the admin order list."""
    t = load_tables(spark, location)
    return ops.admin_orders(t.user_orders, t.users, t.pharmacies, t.user_order_items, t.products)


def recent_orders(spark: SparkSession, location: str) -> DataFrame:
    """The ten newest orders for the dashboard."""
    t = load_tables(spark, location)
    return ops.recent_orders(t.user_orders, t.users)


def dashboard_counts(spark: SparkSession, location: str) -> DataFrame:
    """The four dashboard counters."""
    t = load_tables(spark, location)
    return ops.dashboard_counts(t.products, t.user_orders, t.users)


def admin_dashboard(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """The dashboard reply, also published as one JSON document."""
    t = load_tables(spark, location)
    reply = ops.admin_dashboard(t.products, t.user_orders, t.users)
    docs = reply_documents(reply.selectExpr("'dashboard' AS key", "*"), "key")
    publish(spark, "admin_dashboard", {"reply": docs}, out_dir, texts={"reply": "key"})
    return reply


def order_history_export(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """One order-history JSON document per account, written to a new folder."""
    t = load_tables(spark, location)
    history = ops.order_history(t.user_orders, t.pharmacies, t.user_order_items, t.products)
    docs = ops.order_history_documents(history)
    return publish(spark, "order_history_export", {"documents": docs}, out_dir, texts={"documents": "user_id"})["documents"]


def order_total_audit(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines."""
    t = load_tables(spark, location)
    return ops.order_total_audit(t.user_orders, t.user_order_items)


def user_list(spark: SparkSession, location: str) -> DataFrame:
    """Admin user list, newest first, without password hashes."""
    t = load_tables(spark, location)
    return ops.user_list(t.users)


# DuckDB statements of the same results, used by the test suite.
CART_CONTENTS_SQL = """
SELECT c.user_id, row_number() OVER (PARTITION BY c.user_id ORDER BY c.added_at NULLS FIRST, c.id)::INT,
       p.slug, p.name, p.icon, p.form, c.quantity, replace(c.price::VARCHAR, '.', ',')
FROM user_cart c JOIN products p ON p.id = c.product_id
"""

CART_DETAIL_SQL = """
SELECT c.user_id, u.login, u.full_name, u.phone, c.product_id, p.name, p.form, p.icon, p.slug,
       c.quantity, c.price, (c.quantity * c.price)::DECIMAL(20,2), c.added_at, c.updated_at
FROM user_cart c JOIN users u ON u.id = c.user_id JOIN products p ON p.id = c.product_id
"""

CART_SUMMARY_SQL = """
SELECT c.user_id, u.login, u.full_name, u.phone, count(*)::BIGINT, sum(c.quantity)::BIGINT,
       sum(c.quantity * c.price)::DECIMAL(20,2), max(c.updated_at)
FROM user_cart c JOIN users u ON u.id = c.user_id
GROUP BY c.user_id, u.login, u.full_name, u.phone
"""

_ITEMS_SQL = """
items AS (
  SELECT i.order_id,
         string_agg(p.name || ' × ' || i.quantity || ' уп.', ', '
                    ORDER BY rtrim(strip_accents(lower(p.name)), ' '),
                             p.name || ' × ' || i.quantity || ' уп.') AS items
  FROM user_order_items i JOIN products p ON p.id = i.product_id
  GROUP BY i.order_id)
"""

ORDER_HISTORY_SQL = f"""
WITH {_ITEMS_SQL},
q AS (
  SELECT o.*, ph.address AS pharmacy_address, items.items,
         row_number() OVER (PARTITION BY o.user_id ORDER BY o.created_at DESC, o.id DESC) AS position
  FROM user_orders o JOIN pharmacies ph ON ph.id = o.pharmacy_id JOIN items ON items.order_id = o.id)
SELECT user_id, position::INT, order_number, status, total_amount, reserved_until, created_at,
       pharmacy_address, items
FROM q WHERE position <= 50
"""

ORDERS_WITH_ITEMS_SQL = f"""
WITH {_ITEMS_SQL}
SELECT o.id, o.order_number, u.login, u.full_name, u.phone, ph.address, o.status, o.total_amount,
       o.reserved_until, items.items, o.created_at
FROM user_orders o JOIN users u ON u.id = o.user_id JOIN pharmacies ph ON ph.id = o.pharmacy_id
JOIN items ON items.order_id = o.id
"""

ADMIN_ORDERS_SQL = f"""
WITH {_ITEMS_SQL},
q AS (
  SELECT o.id, o.order_number, o.status, o.total_amount, o.created_at, u.login, u.full_name,
         u.phone, ph.address, items.items,
         row_number() OVER (ORDER BY o.created_at DESC, o.id DESC) AS position
  FROM user_orders o JOIN users u ON u.id = o.user_id JOIN pharmacies ph ON ph.id = o.pharmacy_id
  JOIN items ON items.order_id = o.id)
SELECT position::INT, id, order_number, status, total_amount, created_at, login, full_name, phone,
       address, items
FROM q WHERE position <= 200
"""

RECENT_ORDERS_SQL = """
WITH q AS (
  SELECT o.order_number, o.status, o.total_amount, o.created_at, u.login, u.full_name, u.phone,
         row_number() OVER (ORDER BY o.created_at DESC, o.id DESC) AS position
  FROM user_orders o JOIN users u ON u.id = o.user_id)
SELECT position::INT, order_number, status, total_amount, created_at, login, full_name, phone
FROM q WHERE position <= 10
"""

DASHBOARD_COUNTS_SQL = """
SELECT (SELECT count(*) FROM products WHERE is_active)::BIGINT,
       (SELECT count(*) FROM user_orders)::BIGINT,
       (SELECT count(*) FROM users)::BIGINT,
       (SELECT count(*) FROM user_orders WHERE status IN ('new', 'confirmed', 'ready'))::BIGINT
"""

ORDER_TOTAL_AUDIT_SQL = """
WITH s AS (SELECT order_id, sum(quantity * price)::DECIMAL(20,2) AS t, count(*) AS n
           FROM user_order_items GROUP BY order_id)
SELECT o.id, o.order_number, o.total_amount, coalesce(s.t, 0)::DECIMAL(20,2),
       coalesce(s.n, 0)::BIGINT, (o.total_amount - coalesce(s.t, 0))::DECIMAL(21,2)
FROM user_orders o LEFT JOIN s ON s.order_id = o.id
WHERE o.total_amount <> coalesce(s.t, 0)
"""

USER_LIST_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC)::BIGINT, id, login,
       full_name, phone, email, role, is_active, created_at, last_login
FROM users
"""


def export_json(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Reply document of every logged request's access check, written to a new folder.

    Requests the API would refuse get ``{"success": false, "error": <label>}``;
    the others ``{"success": true, "action": <action>}``.
    """
    t = load_tables(spark, location)
    parsed = parsed_requests(t.api_requests)
    access = acc.classify_access(parsed, acc.resolve_sessions(parsed, t.user_sessions, t.users))
    rows = access.select("request_id", F.when(F.col("access") != "allowed", F.col("access")).alias("error"),
                         "action")
    docs = reply_documents(rows, "request_id", error="error")
    return publish(spark, "export_json", {"replies": docs}, out_dir)["replies"]
