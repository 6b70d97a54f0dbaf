"""Demand against stock and prices, runnable over a folder of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import demand as ops
from ..operators.bookings import booking_snapshot
from ..sources.tables import load_tables


def reservation_shortfall(spark: SparkSession, location: str) -> DataFrame:
    """Where open orders and bookings promise more packs than a pharmacy holds."""
    t = load_tables(spark, location)
    return ops.reservation_shortfall(t.user_orders, t.user_order_items, booking_snapshot(t.booking_changes),
                                     t.booking_items, t.pharmacy_stocks)


def bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Companions of every active product by the number of shared orders and bookings."""
    t = load_tables(spark, location)
    return ops.bought_together(t.products, t.user_order_items, t.booking_items)


def cart_price_audit(spark: SparkSession, location: str) -> DataFrame:
    """Account and guest cart lines priced below the catalog."""
    t = load_tables(spark, location)
    return ops.cart_price_audit(t.user_cart, t.cart_items, t.product_prices)


# DuckDB statements of the same results, used by the test suite.
RESERVATION_SHORTFALL_SQL = """
WITH b AS (SELECT booking_id, pharmacy_id, status,
                  row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST,
                    captured_at DESC NULLS LAST, reserved_until DESC NULLS LAST, status DESC NULLS LAST,
                    note DESC NULLS LAST) AS rn FROM booking_changes),
l AS (SELECT o.pharmacy_id, i.product_id, i.quantity AS o, 0 AS b
      FROM user_orders o JOIN user_order_items i ON i.order_id = o.id WHERE o.status IN ('new', 'confirmed', 'ready')
      UNION ALL
      SELECT b.pharmacy_id, i.product_id, 0, i.quantity
      FROM b JOIN booking_items i USING (booking_id) WHERE rn = 1 AND b.status IN ('new', 'confirmed', 'ready')),
w AS (SELECT pharmacy_id, product_id, sum(o)::BIGINT AS ordered, sum(b)::BIGINT AS booked FROM l GROUP BY ALL),
s AS (SELECT pharmacy_id, product_id, sum(quantity)::BIGINT AS q FROM pharmacy_stocks GROUP BY ALL)
SELECT w.pharmacy_id, w.product_id, ordered, booked, coalesce(q, 0), greatest(ordered + booked - coalesce(q, 0), 0)
FROM w LEFT JOIN s ON s.pharmacy_id = w.pharmacy_id AND s.product_id = w.product_id
"""

BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT 'o' AS k, order_id AS b, product_id AS p FROM user_order_items
           UNION SELECT 'b', booking_id, product_id FROM booking_items),
a AS (SELECT * FROM l WHERE p IN (SELECT id FROM products WHERE is_active)),
c AS (SELECT x.p AS product_id, y.p AS other_id, count(*) AS baskets
      FROM a x JOIN a y ON x.k = y.k AND x.b = y.b AND x.p <> y.p GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, other_id) FROM c
"""

CART_PRICE_AUDIT_SQL = """
WITH l AS (SELECT 'account' AS source, id, user_id AS owner_id, product_id, quantity, price FROM user_cart
           UNION ALL SELECT 'guest', id, session_id, product_id, quantity, price FROM cart_items),
m AS (SELECT product_id, min(price) AS catalog_price FROM product_prices GROUP BY product_id)
SELECT source, id, owner_id, l.product_id, quantity, price, catalog_price,
       ((catalog_price - price) * quantity)::DECIMAL(20, 2)
FROM l JOIN m ON m.product_id = l.product_id WHERE price < catalog_price
"""
