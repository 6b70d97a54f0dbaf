"""Sales, purchasing and service reports, each published to a new run folder.

A further run on the same input writes the same tables again beside the old
ones, and readers take the newest run, so nothing is ever counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordering import materialize
from ..operators import sales as ops
from ..operators.bookings import DEFAULT_AS_OF, booking_snapshot
from ..sources.publish import publish
from ..sources.tables import Tables, load_tables


def _lines(t: Tables) -> DataFrame:
    return ops.reservation_lines(t.user_orders, t.user_order_items, booking_snapshot(t.booking_changes), t.booking_items)


def sales_mart_build(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Monthly sales by channel, pharmacy and category.

    Publishes ``sales`` (the counted lines, split by month), ``set_aside`` (lines with the reference they miss) and
    ``monthly_sales``.
    """
    t = load_tables(spark, location)
    lines = materialize(ops.completed_sales(_lines(t), t.products, t.pharmacies))
    counted = lines.filter(F.col("missing").isNull()).drop("missing")
    return publish(spark, "sales_mart_build", {
        "sales": counted.hint("rebalance", "month"),
        "set_aside": lines.filter(F.col("missing").isNotNull()),
        "monthly_sales": ops.monthly_sales(counted),
    }, out_dir, {"sales": ["month"]})["monthly_sales"]


def restock_plan_build(spark: SparkSession, location: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 28,
                       out_dir: str | None = None) -> DataFrame:
    """Packs of each product that every pharmacy should order; publishes ``order_lists``, one folder per pharmacy."""
    t = load_tables(spark, location)
    plan = ops.restock_plan(_lines(t), t.pharmacy_stocks, t.products, t.pharmacies, as_of, days)
    lists = publish(spark, "restock_plan_build", {"order_lists": plan.hint("rebalance", "pharmacy_id")}, out_dir,
                    {"order_lists": ["pharmacy_id"]})["order_lists"]
    return lists.select(F.col("pharmacy_id").cast("bigint").alias("pharmacy_id"), "product_id", "sold", "reserved", "in_stock", "to_order")


def pickup_times_build(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """How long each pharmacy takes to get guest bookings ready, by month; publishes ``pickup_times``, split by month."""
    changes = load_tables(spark, location).booking_changes
    report = ops.pickup_times(changes, booking_snapshot(changes))
    written = publish(spark, "pickup_times_build", {"pickup_times": report.hint("rebalance", "month")}, out_dir,
                      {"pickup_times": ["month"]})["pickup_times"]
    return written.withColumn("month", F.col("month").cast("date")).select(*report.columns)


# DuckDB statements of the same results, used by the test suite.
_LINES_SQL = """
WITH b AS (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST,
                    captured_at DESC NULLS LAST, reserved_until DESC NULLS LAST, status DESC NULLS LAST,
                    note DESC NULLS LAST) AS rn FROM booking_changes),
l AS (SELECT 'account' AS channel, o.id AS order_id, o.pharmacy_id, status, created_at, product_id, quantity, price
      FROM user_orders o JOIN user_order_items i ON i.order_id = o.id
      UNION ALL
      SELECT 'guest', b.booking_id, b.pharmacy_id, status, created_at, product_id, quantity, price
      FROM b JOIN booking_items i USING (booking_id) WHERE rn = 1)
"""

SALES_MART_SQL = _LINES_SQL + """
SELECT date_trunc('month', l.created_at)::DATE, channel, pharmacy_id, p.category_id, count(DISTINCT order_id),
       sum(quantity)::BIGINT, sum(quantity * l.price)::DECIMAL(20, 2)
FROM l JOIN products p ON p.id = l.product_id
WHERE l.status = 'completed' AND pharmacy_id IN (SELECT id FROM pharmacies)
GROUP BY ALL
"""

RESTOCK_PLAN_SQL = _LINES_SQL + """,
s AS (SELECT pharmacy_id, product_id, sum(quantity) AS q FROM l
      WHERE status = 'completed' AND created_at < TIMESTAMP '2026-07-01' AND created_at >= TIMESTAMP '2026-06-03' GROUP BY ALL),
r AS (SELECT pharmacy_id, product_id, sum(quantity) AS q FROM l WHERE status IN ('new', 'confirmed', 'ready') GROUP BY ALL),
h AS (SELECT pharmacy_id, product_id, sum(quantity) AS q FROM pharmacy_stocks GROUP BY ALL),
k AS (SELECT a.id AS pharmacy_id, p.id AS product_id FROM pharmacies a, products p WHERE a.is_active AND p.is_active)
SELECT k.pharmacy_id, k.product_id, coalesce(s.q, 0)::BIGINT, coalesce(r.q, 0)::BIGINT, coalesce(h.q, 0)::BIGINT,
       (coalesce(s.q, 0) + coalesce(r.q, 0) - coalesce(h.q, 0))::BIGINT AS to_order
FROM k LEFT JOIN s USING (pharmacy_id, product_id) LEFT JOIN r USING (pharmacy_id, product_id) LEFT JOIN h USING (pharmacy_id, product_id)
WHERE coalesce(s.q, 0) + coalesce(r.q, 0) - coalesce(h.q, 0) > 0
"""

PICKUP_TIMES_SQL = """
WITH b AS (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST,
                    captured_at DESC NULLS LAST, reserved_until DESC NULLS LAST, status DESC NULLS LAST,
                    note DESC NULLS LAST) AS rn FROM booking_changes),
r AS (SELECT booking_id, min(updated_at) AS ready_at FROM booking_changes WHERE status = 'ready' GROUP BY booking_id),
w AS (SELECT pharmacy_id, date_trunc('month', created_at)::DATE AS month, status, reserved_until, ready_at,
             floor((epoch_us(ready_at) - epoch_us(created_at)) / 1000000)::BIGINT AS waited
      FROM b LEFT JOIN r USING (booking_id) WHERE rn = 1),
c AS (SELECT *, cume_dist() OVER (PARTITION BY pharmacy_id, month, waited IS NULL ORDER BY waited) AS share FROM w)
SELECT pharmacy_id, month, count(*), count(*) FILTER (status = 'completed'), count(*) FILTER (status = 'cancelled'),
       count(ready_at), count(*) FILTER (ready_at > reserved_until),
       min(waited) FILTER (share >= 0.5), min(waited) FILTER (share >= 0.9)
FROM c GROUP BY ALL
"""
