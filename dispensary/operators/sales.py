"""What the shop sold, what its pharmacies should order, and how fast they serve guests.

Account orders and guest bookings are read as one kind of sale.  ``bookings``
always holds one current row per booking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ntz_literal
from .reports import OPEN_STATUSES

SOLD = "completed"


def reservation_lines(orders: DataFrame, order_items: DataFrame, bookings: DataFrame, booking_items: DataFrame) -> DataFrame:
    """Lines of orders and bookings with their header's fields, which are NULL where the header is missing."""
    def lines(channel: str, headers: DataFrame, key: str, items: DataFrame, item_key: str) -> DataFrame:
        header = headers.select(F.col(key).alias("order_id"), "pharmacy_id", "status", "created_at", F.lit(True).alias("has_order"))
        return items.select(F.lit(channel).alias("channel"), F.col("id").alias("line_id"), F.col(item_key).alias("order_id"),
                            "product_id", "quantity", "price").join(header, "order_id", "left")

    return lines("account", orders, "id", order_items, "order_id").unionByName(
        lines("guest", bookings, "booking_id", booking_items, "booking_id"))


def completed_sales(lines: DataFrame, products: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Lines of completed sales with month and category; ``missing`` names the first reference that leads nowhere.

    A line without its order or booking is kept as well, since nobody can tell whether it was sold.
    """
    product = products.select(F.col("id").alias("product_id"), "category_id", F.lit(True).alias("has_product"))
    pharmacy = pharmacies.select(F.col("id").alias("pharmacy_id"), F.lit(True).alias("has_pharmacy"))
    sold = lines.filter((F.col("status") == SOLD) | F.col("has_order").isNull())
    missing = (F.when(F.col("has_order").isNull(), F.when(F.col("channel") == "guest", "booking").otherwise("order"))
               .when(F.col("has_product").isNull(), "product").when(F.col("has_pharmacy").isNull(), "pharmacy"))
    return sold.join(product, "product_id", "left").join(pharmacy, "pharmacy_id", "left").select(
        "channel", "line_id", "order_id", "pharmacy_id", "product_id", "category_id", "created_at", "quantity", "price",
        F.trunc("created_at", "month").alias("month"), missing.alias("missing"))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Orders, packs and revenue per month, channel, pharmacy and category."""
    return sales.groupBy("month", "channel", "pharmacy_id", "category_id").agg(
        F.count_distinct("order_id").alias("order_count"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(20,2)").alias("revenue"))


def restock_plan(lines: DataFrame, stocks: DataFrame, products: DataFrame, pharmacies: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Packs each active pharmacy should order of each active product.

    The order serves all open reservations and then as many sales as in the last ``days`` before ``as_of``.
    Sales, reservations and stock are added up in one grouping.
    """
    recent = (F.col("created_at") < ntz_literal(as_of)) & (F.col("created_at") >= ntz_literal(as_of - dt.timedelta(days=days)))
    packs = lines.select(
        "pharmacy_id", "product_id", F.when((F.col("status") == SOLD) & recent, F.col("quantity")).alias("sold"),
        F.when(F.col("status").isin(*OPEN_STATUSES), F.col("quantity")).alias("reserved"), F.lit(None).cast("int").alias("in_stock"))
    held = stocks.select("pharmacy_id", "product_id", F.lit(None).cast("int").alias("sold"),
                         F.lit(None).cast("int").alias("reserved"), F.col("quantity").alias("in_stock"))
    total = packs.unionByName(held).groupBy("pharmacy_id", "product_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("sold", "reserved", "in_stock")])
    plan = total.withColumn("to_order", F.col("sold") + F.col("reserved") - F.col("in_stock")).filter("to_order > 0")
    return (plan.join(products.filter("is_active").select(F.col("id").alias("product_id")), "product_id", "left_semi")
            .join(pharmacies.filter("is_active").select(F.col("id").alias("pharmacy_id")), "pharmacy_id", "left_semi"))


def pickup_times(changes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per pharmacy and month: how many bookings were made, completed, cancelled and readied, and how long that took.

    A booking became ready with its earliest version of that status, whatever came later.  The median and the 90th
    percentile are waiting times that occurred, in whole seconds.
    """
    ready = changes.filter(F.col("status") == "ready").groupBy("booking_id").agg(F.min("updated_at").alias("ready_at"))
    waited = F.floor(F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("ready_at")) / 1_000_000)
    served = bookings.join(ready, "booking_id", "left").withColumn("month", F.trunc("created_at", "month")).withColumn("waited", waited)
    return served.groupBy("pharmacy_id", "month").agg(
        F.count("*").alias("bookings"), F.count_if(F.col("status") == SOLD).alias("completed"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled"), F.count("ready_at").alias("ready"),
        F.count_if(F.col("ready_at") > F.col("reserved_until")).alias("ready_late"),
        *[F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY waited)").cast("bigint").alias(name)
          for share, name in ((0.5, "median_seconds"), (0.9, "p90_seconds"))])
