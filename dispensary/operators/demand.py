"""What customers ask for against what the shop holds and charges.

Orders, guest bookings and carts never check the stock or the catalog price
when they are made; these audits and counts do it afterwards for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .reports import OPEN_STATUSES


def reservation_shortfall(orders: DataFrame, order_items: DataFrame, bookings: DataFrame, booking_items: DataFrame,
                          stocks: DataFrame) -> DataFrame:
    """Packs promised by open orders and bookings against the stock, per pharmacy and product.

    ``bookings`` holds one current row per booking.  Overdue reservations
    count until they are marked expired.  Pairs without a shortfall are listed
    too.  A pharmacy's lines are summed before they meet the stock table.
    """
    def promised(headers: DataFrame, key: str, lines: DataFrame, line_key: str, name: str) -> DataFrame:
        still_open = headers.filter(F.col("status").isin(*OPEN_STATUSES)).select(F.col(key).alias(line_key), "pharmacy_id")
        return lines.join(still_open, line_key).select("pharmacy_id", "product_id", F.lit(name).alias("kind"), "quantity")

    lines = (promised(orders, "id", order_items, "order_id", "ordered")
             .unionByName(promised(bookings, "booking_id", booking_items, "booking_id", "booked")))
    wanted = lines.groupBy("pharmacy_id", "product_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("quantity"))), F.lit(0)).cast("bigint").alias(kind)
        for kind in ("ordered", "booked")])
    held = stocks.groupBy("pharmacy_id", "product_id").agg(F.sum("quantity").alias("held"))
    in_stock = F.coalesce("held", F.lit(0)).cast("bigint")
    return wanted.join(held, ["pharmacy_id", "product_id"], "left").select(
        "pharmacy_id", "product_id", "ordered", "booked", in_stock.alias("in_stock"),
        F.greatest(F.col("ordered") + F.col("booked") - in_stock, F.lit(0)).cast("bigint").alias("shortfall"))


def bought_together(products: DataFrame, order_items: DataFrame, booking_items: DataFrame) -> DataFrame:
    """How many orders and bookings hold both of two active products, ranked per product.

    Each pair is counted once, lower id first, and mirrored after the count.
    One product's ranking holds at most one row per other product.
    """
    lines = (order_items.select(F.lit("order").alias("kind"), F.col("order_id").alias("basket"), "product_id")
             .unionByName(booking_items.select(F.lit("booking").alias("kind"), F.col("booking_id").alias("basket"), "product_id")))
    active = products.filter("is_active").select(F.col("id").alias("product_id"))
    held = lines.join(active, "product_id", "left_semi").distinct()
    pairs = (held.join(held.withColumnRenamed("product_id", "other_id"), ["kind", "basket"])
             .filter("product_id < other_id").groupBy("product_id", "other_id").agg(F.count("*").alias("baskets")))
    both = pairs.select(F.explode(F.array(F.struct("product_id", "other_id", "baskets"),
                                          F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"),
                                                   "baskets"))).alias("pair")).select("pair.*")
    by_demand = Window.partitionBy("product_id").orderBy(F.desc("baskets"), "other_id")
    return both.withColumn("position", F.row_number().over(by_demand).cast("bigint"))


def cart_price_audit(user_cart: DataFrame, guest_cart: DataFrame, prices: DataFrame) -> DataFrame:
    """Cart lines priced below the product's lowest catalog price, with the exact loss."""
    def lines(cart: DataFrame, source: str, owner: str) -> DataFrame:
        return cart.select(F.lit(source).alias("source"), F.col("id").alias("line_id"), F.col(owner).alias("owner_id"),
                           "product_id", "quantity", "price")

    lowest = prices.groupBy("product_id").agg(F.min("price").alias("catalog_price"))
    carts = lines(user_cart, "account", "user_id").unionByName(lines(guest_cart, "guest", "session_id"))
    return carts.join(lowest, "product_id").filter("price < catalog_price").select(
        "source", "line_id", "owner_id", "product_id", "quantity", "price", "catalog_price",
        ((F.col("catalog_price") - F.col("price")) * F.col("quantity")).cast("decimal(20,2)").alias("loss"))
