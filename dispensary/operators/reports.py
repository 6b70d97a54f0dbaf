"""Cart and order reports over the account tables.

Lines are always aggregated per order or per user before they meet the
header tables, and per-key rankings use window group limits so that each
task keeps only its top rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ci, comma_money, dot_money, timestamp_text
from ..functions.ordering import HOT_ROWS, global_position, rank_within

# Statuses of orders still in progress.
OPEN_STATUSES = ("new", "confirmed", "ready")


def cart_contents(cart: DataFrame, products: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Each account's server cart lines, oldest first, with product fields and comma price.

    Positions are ranked per user; a user with very many lines is ranked
    across range partitions rather than in one task (``rank_within``).
    """
    p = products.select(F.col("id").alias("product_id"), "slug", "name", "icon", "form")
    lines = cart.join(p, "product_id")
    ranked = rank_within(lines, ["user_id"], [F.col("added_at").asc_nulls_first(), F.col("id")], hot_rows=hot_rows)
    return ranked.select("user_id", F.col("position").cast("int"), "slug", "name", "icon", "form",
                         F.col("quantity").alias("qty"), comma_money("price").alias("price_text"))


def cart_detail(cart: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Cart lines with account and product fields and exact line totals."""
    u = users.select(F.col("id").alias("user_id"), "login", "full_name", "phone")
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                        F.col("form").alias("product_form"), F.col("icon").alias("product_icon"),
                        F.col("slug").alias("product_slug"))
    return (cart.join(u, "user_id").join(p, "product_id")
            .select("user_id", "login", "full_name", "phone", "product_id", "product_name",
                    "product_form", "product_icon", "product_slug", "quantity",
                    F.col("price").alias("unit_price"),
                    (F.col("quantity") * F.col("price")).cast("decimal(20,2)").alias("line_total"),
                    "added_at", "updated_at"))


def cart_summary(cart: DataFrame, users: DataFrame) -> DataFrame:
    """Per user with cart lines: line count, units, exact amount and last change."""
    per_user = cart.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("items_count"),
        F.sum("quantity").cast("bigint").alias("total_qty"),
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(20,2)").alias("total_amount"),
        F.max("updated_at").alias("last_updated"))
    u = users.select(F.col("id").alias("user_id"), "login", "full_name", "phone")
    return per_user.join(u, "user_id").select(
        "user_id", "login", "full_name", "phone", "items_count", "total_qty", "total_amount",
        "last_updated")


def _lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose product exists, with its name."""
    return items.select("order_id", "product_id", "quantity").join(
        products.select(F.col("id").alias("product_id"), "name"), "product_id")


def _qualified_orders(orders: DataFrame, pharmacies: DataFrame, items: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Orders whose pharmacy exists and that have lines, with the pickup address."""
    ph = pharmacies.select(F.col("id").alias("pharmacy_id"), F.col("address").alias("pharmacy_address"))
    with_lines = _lines(items, products).select(F.col("order_id").alias("id"))
    return orders.join(ph, "pharmacy_id").join(with_lines, "id", "left_semi")


def _with_items(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``items`` to orders: ``name × qty уп.`` of every line, joined by ``, ``.

    Names sort under the shop collation, ties by the rendered text.  Only the
    lines of the given orders are rendered.  The lines meet their order on the
    key that they are then grouped by, so they are shuffled once.
    """
    header = orders.select(F.col("id").alias("order_id"), F.struct(*orders.columns).alias("o"))
    text = F.concat(F.col("name"), F.lit(" × "), F.col("quantity").cast("string"), F.lit(" уп."))
    entries = _lines(items, products).join(header, "order_id").groupBy("order_id").agg(
        F.first("o").alias("o"), F.sort_array(F.collect_list(F.struct(ci("name").alias("k"), text.alias("t")))).alias("e"))
    return entries.select("o.*", F.array_join(F.transform("e", lambda e: e["t"]), ", ").alias("items"))


def order_history(orders: DataFrame, pharmacies: DataFrame, items: DataFrame,
                  products: DataFrame, n: int = 50) -> DataFrame:
    """Each user's ``n`` newest orders that have lines, with address and product summary."""
    q = _qualified_orders(orders, pharmacies, items, products)
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    newest = q.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return _with_items(newest, items, products).select(
        "user_id", F.col("position").cast("int"), "order_number", "status",
        "total_amount", "reserved_until", "created_at", "pharmacy_address", "items")


def _customer_orders(orders: DataFrame, users: DataFrame, pharmacies: DataFrame, items: DataFrame,
                     products: DataFrame) -> DataFrame:
    u = users.select(F.col("id").alias("user_id"), "login", "full_name", "phone")
    return _qualified_orders(orders, pharmacies, items, products).join(u, "user_id")


def orders_with_items(orders: DataFrame, users: DataFrame, pharmacies: DataFrame,
                      items: DataFrame, products: DataFrame) -> DataFrame:
    """All orders whose user and pharmacy exist and that have lines, with customer and summary."""
    q = _with_items(_customer_orders(orders, users, pharmacies, items, products), items, products)
    return q.select(F.col("id").alias("order_id"), "order_number", "login", "full_name", "phone",
                    "pharmacy_address", "status", "total_amount", "reserved_until", "items",
                    "created_at")


def _top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Global top ``n`` rows (a distributed take-ordered) with 1-based position."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def admin_orders(orders: DataFrame, users: DataFrame, pharmacies: DataFrame, items: DataFrame,
                 products: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` newest orders with lines, with customer, address and product summary."""
    newest = _top(_customer_orders(orders, users, pharmacies, items, products),
                  [F.col("created_at").desc(), F.col("id").desc()], n)
    return _with_items(newest, items, products).select(
        "position", F.col("id").alias("order_id"), "order_number", "status", "total_amount", "created_at", "login",
        "full_name", "phone", "pharmacy_address", "items")


def recent_orders(orders: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest orders whose user exists, lines or not."""
    u = users.select(F.col("id").alias("user_id"), "login", "full_name", "phone")
    o = orders.join(u, "user_id")
    return _top(o, [F.col("created_at").desc(), F.col("id").desc()], n).select(
        "position", "order_number", "status", "total_amount", "created_at", "login", "full_name", "phone")


def dashboard_counts(products: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """One row: active products, all orders, all users and orders still in progress."""
    parts = (
        products.agg(F.count_if(F.col("is_active")).alias("v")).select(F.lit("products").alias("k"), "v")
        .unionByName(orders.agg(F.count(F.lit(1)).alias("v")).select(F.lit("orders").alias("k"), "v"))
        .unionByName(users.agg(F.count(F.lit(1)).alias("v")).select(F.lit("users").alias("k"), "v"))
        .unionByName(orders.agg(F.count_if(F.col("status").isin(*OPEN_STATUSES)).alias("v"))
                     .select(F.lit("active").alias("k"), "v")))
    return parts.agg(*[F.max(F.when(F.col("k") == k, F.col("v"))).cast("bigint").alias(k)
                       for k in ("products", "orders", "users", "active")])


def admin_dashboard(products: DataFrame, orders: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """The dashboard reply: the four counters and the ``n`` newest orders as a list."""
    recent = recent_orders(orders, users, n)
    entry = F.struct(
        F.col("position"),
        F.struct(F.col("order_number"), F.col("status"),
                 dot_money("total_amount").alias("total_amount"),
                 timestamp_text("created_at").alias("created_at"),
                 F.col("login"), F.col("full_name"), F.col("phone")).alias("o"))
    listed = recent.agg(F.sort_array(F.collect_list(entry)).alias("r")).select(
        F.transform("r", lambda e: e["o"]).alias("recent"), F.lit(1).alias("_one"))
    counts = dashboard_counts(products, orders, users).withColumn("_one", F.lit(1))
    return counts.join(F.broadcast(listed), "_one").select("products", "orders", "users", "active", "recent")


def order_history_documents(history: DataFrame) -> DataFrame:
    """One JSON reply per user: ``{"success": true, "orders": [...]}`` in position order."""
    entry = F.struct(
        F.col("position"),
        F.struct(F.col("order_number"), F.col("status"),
                 dot_money("total_amount").alias("total_amount"),
                 timestamp_text("reserved_until").alias("reserved_until"),
                 timestamp_text("created_at").alias("created_at"),
                 F.col("pharmacy_address"), F.col("items")).alias("o"))
    per_user = history.groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("r"))
    doc = F.to_json(F.struct(F.lit(True).alias("success"),
                             F.transform("r", lambda e: e["o"]).alias("orders")),
                    {"ignoreNullFields": "false"})
    return per_user.select("user_id", doc.alias("doc"))


def order_total_audit(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the exact sum of their lines (0 without lines)."""
    sums = items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(20,2)").alias("lines_total"),
        F.count(F.lit(1)).alias("line_count"))
    o = orders.select(F.col("id").alias("order_id"), "order_number", F.col("total_amount").alias("stored_total"))
    j = o.join(sums, "order_id", "left").select(
        "order_id", "order_number", "stored_total",
        F.coalesce("lines_total", F.lit(0).cast("decimal(20,2)")).alias("lines_total"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
    return (j.filter(F.col("stored_total") != F.col("lines_total"))
            .withColumn("difference", (F.col("stored_total") - F.col("lines_total")).cast("decimal(21,2)")))


def user_list(users: DataFrame) -> DataFrame:
    """All users newest first (NULL created_at last, ties by higher id), without password hashes."""
    ranked = global_position(users.drop("password_hash"),
                             [F.col("created_at").desc_nulls_last(), F.col("id").desc()])
    return ranked.select(F.col("position").cast("bigint"), "id", "login", "full_name", "phone",
                         "email", "role", "is_active", "created_at", "last_login")
