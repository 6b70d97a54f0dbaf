"""Cart jobs over logged ``cart_sync`` uploads: totals, server-cart sync and merge.

Item lists stay arrays and are evaluated with higher-order functions
(``transform``, ``filter``, ``aggregate``) where a per-request answer is
needed; they are exploded only where items meet the product table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ci, integer_part, leading_number, plural_units, trim_ws
from ..functions.json_fields import json_array, json_is_number, json_string, json_text
from ..functions.ordering import materialize

PRICE_SCALE = 10


def uploads(parsed: DataFrame) -> DataFrame:
    """Distinct ``cart_sync`` requests with their item list (NULL when missing or not a list)."""
    return parsed.filter(F.col("action") == "cart_sync").select(
        "request_id", "requested_at", "logged_at", json_array(F.col("v"), "$.items").alias("items"))


def _first_comma_to_dot(c: Column) -> Column:
    return F.regexp_replace(c, r"^([^,]*),", "$1.")


def cart_totals(parsed: DataFrame) -> DataFrame:
    """Lines, invalid lines, units, amount and unit word of each uploaded cart list."""
    up = uploads(parsed).filter(F.col("items").isNotNull())

    def item(e: Column) -> Column:
        price = leading_number(_first_comma_to_dot(json_text(e, "$.price")), PRICE_SCALE)
        qty = integer_part(leading_number(json_text(e, "$.qty")))
        return F.struct(price.alias("p"), qty.alias("q"))

    # Successive projections keep each array a column of its own, so the item
    # parsing runs once per request however often its result is used.
    steps = up.select("request_id", F.size("items").alias("_lines"),
                      F.transform("items", item).alias("_parsed"))
    steps = steps.select("request_id", "_lines", F.filter("_parsed", lambda x: x["p"].isNotNull() & x["q"].isNotNull())
                         .alias("_valid"))
    steps = steps.select(
        "request_id", "_lines", F.size("_valid").alias("_n_valid"),
        F.aggregate("_valid", F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, x["q"])).alias("units"),
        F.aggregate("_valid", F.lit(0).cast("decimal(38,10)"),
                    lambda acc, x: F.try_add(acc, F.try_multiply(x["p"], x["q"])).try_cast("decimal(38,10)")).alias("_total"))
    return steps.select(
        "request_id", F.col("_lines").cast("int").alias("lines"),
        (F.col("_lines") - F.col("_n_valid")).cast("int").alias("invalid_lines"),
        "units", F.round("_total", 2).try_cast("decimal(20,2)").alias("total"), plural_units("units").alias("label"))


def sync_items(up: DataFrame) -> DataFrame:
    """Uploaded items, one row each with position, normalised slug, quantity and price.

    Quantity is at least 1 (1 when absent); price is the leading number with
    commas read as dots, rounded to cents (0 when unreadable).
    """
    ex = up.select("request_id", "user_id", F.posexplode("items").alias("pos", "e"))
    e = F.col("e")
    qty_num = integer_part(leading_number(json_text(e, "$.qty")))
    qty = F.when(F.variant_get(e, "$.qty", "variant").isNull(), F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.coalesce(qty_num, F.lit(0))))
    price = F.coalesce(
        F.round(leading_number(F.regexp_replace(json_text(e, "$.price"), ",", "."), PRICE_SCALE), 2),
        F.lit(0))
    return ex.select("request_id", "user_id", "pos",
                     trim_ws(json_string(e, "$.slug")).alias("slug"),
                     qty.try_cast("int").alias("quantity"), price.try_cast("decimal(10,2)").alias("price"))


def products_by_slug(products: DataFrame) -> DataFrame:
    """Product id per slug under the shop collation (lowest id when slugs collide)."""
    return products.groupBy(ci("slug").alias("slug_key")).agg(F.min("id").alias("product_id"))


def valid_sync_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items that survive the sync rules, one per (request, product), the last valid item winning."""
    good = items.filter((F.coalesce(F.col("slug"), F.lit("")) != "") & (F.col("price") > 0) & F.col("quantity").isNotNull())
    matched = good.join(products_by_slug(products), ci("slug") == F.col("slug_key"))
    return (matched.groupBy("request_id", "user_id", "product_id")
            .agg(F.max_by(F.struct("quantity", "price"), "pos").alias("last"))
            .select("request_id", "user_id", "product_id", "last.quantity", "last.price"))


def latest_uploads(up: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per signed-in user, the upload with the highest request id."""
    auth = materialize(up.join(resolved.filter(F.col("user_id").isNotNull()).select("request_id", "user_id"),
                               "request_id"))
    last = auth.groupBy("user_id").agg(F.max("request_id").alias("request_id"))
    return auth.join(last, ["user_id", "request_id"])


def cart_sync(cart: DataFrame, applied: DataFrame, products: DataFrame) -> DataFrame:
    """The whole new server cart after applying one upload per user.

    ``applied`` holds (request_id, user_id, items) of each user's applied
    upload.  Those users' carts are replaced by the upload's valid lines; a
    missing or empty list clears them.  Other carts stay, with NULL request_id.
    """
    new_lines = valid_sync_lines(sync_items(applied), products)
    kept = cart.join(applied.select("user_id"), "user_id", "left_anti").select(
        "user_id", "product_id", "quantity", "price", F.lit(None).cast("bigint").alias("request_id"))
    return kept.unionByName(new_lines.select("user_id", "product_id", "quantity", "price", "request_id"))


def sync_outcomes(up: DataFrame, resolved: DataFrame, products: DataFrame) -> DataFrame:
    """Per upload: user, outcome (unauthorized, superseded, applied), items sent and kept."""
    with_user = materialize(up.join(resolved.select("request_id", "user_id"), "request_id", "left"))
    last = (with_user.filter(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.max("request_id").alias("_last")))
    kept = (valid_sync_lines(sync_items(with_user.filter(F.col("items").isNotNull())), products)
            .groupBy("request_id").agg(F.count(F.lit(1)).alias("items_kept")))
    j = with_user.join(last, "user_id", "left").join(kept, "request_id", "left")
    outcome = (F.when(F.col("user_id").isNull(), "unauthorized")
               .when(F.col("request_id") < F.col("_last"), "superseded").otherwise("applied"))
    return j.select("request_id", "user_id", outcome.alias("outcome"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("items_sent"),
                    F.coalesce("items_kept", F.lit(0)).cast("int").alias("items_kept"))


def _number_or_numeric_text(e: Column, path: str) -> Column:
    """A JSON number, or a text holding a number, as double; NULL otherwise."""
    text = json_string(e, path)
    return F.when(json_is_number(e, path), F.try_variant_get(e, path, "double")).otherwise(
        trim_ws(text).try_cast("double"))


def cart_merge(server: DataFrame, applied: DataFrame) -> DataFrame:
    """Merge each user's server cart with the browser cart of their applied upload.

    ``server`` holds cart_contents rows (user_id, position, slug, qty,
    price_text).  With no server rows the local list is the result as is.
    Otherwise server lines come first; a local item whose slug equals (exactly)
    a line already in the list raises that line's quantity to the larger one,
    and other items are appended in list order, repeated slugs merging into
    the first.  A NULL quantity never wins.
    """
    local = applied.select("user_id", F.posexplode("items").alias("pos", "e")).select(
        "user_id", "pos", json_string(F.col("e"), "$.slug").alias("slug"),
        _number_or_numeric_text(F.col("e"), "$.qty").alias("qty"),
        json_text(F.col("e"), "$.price").alias("price_text"))
    srv = server.join(applied.select("user_id"), "user_id", "left_semi")
    has_server = srv.select("user_id").distinct().withColumn("_has", F.lit(True))
    local = local.join(has_server, "user_id", "left")

    # Users without server lines: the local list unchanged.
    plain = local.filter(F.col("_has").isNull()).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("position"), "slug", "qty", "price_text",
        F.lit("local").alias("origin"))

    merging = local.filter(F.col("_has"))
    by_slug = merging.groupBy("user_id", "slug").agg(
        F.min("pos").alias("first_pos"), F.max("qty").alias("local_qty"),
        F.min_by("price_text", "pos").alias("local_price"))
    s = srv.select("user_id", "position", "slug", F.col("qty").cast("double").alias("server_qty"),
                   "price_text")
    on_server = s.join(by_slug, ["user_id", "slug"], "left").select(
        "user_id", F.col("position").cast("int"), "slug",
        F.greatest("server_qty", "local_qty").alias("qty"), "price_text", F.lit("server").alias("origin"))
    fresh = by_slug.join(s.select("user_id", "slug"), ["user_id", "slug"], "left_anti")
    n_server = s.groupBy("user_id").agg(F.max("position").alias("_n"))
    w = Window.partitionBy("user_id").orderBy("first_pos")
    appended = fresh.join(n_server, "user_id").select(
        "user_id", (F.col("_n") + F.row_number().over(w)).cast("int").alias("position"), "slug",
        F.col("local_qty").alias("qty"), F.col("local_price").alias("price_text"),
        F.lit("local").alias("origin"))
    return plain.unionByName(on_server).unionByName(appended)
