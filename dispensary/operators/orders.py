"""Checkout and order-status jobs over logged requests.

Batches follow the shop's rules for one request at a time, restated per
user: a user's first request naming a valid pharmacy takes the whole cart,
later ones find it empty.  New ids continue from the table's largest id in
request order and are assigned with a range-partitioned global position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import ci, trim_ws
from ..functions.json_fields import json_absent, json_string
from ..functions.ordering import global_position, materialize
from .matching import substring_pairs
from ..sources.action_log import body_id
from ..sources.schemas import ORDER_STATUSES

DEFAULT_PHARMACY_ID = 1
HOLD_HOURS = 3
ORDER_PREFIX = "ORD-"
BOOKING_PREFIX = "BK-"


def padded_number(prefix: str, year: Column, new_id: Column, width: int = 5) -> Column:
    """``prefix``, year, ``-`` and the id zero-padded to at least ``width`` digits, never cut."""
    digits = new_id.cast("string")
    padded = F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))
    return F.concat(F.lit(prefix), year.cast("string"), F.lit("-"), padded)


def assign_order_numbers(new_rows: DataFrame, max_existing_id: int, prefix: str = ORDER_PREFIX) -> DataFrame:
    """Numbers and deadlines of newly inserted orders, as the insert trigger fills them.

    New ids continue after ``max_existing_id`` in (created_at, source_id)
    order.  An empty or NULL number becomes prefix, year of created_at and the
    padded id; a NULL deadline becomes created_at plus three hours.
    """
    ranked = global_position(new_rows, [F.col("created_at"), F.col("source_id")], "new_id",
                             start=max_existing_id + 1)
    number = F.when(F.coalesce(F.col("order_number"), F.lit("")) == "",
                    padded_number(prefix, F.year("created_at"), F.col("new_id"))).otherwise(F.col("order_number"))
    deadline = F.coalesce(F.col("reserved_until"), F.col("created_at") + F.expr(f"INTERVAL {HOLD_HOURS} HOURS"))
    return ranked.select("source_id", F.col("new_id").cast("bigint"), number.alias("order_number"),
                         deadline.alias("reserved_until"))


def resolve_pharmacy(parsed: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Free-text pickup choice to pharmacy: the lowest-id pharmacy whose name occurs in it.

    Pharmacy names are matched with ``substring_pairs`` (broadcast while the
    list is short); requests that match none take the default pickup point.
    """
    req = (parsed.filter(F.col("action") == "checkout")
           .select("request_id", json_string(F.col("v"), "$.pharmacy").alias("text"))
           .filter(F.col("text").isNotNull()))
    names = pharmacies.select(F.col("id").alias("pharmacy_id"), F.col("name").alias("kw"))
    hits = (substring_pairs(req, "text", names, "kw")
            .groupBy("request_id").agg(F.min("pharmacy_id").alias("pharmacy_id")))
    default = pharmacies.filter(F.col("id") == DEFAULT_PHARMACY_ID).select(F.col("slug").alias("_default_slug")).limit(1)
    slugs = pharmacies.select(F.col("id").alias("pharmacy_id"), F.col("slug").alias("pharmacy_slug"))
    out = req.join(hits, "request_id", "left").withColumn("matched", F.col("pharmacy_id").isNotNull())
    out = out.withColumn("pharmacy_id", F.coalesce("pharmacy_id", F.lit(DEFAULT_PHARMACY_ID)).cast("bigint"))
    return out.join(slugs, "pharmacy_id", "left").select("request_id", "pharmacy_id", "pharmacy_slug", "matched")


def validate_contacts(parsed: DataFrame, resolved: DataFrame, users: DataFrame) -> DataFrame:
    """Checkout contact fields: an empty field is filled from the profile, then both are trimmed."""
    v = F.col("v")
    req = (parsed.filter((F.col("action") == "checkout")
                         & (F.variant_get(v, "$.name", "variant").isNotNull()
                            | F.variant_get(v, "$.phone", "variant").isNotNull()))
           .select("request_id",
                   F.coalesce(json_string(v, "$.name"), F.lit("")).alias("name"),
                   F.coalesce(json_string(v, "$.phone"), F.lit("")).alias("phone")))
    u = users.select(F.col("id").alias("user_id"), F.col("full_name").alias("p_name"), F.col("phone").alias("p_phone"))
    j = req.join(resolved.select("request_id", "user_id"), "request_id", "left").join(u, "user_id", "left")

    def fill(field: str, profile: str) -> Column:
        use = (F.col(field) == "") & F.col("user_id").isNotNull() & (F.coalesce(F.col(profile), F.lit("")) != "")
        return trim_ws(F.when(use, F.col(profile)).otherwise(F.col(field)))

    out = j.select("request_id", "user_id", fill("name", "p_name").alias("name"), fill("phone", "p_phone").alias("phone"))
    return out.withColumn("valid", (F.col("name") != "") & (F.col("phone") != ""))


def checkout(parsed: DataFrame, resolved: DataFrame, pharmacies: DataFrame, cart: DataFrame,
             products: DataFrame, max_order_id: int) -> tuple[DataFrame, DataFrame]:
    """Turn each signed-in user's server cart into a new order.  Returns (outcomes, taken lines).

    Per user in request order: an unknown or inactive pharmacy is
    ``pharmacy_not_found``; otherwise an empty cart is ``empty_cart``; a cart
    with a line of a missing product is ``checkout_failed`` (and stays);
    otherwise the first such request is ``ok`` and takes the whole cart.
    """
    default_slug = (pharmacies.filter(F.col("id") == DEFAULT_PHARMACY_ID)
                    .select(F.col("slug").alias("_default_slug")).limit(1).withColumn("_one", F.lit(1)))
    req = (parsed.filter(F.col("action") == "checkout")
           .select("request_id", "requested_at", json_string(F.col("v"), "$.pharmacy_slug").alias("slug"),
                   json_absent(F.col("v"), "$.pharmacy_slug").alias("_absent"))
           .join(resolved.filter(F.col("user_id").isNotNull()).select("request_id", "user_id"), "request_id")
           .withColumn("_one", F.lit(1)).join(F.broadcast(default_slug), "_one", "left")
           .withColumn("slug", F.when(F.col("_absent"), F.col("_default_slug")).otherwise(F.coalesce("slug", F.lit(""))))
           .drop("_one", "_default_slug", "_absent"))
    req = materialize(req)
    active = (pharmacies.filter(F.col("is_active"))
              .groupBy(ci("slug").alias("slug_key")).agg(F.min("id").alias("pharmacy_id")))
    req = req.join(active, ci("slug") == F.col("slug_key"), "left").drop("slug_key")
    lines = cart.join(products.select(F.col("id").alias("product_id"), F.lit(True).alias("_exists")),
                      "product_id", "left")
    state = lines.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_exists").isNull()).alias("n_missing"),
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(20,2)").alias("cart_total"))
    first_ok = (req.filter(F.col("pharmacy_id").isNotNull()).groupBy("user_id")
                .agg(F.min("request_id").alias("_first")))
    j = req.join(state, "user_id", "left").join(first_ok, "user_id", "left")
    outcome = (F.when(F.col("pharmacy_id").isNull(), "pharmacy_not_found")
               .when(F.coalesce(F.col("n_lines"), F.lit(0)) == 0, "empty_cart")
               .when(F.col("n_missing") > 0, "checkout_failed")
               .when(F.col("request_id") == F.col("_first"), "ok")
               .otherwise("empty_cart"))
    j = materialize(j.withColumn("outcome", outcome))
    ok = global_position(j.filter(F.col("outcome") == "ok"), [F.col("request_id")], "order_id",
                         start=max_order_id + 1)
    ok = ok.select("request_id", F.col("order_id").cast("bigint"),
                   padded_number(ORDER_PREFIX, F.year("requested_at"), F.col("order_id")).alias("order_number"),
                   F.col("cart_total").alias("total_amount"), F.col("n_lines").cast("int").alias("line_count"))
    outcomes = j.select("request_id", "user_id", "outcome", "requested_at", "pharmacy_id").join(
        ok, "request_id", "left")
    taken = cart.join(outcomes.filter(F.col("outcome") == "ok").select("user_id", "order_id"), "user_id")
    return outcomes, taken


def status_commands(parsed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every ``admin_order_status`` request with its user, role, target id and status."""
    v = F.col("v")
    cmd = parsed.filter(F.col("action") == "admin_order_status").select(
        "request_id", "requested_at", F.coalesce(body_id(v), F.lit(0)).alias("order_id"),
        json_string(v, "$.status").alias("status"))
    return materialize(cmd.join(resolved.select("request_id", "user_id", "role"), "request_id", "left"))


def status_outcomes(commands: DataFrame) -> DataFrame:
    """Outcome of each status command; ok commands are the last valid one per order."""
    valid = (F.col("role") == "admin") & (F.col("order_id") != 0) & F.col("status").isin(*ORDER_STATUSES)
    c = commands.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    last = (c.filter("_valid").groupBy("order_id").agg(F.max("request_id").alias("_last")))
    j = c.join(last, "order_id", "left")
    outcome = (F.when(F.col("user_id").isNull(), "unauthorized")
               .when(F.coalesce("role", F.lit("")) != "admin", "forbidden")
               .when(F.col("order_id") == 0, "missing_id")
               .when(~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False)), "bad_status")
               .when(F.col("request_id") < F.col("_last"), "superseded")
               .otherwise("ok"))
    return j.select("request_id", F.when(F.col("order_id") != 0, F.col("order_id")).alias("order_id"),
                    outcome.alias("outcome"), "status", "requested_at")


def set_order_status(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The whole orders table with the winning status command applied per order."""
    win = outcomes.filter(F.col("outcome") == "ok").select(
        F.col("order_id").alias("id"), F.col("status").alias("_new"), F.col("request_id"))
    j = orders.join(win, "id", "left")
    return j.select(F.col("id").alias("order_id"), F.coalesce("_new", "status").alias("status"),
                    F.col("request_id").isNotNull().alias("changed"), "request_id")


def applied_orders(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Full user_orders rows after the status commands; a changed status moves updated_at."""
    win = outcomes.filter(F.col("outcome") == "ok").select(
        F.col("order_id").alias("id"), F.col("status").alias("_new"), F.col("requested_at").alias("_at"))
    j = orders.join(win, "id", "left")
    moved = F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("status"))
    return (j.withColumn("updated_at", F.when(moved, F.col("_at")).otherwise(F.col("updated_at")))
            .withColumn("status", F.coalesce("_new", "status")).select(*orders.columns))
