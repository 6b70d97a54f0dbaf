"""The shop's API request log: de-duplication, parsing and typed commands.

Every body is parsed once into a VARIANT; operators read the fields they
need from it with typed accessors, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import integer_part, leading_number
from ..functions.json_fields import json_array, json_string, json_text, parse_object

# The fifteen actions the API dispatches; names are case-sensitive.
ACTIONS = (
    "register", "login", "logout", "cart_get", "cart_sync", "checkout", "orders_get",
    "admin_stats", "admin_products_get", "admin_product_add", "admin_product_update",
    "admin_product_delete", "admin_orders_get", "admin_order_status", "admin_users_get",
)
UNKNOWN_ACTION = "unknown_action"
# Actions that need no signed-in user.
PUBLIC_ACTIONS = ("register", "login", "logout")


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id; rows sharing a request_id are exact copies."""
    return log.dropDuplicates(["request_id"])


def parsed_requests(log: DataFrame) -> DataFrame:
    """Distinct requests with the parsed body ``v`` (NULL unless a JSON object) and ``action``.

    ``action`` is one of the fifteen names, or ``unknown_action`` for bodies
    that are not JSON objects or name anything else.
    """
    # Copies agree in every column, so keys that callers filter on can join the request id here;
    # such filters then run before the shuffle.
    return parse_rows(log).dropDuplicates(["request_id", "action", "is_object"])


def parse_rows(requests: DataFrame) -> DataFrame:
    """``parsed_requests`` for rows already free of repeats.

    Sets the session to accept JSON objects that repeat a key, whose last value counts.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    req = requests.withColumn("v", parse_object(F.col("body")))
    raw = json_string(F.col("v"), "$.action")
    return (req.withColumn("is_object", F.col("v").isNotNull())
            .withColumn("action", F.when(raw.isin(*ACTIONS), raw).otherwise(F.lit(UNKNOWN_ACTION))))


def body_id(v) -> "F.Column":
    """Integer part of the body's ``id``: a number or the leading number of a text; NULL if none."""
    return integer_part(leading_number(json_text(v, "$.id")))


def parse_action_log(log: DataFrame) -> DataFrame:
    """Typed commands, one per distinct request; unknown actions carry no fields."""
    p = parsed_requests(log)
    v = F.col("v")
    known = F.col("action") != UNKNOWN_ACTION

    def field(c):
        return F.when(known, c)

    items = json_array(v, "$.items")
    return p.select(
        "request_id", "requested_at", "action",
        field(json_string(v, "$.token")).alias("token"),
        field(json_string(v, "$.login")).alias("login"),
        field(json_string(v, "$.full_name")).alias("full_name"),
        field(json_string(v, "$.phone")).alias("phone"),
        field(json_string(v, "$.pharmacy_slug")).alias("pharmacy_slug"),
        field(json_string(v, "$.status")).alias("status"),
        field(F.octet_length(json_string(v, "$.password"))).cast("int").alias("password_bytes"),
        field(body_id(v)).alias("target_id"),
        field(F.size(items)).cast("int").alias("item_count"),
    )
