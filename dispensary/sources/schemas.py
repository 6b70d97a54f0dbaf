"""Declared schemas and column defaults of every snapshot and log table."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("id", L), ("slug", S), ("name", S), ("icon", S), ("sort_order", I)),
    "pharmacies": _schema(
        ("id", L), ("slug", S), ("name", S), ("address", S), ("phone", S),
        ("working_hours", S), ("is_active", B),
    ),
    "products": _schema(
        ("id", L), ("slug", S), ("name", S), ("inn", S), ("dosage", S), ("form", S),
        ("icon", S), ("badge_type", S), ("category_id", L), ("description", S),
        ("usage_instructions", S), ("contraindications", S), ("storage_conditions", S),
        ("is_active", B), ("created_at", TS), ("updated_at", TS),
    ),
    "product_prices": _schema(
        ("id", L), ("product_id", L), ("price", MONEY), ("old_price", MONEY), ("updated_at", TS),
    ),
    "pharmacy_stocks": _schema(
        ("id", L), ("product_id", L), ("pharmacy_id", L), ("price", MONEY),
        ("quantity", I), ("last_updated", TS),
    ),
    "users": _schema(
        ("id", L), ("login", S), ("password_hash", S), ("full_name", S), ("phone", S),
        ("email", S), ("role", S), ("is_active", B), ("created_at", TS), ("last_login", TS),
    ),
    "user_sessions": _schema(
        ("id", L), ("user_id", L), ("token", S), ("ip_address", S), ("user_agent", S),
        ("created_at", TS), ("expires_at", TS),
    ),
    "user_cart": _schema(
        ("id", L), ("user_id", L), ("product_id", L), ("quantity", I), ("price", MONEY),
        ("added_at", TS), ("updated_at", TS),
    ),
    "user_orders": _schema(
        ("id", L), ("user_id", L), ("order_number", S), ("pharmacy_id", L), ("status", S),
        ("total_amount", MONEY), ("reserved_until", TS), ("created_at", TS), ("updated_at", TS),
    ),
    "user_order_items": _schema(
        ("id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("price", MONEY),
    ),
    "api_requests": _schema(
        ("request_id", L), ("requested_at", TS), ("logged_at", TS), ("ip_address", S),
        ("user_agent", S), ("body", S), ("password_ok", B), ("new_token", S),
    ),
    "booking_changes": _schema(
        ("booking_id", L), ("order_number", S), ("session_id", L), ("customer_name", S),
        ("customer_phone", S), ("pharmacy_id", L), ("status", S), ("reserved_until", TS),
        ("note", S), ("created_at", TS), ("updated_at", TS), ("change_kind", S),
        ("captured_at", TS),
    ),
    "booking_items": _schema(
        ("id", L), ("booking_id", L), ("product_id", L), ("quantity", I), ("price", MONEY),
    ),
    "cart_items": _schema(
        ("id", L), ("session_id", L), ("product_id", L), ("quantity", I), ("price", MONEY),
        ("added_at", TS), ("updated_at", TS),
    ),
    "cart_events": _schema(
        ("event_id", L), ("occurred_at", TS), ("received_at", TS), ("user_id", L), ("kind", S),
        ("slug", S), ("price", S), ("qty", I), ("session_id", L), ("customer_name", S),
        ("customer_phone", S), ("pharmacy_slug", S),
    ),
}

# Values a column takes when a file lacks it entirely (the DDL defaults);
# every other absent column is NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    "categories": {"sort_order": 0},
    "pharmacies": {"is_active": True},
    "products": {"badge_type": "otc", "is_active": True},
    "pharmacy_stocks": {"quantity": 0},
    "users": {"role": "customer", "is_active": True},
    "user_cart": {"quantity": 1},
    "user_orders": {"status": "new"},
}

# Order in which tables are listed in reports.
TABLE_NAMES: tuple[str, ...] = (
    "categories", "pharmacies", "products", "product_prices", "pharmacy_stocks",
    "users", "user_sessions", "user_cart", "user_orders", "user_order_items",
    "api_requests", "booking_changes",
)

# Value domains of the enumerated columns.
BADGE_TYPES = ("rx", "otc", "sale", "generic")
ORDER_STATUSES = ("new", "confirmed", "ready", "completed", "cancelled", "expired")
ROLES = ("customer", "admin")
