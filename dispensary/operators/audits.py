"""Integrity audits of the snapshots: foreign keys, declared constraints, slug-keyed loads.

Snapshots are dumped table by table from a live database, so references can
dangle and declared rules can be broken.  Each check is an anti-join or a
grouped count; findings of all checks are unioned into one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import ci
from ..sources.schemas import BADGE_TYPES, ORDER_STATUSES, ROLES

# (child table, column, parent table) of every declared reference.
FOREIGN_KEYS = (
    ("products", "category_id", "categories"),
    ("product_prices", "product_id", "products"),
    ("pharmacy_stocks", "product_id", "products"),
    ("pharmacy_stocks", "pharmacy_id", "pharmacies"),
    ("user_sessions", "user_id", "users"),
    ("user_cart", "user_id", "users"),
    ("user_cart", "product_id", "products"),
    ("user_orders", "user_id", "users"),
    ("user_orders", "pharmacy_id", "pharmacies"),
    ("user_order_items", "order_id", "user_orders"),
    ("user_order_items", "product_id", "products"),
)

# Declared unique keys beyond the id: (table, columns, compared under the shop collation).
UNIQUE_KEYS = (
    ("categories", ("slug",), True), ("products", ("slug",), True), ("pharmacies", ("slug",), True),
    ("pharmacy_stocks", ("product_id", "pharmacy_id"), False), ("users", ("login",), True),
    ("user_sessions", ("token",), False), ("user_cart", ("user_id", "product_id"), False),
    ("user_orders", ("order_number",), True),
)

NOT_NULL = {
    "categories": ("slug", "name"), "products": ("slug", "name"),
    "product_prices": ("product_id", "price"), "pharmacies": ("slug", "name", "address"),
    "pharmacy_stocks": ("product_id", "pharmacy_id", "price"),
    "users": ("login", "password_hash"), "user_sessions": ("user_id", "token", "expires_at"),
    "user_cart": ("user_id", "product_id", "quantity", "price"),
    "user_orders": ("user_id", "order_number", "pharmacy_id", "total_amount"),
    "user_order_items": ("order_id", "product_id", "quantity", "price"),
}

ENUMS = (("products", "badge_type", BADGE_TYPES), ("users", "role", ROLES),
         ("user_orders", "status", ORDER_STATUSES))

# Declared maximum lengths, in characters.
LENGTHS = {
    "categories": {"slug": 50, "name": 100, "icon": 10},
    "products": {"slug": 100, "name": 200, "inn": 200, "dosage": 50, "form": 100, "icon": 10,
                 "storage_conditions": 500},
    "pharmacies": {"slug": 100, "name": 200, "address": 300, "phone": 50, "working_hours": 100},
    "users": {"login": 50, "password_hash": 255, "full_name": 100, "phone": 30, "email": 100},
    "user_sessions": {"token": 128, "ip_address": 45, "user_agent": 500},
    "user_orders": {"order_number": 20},
}


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL reference names no existing parent row, one per (row, reference)."""
    out = None
    for child, col, parent in FOREIGN_KEYS:
        ids = tables[parent].select(F.col("id").alias(col)).distinct()
        bad = (tables[child].filter(F.col(col).isNotNull()).join(ids, col, "left_anti")
               .select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                       F.col("id").alias("row_id"), F.col(col).cast("bigint").alias("missing_id")))
        out = bad if out is None else out.unionByName(bad)
    return out


def _finding(df: DataFrame, table: str, rule: str, column: str, detail) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"), detail.cast("string").alias("detail"))


def _row_findings(table: str, df: DataFrame) -> DataFrame:
    """Not-null, enum and length findings of one table in a single scan.

    Each row gets an array of (rule, column, detail) structs for the checks
    it fails; rows failing none are dropped before the array is exploded.
    """
    checks = []
    for c in NOT_NULL.get(table, ()):
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                                                       F.lit(None).cast("string").alias("detail"))))
    for t, c, domain in ENUMS:
        if t == table:
            checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*domain),
                                 F.struct(F.lit("enum").alias("rule"), F.lit(c).alias("column_name"),
                                          F.col(c).cast("string").alias("detail"))))
    for c, n in LENGTHS.get(table, {}).items():
        checks.append(F.when(F.char_length(c) > n, F.struct(F.lit("length").alias("rule"), F.lit(c).alias("column_name"),
                                                          F.char_length(c).cast("string").alias("detail"))))
    if not checks:
        return None
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select("id", failed.alias("_f")).filter(F.size("_f") > 0)
            .select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.explode("_f").alias("f"))
            .select("table_name", "row_id", "f.rule", "f.column_name", "f.detail"))


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row breaking a declared unique, not-null, enum, length or foreign-key rule.

    Columns: table_name, row_id, rule (unique, not_null, enum, length,
    foreign_key), column_name and detail (the offending value or count).
    Row-level rules are checked in one scan per table; unique keys are
    counted per key with a grouped aggregate and the offending rows found by
    joining the repeated keys back.
    """
    parts = []
    for table in NOT_NULL:
        found = _row_findings(table, tables[table])
        if found is not None:
            parts.append(found)
    for table in NOT_NULL:
        t = tables[table]
        rep = t.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        parts.append(_finding(t.join(rep, "id"), table, "unique", "id", F.col("n")))
    for table, cols, collated in UNIQUE_KEYS:
        t = tables[table]
        keys = [ci(c).alias(f"_k{i}") if collated else F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)]
        not_null = [F.col(f"_k{i}").isNotNull() for i in range(len(cols))]
        cond = not_null[0]
        for c in not_null[1:]:
            cond = cond & c
        keyed = t.select("id", *keys).filter(cond)
        rep = keyed.groupBy(*[f"_k{i}" for i in range(len(cols))]).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        parts.append(_finding(keyed.join(rep, [f"_k{i}" for i in range(len(cols))]), table, "unique",
                              ",".join(cols), F.col("n")))
    out = dangling_references(tables).select(
        "table_name", "row_id", F.lit("foreign_key").alias("rule"), "column_name",
        F.col("missing_id").cast("string").alias("detail"))
    for p in parts:
        out = out.unionByName(p)
    return out


def load_by_slug(rows: DataFrame, products: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Swap product and pharmacy slugs for ids; rows whose slug finds nothing are rejected.

    ``rows``: (stock_id, product_slug, pharmacy_slug, quantity, price).  A
    slug resolves under the shop collation to the lowest matching id.
    """
    p = products.groupBy(ci("slug").alias("_pk")).agg(F.min("id").alias("product_id"))
    ph = pharmacies.groupBy(ci("slug").alias("_hk")).agg(F.min("id").alias("pharmacy_id"))
    j = (rows.join(p, ci("product_slug") == F.col("_pk"), "left")
         .join(ph, ci("pharmacy_slug") == F.col("_hk"), "left"))
    reason = (F.when(F.col("product_id").isNull(), "product_not_found")
              .when(F.col("pharmacy_id").isNull(), "pharmacy_not_found"))
    return j.select("stock_id", "product_id", "pharmacy_id", reason.isNull().alias("accepted"),
                    reason.alias("reason"))
