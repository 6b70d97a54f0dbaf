"""Loading and integrity audits, runnable over a folder of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audits as ops
from ..sources.tables import load_tables as load_bundle
from ..sources.tables import table_row_counts

SNAPSHOTS = ("categories", "pharmacies", "products", "product_prices", "pharmacy_stocks", "users",
             "user_sessions", "user_cart", "user_orders", "user_order_items")


def load_tables(spark: SparkSession, location: str) -> DataFrame:
    """Typed load of all twelve tables, reporting rows read per table."""
    return table_row_counts(load_bundle(spark, location))


def dangling_references(spark: SparkSession, location: str) -> DataFrame:
    """Rows whose reference points at no existing parent row."""
    t = load_bundle(spark, location)
    return ops.dangling_references({n: t[n] for n in SNAPSHOTS})


def audit_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Rows breaking a declared unique, not-null, enum, length or foreign-key rule."""
    t = load_bundle(spark, location)
    return ops.audit_constraints({n: t[n] for n in SNAPSHOTS})



DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{child}', '{col}', c.id, c.{col} FROM {child} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{col})"
    for child, col, parent in ops.FOREIGN_KEYS)

LOAD_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}', count(*)::BIGINT FROM {n}"
    for n in ("categories", "pharmacies", "products", "product_prices", "pharmacy_stocks", "users",
              "user_sessions", "user_cart", "user_orders", "user_order_items", "api_requests", "booking_changes"))
