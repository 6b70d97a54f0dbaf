"""Guest bookings from the change feed: current snapshot, expiry and status log.

The feed holds one row per inserted or updated version of a booking, in
capture order, with late and doubled deliveries.  Versions are ordered by
``updated_at``; every per-booking step is a grouped aggregate or a window
partitioned by booking, so a booking with many versions stays one small group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import ci, comma_money
from ..functions.text import ntz_literal
from ..functions.ordering import HOT_ROWS, global_position, lag_within, materialize
from .orders import BOOKING_PREFIX, HOLD_HOURS, padded_number

# Bookings in these statuses expire when their deadline passes.
EXPIRING = ("new", "confirmed")
# Bookings in these statuses are finished.
FINISHED = ("completed", "cancelled", "expired")
SYSTEM = "system"
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)

BOOKING_COLUMNS = ("order_number", "session_id", "customer_name", "customer_phone", "pharmacy_id",
                   "status", "reserved_until", "note", "created_at", "updated_at")


def version_order() -> list[str]:
    """Fields deciding which of two versions is newer, most significant first."""
    return ["updated_at", "captured_at", "reserved_until", "status", "note"]


def booking_snapshot(changes: DataFrame) -> DataFrame:
    """One row per booking: its latest version and the number of distinct versions.

    Exact repeats count once.  The newest version is the greatest
    (updated_at, captured_at, reserved_until, status, note), NULL smallest;
    the maximum is taken with partial aggregation, so no booking's versions
    are ever gathered in one place.
    """
    distinct = changes.distinct()
    order = version_order()
    rest = [c for c in BOOKING_COLUMNS if c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("v")
    agg = distinct.groupBy("booking_id").agg(latest, F.count(F.lit(1)).alias("versions"))
    return agg.select("booking_id", *[F.col("v." + c).alias(c) for c in BOOKING_COLUMNS], "versions")


def overdue_bookings(snapshot: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """New or confirmed bookings whose deadline is strictly before ``as_of``."""
    return snapshot.filter(F.col("status").isin(*EXPIRING) & (F.col("reserved_until") < ntz_literal(as_of))).select(
        "booking_id", "order_number", "customer_name", "customer_phone", "reserved_until")


def _overdue(as_of: dt.datetime) -> Column:
    return F.coalesce(F.col("status").isin(*EXPIRING) & (F.col("reserved_until") < ntz_literal(as_of)), F.lit(False))


def expire_bookings(snapshot: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The whole bookings table after the expiry sweep at ``as_of`` (all columns kept)."""
    hit = _overdue(as_of)
    return snapshot.select(
        "booking_id",
        *[F.when(hit, F.lit("expired")).otherwise(F.col(c)).alias(c) if c == "status"
          else F.when(hit, ntz_literal(as_of)).otherwise(F.col(c)).alias(c) if c == "updated_at"
          else F.col(c) for c in BOOKING_COLUMNS if c in snapshot.columns],
        *[c for c in snapshot.columns if c not in BOOKING_COLUMNS and c != "booking_id"],
        hit.alias("expired"))


def with_feed_version(snapshot: DataFrame) -> DataFrame:
    """The snapshot with ``version_at`` and ``version``, which tell the feed's version of a booking from others."""
    return snapshot.withColumn("version_at", F.col("updated_at")).withColumn(
        "version", F.xxhash64("updated_at", "reserved_until", "status", "note"))


def resume_bookings(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The stored bookings table with the feed's newer versions and new bookings.

    Both sides carry the columns of ``with_feed_version``.  A booking changed
    since by a sweep stays so until the feed has another version that is not older.
    """
    start = ntz_literal(dt.datetime(1, 1, 1))
    seen = stored.select("booking_id", F.col("version").alias("_version"), F.col("version_at").alias("_at"))
    fresh = snapshot.join(seen, "booking_id", "left").filter(
        F.col("_version").isNull() | ((F.col("version") != F.col("_version"))
                                      & (F.coalesce("version_at", start) >= F.coalesce("_at", start)))).drop("_version", "_at")
    return stored.join(fresh.select("booking_id"), "booking_id", "left_anti").unionByName(fresh)


def sweep_log(snapshot: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Status-log entries of a sweep: one per booking it expires now."""
    return snapshot.filter(_overdue(as_of)).select(
        "booking_id", ntz_literal(as_of).alias("changed_at"),
        F.col("status").alias("old_status"), F.lit("expired").alias("new_status"),
        F.lit(SYSTEM).alias("changed_by"))


def booking_status_changes(changes: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """One log entry per version whose status differs from the booking's previous version.

    The previous version comes from ``lag_within``, which splits a booking
    with very many versions across range partitions.
    """
    distinct = changes.distinct()
    order = [F.col(c).asc_nulls_first() for c in version_order()]
    prev = lag_within(distinct.select("booking_id", *version_order()), ["booking_id"], order, "status",
                      "old_status", hot_rows=hot_rows)
    return prev.filter(F.col("old_status").isNotNull() & F.col("status").isNotNull()
                       & (F.col("old_status") != F.col("status"))).select(
        "booking_id", F.col("updated_at").alias("changed_at"), "old_status",
        F.col("status").alias("new_status"), F.lit(SYSTEM).alias("changed_by"))


def booking_lines_summary(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per booking: ``name × qty уп. — price руб.`` entries joined by ``; `` and the total."""
    p = products.select(F.col("id").alias("product_id"), "name")
    lines = items.join(p, "product_id")
    text = F.concat(F.col("name"), F.lit(" × "), F.col("quantity").cast("string"), F.lit(" уп. — "),
                    comma_money("price"), F.lit(" руб."))
    return lines.groupBy("booking_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(ci("name").alias("k"), text.alias("t")))),
                                 lambda e: e["t"]), "; ").alias("items"),
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(20,2)").alias("total"),
        F.count(F.lit(1)).alias("line_count"))


def active_bookings(snapshot: DataFrame, items: DataFrame, pharmacies: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Bookings not completed, cancelled or expired, with address, priced summary and total.

    An overdue booking stays listed until a sweep expires it.  Bookings
    without lines of known products are left out: there is nothing to hand over.
    """
    ph = pharmacies.select(F.col("id").alias("pharmacy_id"), F.col("address").alias("pharmacy_address"),
                           F.col("name").alias("pharmacy_name"))
    live = snapshot.filter(~F.coalesce(F.col("status").isin(*FINISHED), F.lit(False)))
    summ = booking_lines_summary(items, products)
    j = live.join(ph, "pharmacy_id").join(summ, "booking_id")
    return j.select("booking_id", "order_number", "customer_name", "customer_phone", "status",
                    "reserved_until", "pharmacy_name", "pharmacy_address",
                    "items", "total", "line_count", "created_at")


def create_bookings(requests: DataFrame, pharmacies: DataFrame, cart_lines: DataFrame, max_booking_id: int) -> DataFrame:
    """Outcome of every guest reservation, with the new booking of those that succeed.

    ``requests``: (request_id, session_id, customer_name, customer_phone, pharmacy_slug, requested_at).  Checks in
    order: a guest session is known, the slug names an active pharmacy, the session's cart has lines, both contacts are
    given (blank ones count as given).  A session's first request that passes takes the cart, so later ones find it empty.
    Booking ids continue after ``max_booking_id`` in request order; the packs are held for three hours.
    """
    active = pharmacies.filter("is_active").groupBy(ci("slug").alias("slug_key")).agg(F.min("id").alias("pharmacy_id"))
    lines = cart_lines.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("int").alias("line_count"), F.sum(F.col("quantity") * F.col("price")).cast("decimal(20,2)").alias("total_amount"))
    checked = (requests.withColumn("slug_key", ci("pharmacy_slug")).join(active, "slug_key", "left").join(lines, "session_id", "left")
               .withColumn("failed", F.when(F.col("session_id").isNull(), "session_not_found")
                           .when(F.col("pharmacy_id").isNull(), "pharmacy_not_found").when(F.col("line_count").isNull(), "empty_cart")
                           .when(F.col("customer_name").isNull() | F.col("customer_phone").isNull(), "missing_contacts")).drop("slug_key"))
    checked = materialize(checked)
    first = checked.filter(F.col("failed").isNull()).groupBy("session_id").agg(F.min("request_id").alias("taken_by"))
    made = global_position(first, [F.col("taken_by")], "booking_id", start=max_booking_id + 1)
    ok = F.coalesce(F.col("request_id") == F.col("taken_by"), F.lit(False))
    emptied = (F.col("request_id") > F.col("taken_by")) & (F.col("failed").isNull() | (F.col("failed") == "missing_contacts"))
    return checked.join(made, "session_id", "left").select(
        "request_id", "session_id", "customer_name", "customer_phone", "pharmacy_id", "requested_at",
        F.when(ok, "ok").when(emptied, "empty_cart").otherwise(F.col("failed")).alias("outcome"),
        F.when(ok, F.col("booking_id")).cast("bigint").alias("booking_id"),
        F.when(ok, padded_number(BOOKING_PREFIX, F.year("requested_at"), F.col("booking_id"))).alias("order_number"),
        F.when(ok, F.col("requested_at") + F.expr(f"INTERVAL {HOLD_HOURS} HOURS")).alias("reserved_until"),
        F.when(ok, F.col("total_amount")).alias("total_amount"), F.when(ok, F.col("line_count")).alias("line_count"))


def booked_tables(outcomes: DataFrame, bookings: DataFrame, booking_items: DataFrame, cart_lines: DataFrame, max_item_id: int) -> dict[str, DataFrame]:
    """The tables after successful reservations: bookings, their lines moved out of the guest carts, and the guests' contacts."""
    ok = outcomes.filter(F.col("outcome") == "ok")
    new = ok.select("booking_id", "order_number", "session_id", "customer_name", "customer_phone", "pharmacy_id", F.lit("new").alias("status"),
                    "reserved_until", F.lit(None).cast("string").alias("note"), F.col("requested_at").alias("created_at"),
                    F.col("requested_at").alias("updated_at"), F.lit(1).cast("bigint").alias("versions"))
    taken = cart_lines.withColumnRenamed("id", "line_id").join(ok.select("session_id", "booking_id"), "session_id")
    moved = global_position(taken.select("booking_id", "line_id", "product_id", "quantity", "price"),
                            [F.col("booking_id"), F.col("line_id")], "id", start=max_item_id + 1)
    return {"bookings": bookings.unionByName(new),
            "booking_items": booking_items.unionByName(moved.select(F.col("id").cast("bigint").alias("id"), *booking_items.columns[1:])),
            "cart_items": cart_lines.join(ok.select("session_id"), "session_id", "left_anti").select(*cart_lines.columns),
            "guest_contacts": ok.select("session_id", "customer_name", "customer_phone")}
