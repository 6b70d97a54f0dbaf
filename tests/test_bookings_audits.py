"""Booking, audit and loading jobs against their DuckDB statements and hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dispensary.operators import bookings as bops
from dispensary.plans import audits, bookings
from dispensary.sources.publish import read_published
from dispensary.sources.schemas import SCHEMAS

from .conftest import assert_same_rows

CHECKED = [
    (bookings, "booking_snapshot", bookings.BOOKING_SNAPSHOT_SQL),
    (bookings, "overdue_bookings", bookings.OVERDUE_BOOKINGS_SQL),
    (bookings, "expire_bookings", bookings.EXPIRE_BOOKINGS_SQL),
    (bookings, "booking_status_changes", bookings.BOOKING_STATUS_CHANGES_SQL),
    (audits, "dangling_references", audits.DANGLING_REFERENCES_SQL),
    (audits, "load_tables", audits.LOAD_TABLES_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CHECKED, ids=[c[1] for c in CHECKED])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, mod, name, sql, which):
    where = small_dir if which == "small" else odd_dir
    assert_same_rows(getattr(mod, name)(spark, where), where, sql)


def test_sweep_appends_once(spark, small_dir, tmp_path):
    out = str(tmp_path / "sweep")
    first = bookings.booking_expiry_sweep(spark, small_dir, out_dir=out)
    assert_same_rows(first, small_dir, bookings.BOOKING_EXPIRY_SWEEP_SQL)
    snap = bookings.booking_snapshot(spark, small_dir)
    swept = bops.expire_bookings(snap, bops.DEFAULT_AS_OF).drop("expired")
    assert bops.sweep_log(swept, bops.DEFAULT_AS_OF).count() == 0
    assert bookings.booking_expiry_sweep(spark, small_dir, out_dir=out).count() == 0
    assert read_published(spark, out, "bookings").count() == snap.count()
    assert_same_rows(read_published(spark, out, "status_log"), small_dir, bookings.BOOKING_EXPIRY_SWEEP_SQL)


def _change(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["booking_changes"])


def test_expiry_boundaries(spark):
    # Made-up booking versions for the test.
    t0 = dt.datetime(2026, 1, 1, 12)
    rows = [
        (1, "BK-1", None, "a", "1", 1, "new", t0, None, t0, t0, "insert", t0),          # deadline == as_of
        (2, "BK-2", None, "a", "1", 1, "ready", t0 - dt.timedelta(hours=1), None, t0, t0, "insert", t0),
        (3, "BK-3", None, "a", "1", 1, "confirmed", t0 - dt.timedelta(seconds=1), None, t0, t0, "insert", t0),
        (4, "BK-4", None, "a", "1", 1, "new", None, None, t0, t0, "insert", t0),
    ]
    snap = bops.booking_snapshot(_change(spark, rows))
    got = {r.booking_id: r.expired for r in bops.expire_bookings(snap, t0).collect()}
    assert got == {1: False, 2: False, 3: True, 4: False}


def test_status_log_ignores_note_only_updates_and_late_capture(spark):
    # Made-up booking versions for the test.
    t = [dt.datetime(2026, 1, 1, h) for h in range(6)]
    rows = [
        (1, "BK-1", None, "a", "1", 1, "new", t[3], None, t[0], t[0], "insert", t[0]),
        (1, "BK-1", None, "a", "1", 1, "new", t[3], "note", t[0], t[1], "update", t[1]),
        (1, "BK-1", None, "a", "1", 1, "ready", t[3], "note", t[0], t[3], "update", t[5]),  # captured late
        (1, "BK-1", None, "a", "1", 1, "confirmed", t[3], "note", t[0], t[2], "update", t[2]),
        (1, "BK-1", None, "a", "1", 1, "confirmed", t[3], "note", t[0], t[2], "update", t[2]),  # delivered twice
    ]
    got = [(r.changed_at, r.old_status, r.new_status)
           for r in bops.booking_status_changes(_change(spark, rows)).orderBy("changed_at").collect()]
    assert got == [(t[2], "new", "confirmed"), (t[3], "confirmed", "ready")]
    snap = bops.booking_snapshot(_change(spark, rows)).first()
    assert snap.status == "ready" and snap.versions == 4


def test_audit_finds_each_kind_of_violation(spark):
    # Made-up product rows, some deliberately broken, for the test.
    from dispensary.operators import audits as aops
    ts = dt.datetime(2026, 1, 1)
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in
             ("categories", "pharmacies", "product_prices", "pharmacy_stocks", "users", "user_sessions",
              "user_cart", "user_orders", "user_order_items")}
    products = spark.createDataFrame([
        (1, "a", "A", None, None, None, None, "otc", None, None, None, None, None, True, ts, ts),
        (2, "A ", "B", None, None, None, None, "weird", 5, None, None, None, None, True, ts, ts),
        (3, None, "x" * 201, None, None, None, None, "rx", None, None, None, None, None, True, ts, ts),
        (3, "c", "C", None, None, None, None, "rx", None, None, None, None, None, True, ts, ts),
    ], SCHEMAS["products"])
    rows = {(r.row_id, r.rule, r.column_name) for r in aops.audit_constraints({**empty, "products": products}).collect()}
    assert (2, "enum", "badge_type") in rows
    assert (3, "not_null", "slug") in rows and (3, "length", "name") in rows
    assert (3, "unique", "id") in rows
    assert (1, "unique", "slug") in rows and (2, "unique", "slug") in rows   # 'a' and 'A ' collide
    assert (2, "foreign_key", "category_id") in rows


def test_time_rules_do_not_depend_on_the_session_zone(spark, small_dir):
    from dispensary.functions.text import ntz_literal
    base = sorted(map(tuple, bookings.expire_bookings(spark, small_dir).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        moved = sorted(map(tuple, bookings.expire_bookings(spark, small_dir).collect()))
        lit = spark.range(1).select(ntz_literal(dt.datetime(1970, 1, 1, 0, 15)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert moved == base
    assert lit == dt.datetime(1970, 1, 1, 0, 15)


def test_active_bookings_list_their_lines_by_name(spark):
    # Made-up bookings and lines for the test.
    day = dt.datetime(2026, 1, 1)
    rows = [(i, f"BK-{i}", None, "a", "1", pharmacy, status, day, None, day, day, "insert", day)
            for i, pharmacy, status in ((1, 1, "new"), (2, 1, "completed"), (3, 1, None), (4, 1, "ready"), (5, 9, "new"))]
    lines = [(1, 1, 2, 2, Decimal("3.50")), (2, 1, 1, 1, Decimal("10.00")), (3, 2, 1, 1, Decimal("1.00")), (4, 3, 1, 3, Decimal("1.00")),
             (5, 4, 8, 1, Decimal("1.00")), (6, 5, 1, 1, Decimal("1.00"))]
    items = spark.createDataFrame(lines, SCHEMAS["booking_items"])
    products = spark.createDataFrame([(1, "Aspirin"), (2, "zinc")], "id long, name string")
    pharmacies = spark.createDataFrame([(1, "Shop", "Street 1")], "id long, name string, address string")
    got = {r.booking_id: (r["items"], r.total, r.line_count, r.pharmacy_address)
           for r in bops.active_bookings(bops.booking_snapshot(_change(spark, rows)), items, pharmacies, products).collect()}
    assert got == {1: ("Aspirin × 1 уп. — 10,00 руб.; zinc × 2 уп. — 3,50 руб.", Decimal("17.00"), 2, "Street 1"),
                   3: ("Aspirin × 3 уп. — 1,00 руб.", Decimal("3.00"), 1, "Street 1")}
