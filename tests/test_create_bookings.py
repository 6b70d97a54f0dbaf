"""Guest reservations against a plain replay of the booking forms, with the tables that they leave."""

from __future__ import annotations

from collections import Counter

import pytest

from dispensary.plans import bookings
from dispensary.sources.publish import read_published

from . import bruteforce as bf


def plain_outcomes(where):
    """Process the forms one after another, as a clerk would."""
    carts, shops = {}, {}
    for line in bf.rows(where, "cart_items"):
        carts.setdefault(line["session_id"], []).append(line)
    for p in bf.rows(where, "pharmacies"):
        if p["is_active"]:
            shops.setdefault(bf.key(p["slug"]), p["id"])
    number, out = max(r["booking_id"] for r in bf.rows(where, "booking_changes")), {}
    forms = {r["event_id"]: r for r in bf.rows(where, "cart_events") if r["kind"] == "book"}
    for event, r in sorted(forms.items()):
        shop = shops.get(bf.key(r["pharmacy_slug"])) if r["pharmacy_slug"] is not None else None
        if r["session_id"] is None:
            out[event] = ("session_not_found", None, None)
        elif shop is None:
            out[event] = ("pharmacy_not_found", None, None)
        elif r["session_id"] not in carts:
            out[event] = ("empty_cart", None, None)
        elif r["customer_name"] is None or r["customer_phone"] is None:
            out[event] = ("missing_contacts", None, None)
        else:
            number += 1
            lines = carts.pop(r["session_id"])
            out[event] = ("ok", number, sum(line["quantity"] * line["price"] for line in lines))
    return out, carts


@pytest.mark.parametrize("which", ["small", "odd"])
def test_forms_become_bookings(spark, small_dir, odd_dir, tmp_path, which):
    where, out = small_dir if which == "small" else odd_dir, str(tmp_path / "booked")
    want, carts = plain_outcomes(where)
    got = bookings.create_bookings(spark, where, out_dir=out).collect()
    assert len(got) == len(want) and {r.request_id: (r.outcome, r.booking_id, r.total_amount) for r in got} == want
    made = {r.booking_id: r for r in got if r.outcome == "ok"}
    assert made and len({r.outcome for r in got}) > 2
    # Lines move from the carts to the bookings; nothing else changes.
    lines = bf.rows(where, "cart_items")
    left = read_published(spark, out, "cart_items").collect()
    assert Counter(r.id for r in left) == Counter(line["id"] for cart in carts.values() for line in cart)
    items = read_published(spark, out, "booking_items").collect()
    moved = [r for r in items if r.booking_id in made]
    assert len(items) - len(moved) == len(bf.rows(where, "booking_items")) and len(moved) + len(left) == len(lines)
    assert len({r.id for r in moved}) == len(moved)
    new = {r.booking_id: r for r in read_published(spark, out, "bookings").collect() if r.booking_id in made}
    assert all(r.status == "new" and r.reserved_until - r.created_at == 3 * bf.HOUR and r.order_number.startswith("BK-2026-") for r in new.values())
    assert len(new) == len(made) == read_published(spark, out, "guest_contacts").count()
