"""Price periods against a plain replay of the logged catalog edits, and on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dispensary.operators.price_history import price_history

from . import bruteforce as bf
from .conftest import rows_of_spark


def plain_history(where):
    """Replay every valid edit in order of its time and note when a product's pair of prices changes."""
    ok = {r: pid for r, (outcome, pid, _) in bf.add_products(where).items() if outcome == "ok"}
    edited = bf.update_products(where)[0]
    events = []
    for action in ("admin_product_add", "admin_product_update", "admin_product_delete"):
        for r, body in bf.admin_cmds(where, action):
            number = bf.int_part(bf.lead(bf.text_of(body.get("id")))) or 0
            if action == "admin_product_delete":
                events.append((r["requested_at"], r["request_id"], number, None))
            elif r["request_id"] in ok or "ok" in edited.get(r["request_id"], ()):
                pair = bf._round_money(body, "price"), bf._round_money(body, "old_price") or None
                events.append((r["requested_at"], r["request_id"], ok.get(r["request_id"], number), pair))
    lowest = {}
    for p in bf.rows(where, "product_prices"):
        lowest.setdefault(p["product_id"], []).append((p["price"], p["old_price"]))
    first = {p["id"]: min(lowest[p["id"]], key=lambda v: (v[0], v[1] is not None, v[1] or 0))
             for p in bf.rows(where, "products") if p["id"] in lowest}
    periods, deleted = {pid: [[None, None, pair]] for pid, pair in first.items()}, set()
    for at, _, pid, pair in sorted(events, key=lambda e: e[:2]):
        known = periods.setdefault(pid, [])
        if pid in deleted or known and known[-1][2] == pair:
            continue
        if known:
            known[-1][1] = at
        if pair is None:
            deleted.add(pid)
        else:
            known.append([at, None, pair])
    return {(pid, a, b, *pair) for pid, known in periods.items() for a, b, pair in known}


@pytest.mark.parametrize("hot_rows", [1, 1000])
def test_periods_neither_overlap_nor_leave_gaps(spark, hot_rows):
    # Made-up prices and edits for the test.
    def at(hour):
        return dt.datetime(2026, 1, 1, hour)

    def money(*values):
        return tuple(None if v is None else Decimal(v).quantize(Decimal("0.01")) for v in values)

    price = "price decimal(10,2), old_price decimal(10,2)"
    prices = spark.createDataFrame([(1, *money(5, 6)), (1, *money(5, None)), (3, *money(1, None))], f"product_id long, {price}")
    edits = [(1, at(1), 1, *money(5, None)), (1, at(2), 3, *money(7, 9)), (1, at(2), 2, *money(8, None)), (1, at(4), 4, *money(5, None)),
             (1, at(6), 6, *money(4, None)), (2, at(3), 7, *money(2, None))]
    changes = spark.createDataFrame(edits, f"product_id long, requested_at timestamp_ntz, request_id long, {price}")
    deletions = spark.createDataFrame([(1, at(5)), (1, at(7)), (9, at(1))], "product_id long, requested_at timestamp_ntz")
    got = price_history(spark.createDataFrame([(1,), (2,)], "id long"), prices, changes, deletions, hot_rows)
    want = [(1, None, at(2), *money(5, None)), (1, at(2), at(4), *money(7, 9)), (1, at(4), at(5), *money(5, None)), (2, at(3), None, *money(2, None))]
    assert rows_of_spark(got) == rows_of_spark(spark.createDataFrame(want, got.schema))
