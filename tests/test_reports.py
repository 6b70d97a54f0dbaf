"""Cart and order reports against their DuckDB statements."""

from __future__ import annotations

import json

import pytest

from dispensary.plans import reports as plans

from .conftest import assert_same_rows

CHECKED = [
    ("cart_contents", plans.CART_CONTENTS_SQL),
    ("cart_detail", plans.CART_DETAIL_SQL),
    ("cart_summary", plans.CART_SUMMARY_SQL),
    ("order_history", plans.ORDER_HISTORY_SQL),
    ("orders_with_items", plans.ORDERS_WITH_ITEMS_SQL),
    ("admin_orders", plans.ADMIN_ORDERS_SQL),
    ("recent_orders", plans.RECENT_ORDERS_SQL),
    ("dashboard_counts", plans.DASHBOARD_COUNTS_SQL),
    ("order_total_audit", plans.ORDER_TOTAL_AUDIT_SQL),
    ("user_list", plans.USER_LIST_SQL),
]


@pytest.mark.parametrize("name,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_sql(spark, small_dir, name, sql):
    assert_same_rows(getattr(plans, name)(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(plans, name)(spark, odd_dir), odd_dir, sql)


def test_history_documents_follow_history(spark, small_dir, tmp_path):
    docs = plans.order_history_export(spark, small_dir, out_dir=str(tmp_path / "out"))
    hist = plans.order_history(spark, small_dir)
    by_user = {}
    for r in hist.collect():
        by_user.setdefault(r.user_id, []).append(r)
    rows = docs.collect()
    assert len(rows) == len(by_user)
    for r in rows[:50]:
        doc = json.loads(r.doc)
        assert doc["success"] is True
        want = sorted(by_user[r.user_id], key=lambda x: x.position)
        assert [o["order_number"] for o in doc["orders"]] == [w.order_number for w in want]
        assert doc["orders"][0]["total_amount"] == f"{want[0].total_amount:.2f}"


def test_dashboard_reply(spark, small_dir, tmp_path):
    row = plans.admin_dashboard(spark, small_dir, out_dir=str(tmp_path / "dash")).collect()
    assert len(row) == 1
    recent = plans.recent_orders(spark, small_dir).orderBy("position").collect()
    assert [x.order_number for x in row[0].recent] == [x.order_number for x in recent]
    counts = plans.dashboard_counts(spark, small_dir).first()
    assert (row[0].products, row[0].orders, row[0].users, row[0].active) == tuple(counts)
