"""Whole batch jobs: their published snapshots keep the laws the shop's tables obey."""

from __future__ import annotations

from pyspark.sql import functions as F
from dispensary.plans import accounts, orders
from dispensary.sources.publish import read_published
from dispensary.sources.tables import load_tables

from . import bruteforce as bf


def test_checkout_batch_conserves_lines_and_money(spark, small_dir, tmp_path):
    out = str(tmp_path / "co")
    report = {r.request_id: r for r in orders.checkout_batch(spark, small_dir, out_dir=out).collect()}
    t = load_tables(spark, small_dir)
    new_orders = read_published(spark, out, "user_orders")
    new_items = read_published(spark, out, "user_order_items")
    new_cart = read_published(spark, out, "user_cart")
    ok = [r for r in report.values() if r.outcome == "ok"]
    assert {k: v[1] for k, v in bf.checkout(small_dir).items()} == \
        {k: r.outcome for k, r in report.items() if r.outcome != "unauthorized"}
    # Existing orders unchanged, one new order per ok outcome, with the reported total.
    old = {tuple(r) for r in t.user_orders.collect()}
    after = {tuple(r) for r in new_orders.collect()}
    assert old <= after and len(after - old) == len(ok)
    totals = {r.id: r.total_amount for r in new_orders.filter(F.col("id").isin([r.order_id for r in ok])).collect()}
    assert totals == {r.order_id: r.total_amount for r in ok}
    # Lines moved from carts to orders, money conserved.
    taken_users = {r.user_id for r in ok}
    cart_rows = t.user_cart.filter(F.col("user_id").isin(list(taken_users) or [-1])).collect()
    assert new_cart.count() == t.user_cart.count() - len(cart_rows)
    moved = new_items.filter(F.col("order_id").isin([r.order_id for r in ok] or [-1])).collect()
    assert len(moved) == len(cart_rows)
    assert sum(r.quantity * r.price for r in moved) == sum(r.quantity * r.price for r in cart_rows)


def test_account_log_apply_creates_signed_up_users(spark, small_dir, tmp_path):
    out = str(tmp_path / "acc")
    report = {r.request_id: r for r in accounts.account_log_apply(spark, small_dir, out_dir=out).collect()}
    signups = bf.register(small_dir)
    assert {k: (v[0], v[1]) for k, v in signups.items()} == \
        {k: (r.outcome, r.user_id) for k, r in report.items() if r.action == "register"}
    users = read_published(spark, out, "users")
    t = load_tables(spark, small_dir)
    assert users.count() == t.users.count() + sum(1 for v in signups.values() if v[0] == "ok")
    sessions = read_published(spark, out, "user_sessions")
    assert sessions.count() == sessions.select("id").distinct().count()
