"""Request-log jobs against row-by-row Python versions of the same rules."""

from __future__ import annotations

import pytest

from dispensary.plans import accounts, carts

from . import bruteforce as bf


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def where(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def test_parse_action_log_actions(spark, where):
    got = {r.request_id: r.action for r in accounts.parse_action_log(spark, where).collect()}
    want = {r["request_id"]: bf.action_of(bf.body_object(r["body"])) for r in bf.distinct_requests(where)}
    assert got == want


def test_parse_action_log_fields(spark, where):
    rows = {r.request_id: r for r in accounts.parse_action_log(spark, where).collect()}
    for r in bf.distinct_requests(where):
        obj = bf.body_object(r["body"])
        got = rows[r["request_id"]]
        if bf.action_of(obj) == "unknown_action":
            assert got.token is None and got.target_id is None
            continue
        s = lambda k: obj.get(k) if isinstance(obj.get(k), str) else None
        assert got.token == s("token")
        assert got.status == s("status")
        assert got.pharmacy_slug == s("pharmacy_slug")
        pw = s("password")
        assert got.password_bytes == (len(pw.encode()) if pw is not None else None)
        assert got.target_id == bf.int_part(bf.lead(bf.text_of(obj.get("id"))))
        items = obj.get("items")
        assert got.item_count == (len(items) if isinstance(items, list) else None)


def test_resolve_sessions(spark, where):
    got = {r.request_id: (r.session_id, r.user_id, r.role) if r.user_id is not None else None
           for r in accounts.resolve_sessions(spark, where).collect()}
    assert got == bf.resolve(where)


def test_cart_totals(spark, where):
    got = {r.request_id: (r.lines, r.invalid_lines, r.units, r.total, r.label)
           for r in carts.cart_totals(spark, where).collect()}
    assert got == bf.cart_totals(where)


def test_cart_sync(spark, where):
    got = {(r.user_id, r.product_id): (r.quantity, r.price, r.request_id)
           for r in carts.cart_sync(spark, where).collect()}
    assert got == bf.cart_sync(where)


def test_checkout(spark, where):
    from dispensary.plans import orders
    got = {r.request_id: (r.user_id, r.outcome, r.order_id, r.order_number, r.total_amount, r.line_count)
           for r in orders.checkout(spark, where).collect()}
    assert got == bf.checkout(where)


def test_order_status(spark, where, tmp_path):
    from dispensary.plans import orders
    outcomes, winners = bf.order_status(where)
    got = {r.request_id: (r.order_id, r.outcome)
           for r in orders.order_status_apply(spark, where, out_dir=str(tmp_path / "o")).collect()}
    assert got == outcomes
    table = orders.set_order_status(spark, where).collect()
    for r in table:
        if r.order_id in winners:
            assert (r.status, r.request_id, r.changed) == (winners[r.order_id][0], winners[r.order_id][1], True)
        else:
            assert r.changed is False and r.request_id is None


def test_register_users(spark, where):
    got = {r.request_id: (r.outcome, r.user_id, r.login) for r in accounts.register_users(spark, where).collect()}
    assert got == bf.register(where)


def test_classify_logins(spark, where):
    got = {r.request_id: (r.user_id, r.outcome) for r in accounts.classify_logins(spark, where).collect()}
    assert got == {k: v[:2] for k, v in bf.logins(where).items()}


def test_purge_sessions(spark, where):
    got = {r.session_id: (r.user_id, r.reason) for r in accounts.purge_sessions(spark, where).collect()}
    assert got == bf.purge(where)


def test_validate_contacts(spark, where):
    from dispensary.plans import orders
    got = {r.request_id: (r.user_id, r.name, r.phone, r.valid) for r in orders.validate_contacts(spark, where).collect()}
    assert got == bf.contacts(where)


def test_resolve_pharmacy(spark, where):
    from dispensary.plans import orders
    got = {r.request_id: (r.pharmacy_id, r.pharmacy_slug, r.matched)
           for r in orders.resolve_pharmacy(spark, where).collect()}
    assert got == bf.pharmacy_choice(where)
