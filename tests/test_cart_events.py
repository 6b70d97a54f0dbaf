"""Browser carts from edit events: batch and stream against a plain fold over the event table."""

from __future__ import annotations

import os

import pytest

from dispensary.plans import carts, streams
from dispensary.streaming import cart_state
from tests.test_streams import split_copy, staged


def plain_carts(spark, where):
    """Apply every edit once, in order of the events."""
    rows = {r.event_id: r for r in spark.read.parquet(f"{where}/cart_events.parquet").collect()
            if r.user_id is not None and r.kind != "book" and (r.slug is not None or r.kind == "clear")}
    users = {}
    for r in sorted(rows.values(), key=lambda r: (r.occurred_at, r.event_id)):
        cart, slug = users.setdefault(r.user_id, {}), r.slug and r.slug.lower()
        if r.kind == "clear":
            cart.clear()
        elif r.kind == "add" and slug in cart:
            cart[slug] += 1
        elif r.kind == "add":
            cart[slug] = 1
        elif slug in cart:
            cart[slug] = (r.qty or 0) if r.kind == "set" else 0
            if cart[slug] < 1:
                del cart[slug]
    return {(user, i + 1, slug, n) for user, cart in users.items() for i, (slug, n) in enumerate(cart.items())}


def lines(df):
    found = df.collect()
    assert len({(r.user_id, r.position) for r in found}) == len(found)
    return {(r.user_id, r.position, r.slug, r.quantity) for r in found}, {(r.user_id, r.slug): r.price for r in found}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_carts_equal_a_plain_fold_for_any_split(spark, small_dir, odd_dir, tmp_path, which):
    where = small_dir if which == "small" else odd_dir
    want = plain_carts(spark, where)
    found, prices = lines(carts.cart_replay(spark, where))
    assert found == want and len(want) > 50 and any(prices.values())
    for parts in (1, 5):
        source = str(tmp_path / f"source{parts}")
        paths, root = split_copy(where, "cart_events", source, parts), str(tmp_path / f"job{parts}")
        for upto in {parts // 2, parts} - {0}:
            staged(paths, upto)
            got = streams.stream_cart_state(spark, where, root=root, source=f"{source}/cart_events-*.parquet", max_files_per_trigger=1,
                                            lateness="4 days" if which == "small" else "1 year")  # odd rows stand in no order
        assert lines(got) == (want, prices) and os.path.isdir(root)


def test_users_who_share_a_state_group_keep_their_own_carts(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cart_state, "GROUPS", 3, raising=False)
    source, root = str(tmp_path / "source"), str(tmp_path / "job")
    staged(split_copy(small_dir, "cart_events", source, 3), 3)
    got = streams.stream_cart_state(spark, small_dir, root=root, source=f"{source}/cart_events-*.parquet", max_files_per_trigger=1)
    assert lines(got)[0] == plain_carts(spark, small_dir)
    assert 0 < spark.read.format("statestore").load(f"{root}/checkpoint").count() <= 3
