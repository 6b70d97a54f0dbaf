"""Catalog maintenance and cart merge against row-by-row Python versions of their rules."""

from __future__ import annotations

import pytest

from dispensary.plans import carts

from . import bruteforce as bf


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def where(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def test_cart_merge(spark, where):
    got = {(r.user_id, r.position): (r.slug, r.qty, r.price_text, r.origin) for r in carts.cart_merge(spark, where).collect()}
    assert got == bf.cart_merge(where)
