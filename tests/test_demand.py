"""Demand audits against their DuckDB statements."""

from __future__ import annotations

import pytest

from dispensary.plans import demand

from .conftest import assert_same_rows

CHECKED = [(demand.reservation_shortfall, demand.RESERVATION_SHORTFALL_SQL),
           (demand.bought_together, demand.BOUGHT_TOGETHER_SQL),
           (demand.cart_price_audit, demand.CART_PRICE_AUDIT_SQL)]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[c[0].__name__ for c in CHECKED])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    where = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, where), where, sql)
