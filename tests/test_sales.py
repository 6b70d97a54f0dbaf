"""Sales, purchasing and service reports against their DuckDB statements, and the tables that they publish."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from dispensary.operators import sales as ops
from dispensary.plans import sales
from dispensary.sources.publish import read_published

from .conftest import assert_same_rows, rows_of_spark

CHECKED = [(sales.sales_mart_build, sales.SALES_MART_SQL), (sales.restock_plan_build, sales.RESTOCK_PLAN_SQL),
           (sales.pickup_times_build, sales.PICKUP_TIMES_SQL)]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[c[0].__name__ for c in CHECKED])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    where = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, where), where, sql)


def test_second_run_doubles_nothing_and_revenue_is_that_of_the_lines(spark, small_dir, tmp_path):
    out = str(tmp_path / "mart")
    first = rows_of_spark(sales.sales_mart_build(spark, small_dir, out_dir=out))
    assert rows_of_spark(sales.sales_mart_build(spark, small_dir, out_dir=out)) == first
    lines = read_published(spark, out, "sales").collect()
    assert sum(r.quantity * r.price for r in lines) == sum(r[-1] for r in first)
    assert len({(r.channel, r.line_id) for r in lines}) == len(lines)


def test_lines_set_aside_name_the_missing_reference(spark):
    # Made-up orders and lines for the test.
    day = dt.datetime(2026, 3, 5)
    headers = "id long, pharmacy_id long, status string, created_at timestamp_ntz"
    items = "id long, order_id long, product_id long, quantity int, price decimal(10,2)"
    orders = spark.createDataFrame([(1, 1, "completed", day), (2, 9, "completed", None), (3, 1, "new", day)], headers)
    lines = spark.createDataFrame([(i, order, product, 2, Decimal("1.50")) for i, order, product in
                                   ((1, 1, 1), (2, 1, 1), (3, 1, 8), (4, 2, 1), (5, 3, 1), (6, 7, 1), (7, None, None))], items)
    none = [orders.limit(0).withColumnRenamed("id", "booking_id"), lines.limit(0).withColumnRenamed("order_id", "booking_id")]
    products = spark.createDataFrame([(1, None)], "id long, category_id long")
    sold = ops.completed_sales(ops.reservation_lines(orders, lines, *none), products, spark.createDataFrame([(1,)], "id long"))
    assert {r.line_id: r.missing for r in sold.collect()} == {1: None, 2: None, 3: "product", 4: "pharmacy", 6: "order", 7: "order"}
    report = ops.monthly_sales(sold.filter("missing IS NULL")).collect()
    assert [tuple(r) for r in report] == [(dt.date(2026, 3, 1), "account", 1, None, 1, 4, Decimal("6.00"))]
