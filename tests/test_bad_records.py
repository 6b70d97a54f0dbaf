"""Odd log records are judged row by row and don't stop a job. All rows are made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from dispensary.functions.json_fields import json_absent, parse_object
from dispensary.operators.carts import cart_totals, sync_items, uploads
from dispensary.operators.orders import set_order_status, status_outcomes
from dispensary.sources.action_log import parse_rows


def test_a_user_without_role_cannot_set_a_status(spark):
    commands = spark.sql("""select * from values (1L, 7L, 'admin', 5L, 'ready', timestamp_ntz'2026-01-01'),
        (2L, 8L, cast(null as string), 5L, 'cancelled', timestamp_ntz'2026-01-02')
        as t(request_id, user_id, role, order_id, status, requested_at)""")
    outcomes = status_outcomes(commands)
    assert {r.request_id: r.outcome for r in outcomes.collect()} == {1: "ok", 2: "forbidden"}
    orders = spark.sql("select 5L as id, 'new' as status")
    assert [tuple(r) for r in set_order_status(orders, outcomes).collect()] == [(5, "ready", True, 1)]


def test_huge_quantities_leave_other_rows_alone(spark):
    body = '{"action":"cart_sync","items":[{"slug":"a","price":"1,00","qty":%s},{"slug":"b","price":"2,00","qty":%s}]}'
    log = spark.createDataFrame([(1, body % (3000000000, 2)), (2, body % (9 * 10**18, 9 * 10**18)), (3, body % (1, 2))], "request_id long, body string")
    log = log.withColumns({"requested_at": F.lit("2026-01-01").cast("timestamp_ntz"), "logged_at": F.lit("2026-01-01").cast("timestamp_ntz")})
    up = uploads(parse_rows(log))
    totals = {r.request_id: r.units for r in cart_totals(parse_rows(log)).collect()}
    assert totals[2] is None and totals[3] == 3
    quantities = {(r.request_id, r.slug): r.quantity for r in sync_items(up.withColumn("user_id", F.lit(1))).collect()}
    assert quantities[1, "a"] is None and quantities[1, "b"] == 2 and quantities[3, "b"] == 2


def test_only_missing_fields_are_absent(spark):
    bodies = spark.createDataFrame([(1, '{"a":5}'), (2, '{"a":null}'), (3, "{}"), (4, '{"a":"x"}')], "id int, body string")
    found = bodies.select("id", json_absent(parse_object(F.col("body")), "$.a").alias("absent")).collect()
    assert {r.id: r.absent for r in found} == {1: False, 2: True, 3: True, 4: False}
