"""Hot keys ranked or lagged across range partitions give the same answer as one window."""

from __future__ import annotations

from pyspark.sql import functions as F

from dispensary.functions.ordering import lag_within, rank_within
from dispensary.operators import bookings, reports
from dispensary.sources.tables import load_tables


def test_rank_within_hot_keys(spark):
    # One key holds most rows; NULL keys and NULL order values are included.
    rows = [(1 if i % 10 else (None if i % 20 else 2), i % 7 if i % 13 else None, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long, id long")
    order = [F.col("t").asc_nulls_first(), F.col("id")]
    plain = {r.id: r.position for r in rank_within(df, ["k"], order, hot_rows=10**9).collect()}
    split = {r.id: r.position for r in rank_within(df, ["k"], order, hot_rows=50).collect()}
    assert plain == split and len(plain) == 3000


def test_lag_within_hot_keys(spark):
    rows = [(i % 3, i, f"s{i % 4}") for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, t long, s string")
    plain = {r.t: r.prev for r in lag_within(df, ["k"], [F.col("t")], "s", "prev", hot_rows=10**9).collect()}
    split = {r.t: r.prev for r in lag_within(df, ["k"], [F.col("t")], "s", "prev", hot_rows=10).collect()}
    assert plain == split


def test_reports_unchanged_when_every_key_is_hot(spark, small_dir):
    t = load_tables(spark, small_dir)
    a = sorted(map(tuple, reports.cart_contents(t.user_cart, t.products).collect()))
    b = sorted(map(tuple, reports.cart_contents(t.user_cart, t.products, hot_rows=1).collect()))
    assert a == b
    c = sorted(map(tuple, bookings.booking_status_changes(t.booking_changes).collect()))
    d = sorted(map(tuple, bookings.booking_status_changes(t.booking_changes, hot_rows=1).collect()))
    assert c == d
