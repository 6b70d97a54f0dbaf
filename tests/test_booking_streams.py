"""Booking streams against the batch status log and plain expiries, for several splits of the feed and restarts."""

from __future__ import annotations

import os

import pytest

from dispensary.operators.bookings import booking_status_changes
from dispensary.plans import streams
from dispensary.sources.schemas import SCHEMAS
from dispensary.streaming import booking_state

from . import bruteforce as bf
from .conftest import rows_of_spark
from .test_streams import split_copy, staged


@pytest.fixture(params=[("sf0.01", 1), ("sf0.01", 5), ("odd", 4)], ids=str)
def feed(request, small_dir, odd_dir, tmp_path):
    """Folder of tables, the feed's rows in file order, and a function that runs a stream in two calls."""
    name, parts = request.param
    where = small_dir if name == "sf0.01" else odd_dir
    paths = split_copy(where, "booking_changes", str(tmp_path / "src"), parts)

    def run(spark, stream):
        for upto in sorted({(parts + 1) // 2, parts}):
            staged(paths, upto)
            got = stream(spark, where, root=str(tmp_path / "job"), source=f"{tmp_path}/src/booking_changes-*.parquet", max_files_per_trigger=1)
        return got
    return bf.file_order(where, "booking_changes"), run, str(tmp_path / "job")


def test_status_log_equals_the_batch_log_over_kept_rows(spark, feed):
    rows, run, root = feed
    kept, newest = bf.admitted(rows, "updated_at", lambda r: tuple(r.values()))
    untimed = {r["booking_id"] for r in kept if r["updated_at"] is None}
    fields = SCHEMAS["booking_changes"].fieldNames()
    want = booking_status_changes(spark.createDataFrame([tuple(r[f] for f in fields) for r in kept], SCHEMAS["booking_changes"]))
    assert rows_of_spark(run(spark, streams.stream_status_log)) == rows_of_spark(want)
    # Whatever no later version can change was appended by the stream itself.
    final = [r for r in want.collect() if r.booking_id not in untimed and r.changed_at < newest - 1.1 * bf.HOUR]
    assert spark.read.parquet(f"{root}/out").count() >= len(final)


def test_timers_emit_each_expiry_once(spark, feed):
    rows, run, root = feed
    want = bf.expiries([r for r in rows if r["updated_at"] is not None])
    got = run(spark, streams.stream_booking_expiry).collect()
    assert len(got) == len(want) > 0 and {r.booking_id: (r.expired_at, r.reserved_until) for r in got} == want
    # All but those due at the very last tick were appended by the stream itself, once each.
    emitted = [r.booking_id for r in spark.read.parquet(f"{root}/out").collect()]
    assert len(emitted) == len(set(emitted)) >= len(want) - 1
    states = {r.booking_id: r for r in booking_state.booking_states(spark, root).collect()}
    assert {b for b, r in states.items() if r.expired} <= set(emitted)
    assert len(states) < len({r["booking_id"] for r in rows}) and os.path.isdir(root)


def test_entries_that_start_from_a_version_without_a_time_follow_it(spark, tmp_path):
    # Made-up booking versions for the test.
    import datetime as dt
    day, source, root = dt.datetime(2026, 3, 1), str(tmp_path / "feed"), str(tmp_path / "job")
    fields, sent = SCHEMAS["booking_changes"].fieldNames(), []
    for status, at, captured in (("confirmed", 0, 0), ("ready", 5, 5), ("new", None, 6), ("completed", 9, 9), ("cancelled", None, 10)):
        row = {"booking_id": 1, "status": status, "captured_at": day + dt.timedelta(hours=captured),
               "updated_at": None if at is None else day + dt.timedelta(hours=at)}
        sent.append(tuple(row.get(f) for f in fields))
        spark.createDataFrame(sent[-1:], SCHEMAS["booking_changes"]).coalesce(1).write.mode("append").parquet(source)
        booking_state.stream_status_log(spark, source, root)
        want = booking_status_changes(spark.createDataFrame(sent, SCHEMAS["booking_changes"]))
        assert rows_of_spark(booking_state.status_log_result(spark, root)) == rows_of_spark(want)
