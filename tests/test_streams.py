"""Streams against row-by-row versions of their rules, across file splits and a restart."""

from __future__ import annotations

import os
import time

import duckdb
import pytest

from dispensary.plans import streams
from dispensary.sources.tables import load_tables
from dispensary.streaming import jobs

from . import bruteforce as bf


def split_copy(location, name, target, parts=3):
    """Copy a table into ``parts`` files, in file order, written one after another."""
    os.makedirs(target, exist_ok=True)
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{location}/{name}.parquet')").fetchone()[0]
    size = n // parts + 1
    paths = []
    for i in range(parts):
        path = f"{target}/{name}-{i}.parquet"
        con.execute(f"COPY (SELECT * EXCLUDE (file_row_number) FROM read_parquet('{location}/{name}.parquet', "
                    f"file_row_number=true) ORDER BY file_row_number LIMIT {size} OFFSET {i * size}) "
                    f"TO '{path}.tmp' (FORMAT parquet)")
        paths.append(path)
    con.close()
    return paths


def staged(paths, upto):
    for p in paths[:upto]:
        if not os.path.exists(p):
            os.link(p + ".tmp", p)
            time.sleep(0.05)


@pytest.fixture(params=["sf0.01", "odd"])
def where(request, small_dir, odd_dir):
    return small_dir if request.param == "sf0.01" else odd_dir


def test_access_log_across_restart(spark, where, tmp_path):
    src = str(tmp_path / "src")
    paths = split_copy(where, "api_requests", src)
    root = str(tmp_path / "job")
    glob = f"{src}/api_requests-*.parquet"
    staged(paths, 2)
    streams.stream_access_log(spark, where, root=root, source=glob, max_files_per_trigger=1)
    staged(paths, 3)
    got = streams.stream_access_log(spark, where, root=root, source=glob, max_files_per_trigger=1)
    rows = {(r.hour, r.access): r.requests for r in got.collect()}
    whole = [r for p in paths for r in bf.file_order(os.path.dirname(p), os.path.basename(p)[:-8])]
    assert rows == bf.access_hours(where, whole)
    assert jobs.StreamState(spark, root).committed == [0, 1, 2]


def test_cart_sync_matches_batch_rule(spark, where, tmp_path):
    got = {(r.user_id, r.product_id): (r.quantity, r.price, r.request_id)
           for r in streams.stream_cart_sync(spark, where, root=str(tmp_path / "j")).collect()}
    kept, _ = bf.admitted(bf.file_order(where, "api_requests"), "requested_at", lambda r: r["request_id"])
    assert got == bf.cart_sync(where, requests=kept, by_time=True)


def test_status_log_across_restart(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    paths = split_copy(small_dir, "booking_changes", src)
    root = str(tmp_path / "job")
    glob = f"{src}/booking_changes-*.parquet"
    staged(paths, 1)
    streams.stream_status_log(spark, small_dir, root=root, source=glob, max_files_per_trigger=1)
    staged(paths, 3)
    got = streams.stream_status_log(spark, small_dir, root=root, source=glob, max_files_per_trigger=1)
    rows = {(r.booking_id, r.changed_at, r.old_status, r.new_status) for r in got.collect()}
    assert got.count() == len(rows)
    assert rows == bf.status_log(bf.file_order(small_dir, "booking_changes"))


def test_booking_expiry_across_restart(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    paths = split_copy(small_dir, "booking_changes", src)
    root = str(tmp_path / "job")
    glob = f"{src}/booking_changes-*.parquet"
    staged(paths, 2)
    streams.stream_booking_expiry(spark, small_dir, root=root, source=glob, max_files_per_trigger=1)
    staged(paths, 3)
    got = streams.stream_booking_expiry(spark, small_dir, root=root, source=glob, max_files_per_trigger=1)
    rows = {r.booking_id: (r.expired_at, r.reserved_until) for r in got.collect()}
    assert got.count() == len(rows)
    assert rows == bf.expiries(bf.file_order(small_dir, "booking_changes"))


def test_log_ingest_publishes_each_request_once_across_restart(spark, small_dir, tmp_path):
    from dispensary.streaming import ingest
    src = str(tmp_path / "src")
    paths = split_copy(small_dir, "api_requests", src)
    root = str(tmp_path / "ingest")
    glob = f"{src}/api_requests-*.parquet"
    staged(paths, 1)
    streams.action_log_ingest(spark, small_dir, root=root, source=glob, max_files_per_trigger=1)
    staged(paths, 3)
    got = {r.day: tuple(r)[1:] for r in
           streams.action_log_ingest(spark, small_dir, root=root, source=glob, max_files_per_trigger=1).collect()}
    rows = bf.table(small_dir, "api_requests")
    want = {}
    seen = {}
    for r in rows:
        d = r["requested_at"].date()
        want.setdefault(d, [0, 0, 0, 0, 0])
        want[d][0] += 1
        seen.setdefault(r["request_id"], r)
    for r in seen.values():
        d = r["requested_at"].date()
        obj = bf.body_object(r["body"])
        want[d][1] += 1
        want[d][2] += obj is None
        want[d][3] += obj is not None and bf.action_of(obj) == "unknown_action"
        want[d][4] += (r["logged_at"] - r["requested_at"]) > bf.HOUR
    assert got == {d: (v[0], v[1], v[0] - v[1], v[2], v[3], v[4]) for d, v in want.items()}
    commands = ingest.published_commands(spark, root)
    assert commands.count() == commands.select("request_id").distinct().count()


def test_cart_sync_with_compaction_across_batches(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    paths = split_copy(small_dir, "api_requests", src)
    staged(paths, 3)
    root = str(tmp_path / "job")
    t = load_tables(spark, small_dir)
    st = jobs.stream_cart_sync(spark, f"{src}/api_requests-*.parquet", t.user_sessions, t.users, root,
                               max_files_per_trigger=1, compact_every=2)
    assert st.committed == [0, 1, 2]
    got = {(r.user_id, r.product_id): (r.quantity, r.price, r.request_id)
           for r in jobs.cart_sync_result(spark, root, t.user_cart, t.products).collect()}
    whole = [r for p in paths for r in bf.file_order(os.path.dirname(p), os.path.basename(p)[:-8])]
    kept, _ = bf.admitted(whole, "requested_at", lambda r: r["request_id"])
    assert got == bf.cart_sync(small_dir, requests=kept, by_time=True)
