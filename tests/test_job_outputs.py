"""Number reading, product deletion, text exports and the streamed status log on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from dispensary.functions.json_fields import json_text
from dispensary.operators import bookings
from dispensary.plans import reports
from dispensary.sources import action_log
from dispensary.sources.publish import latest_run, publish
from dispensary.sources.schemas import SCHEMAS
from dispensary.streaming import booking_state
from tests.conftest import rows_of_spark


@pytest.mark.parametrize("number, text", [
    ("1e7", "10000000"), ("2.5e-3", "0.0025"), ("-1E2", "-100"), ("0e0", "0"), ("12", "12"), ("3.20", "3.2"), ('"1e7"', "1e7"), ("true", None)])
def test_numbers_with_exponents_are_spelled_out(spark, number, text):
    body = spark.createDataFrame([(f'{{"qty": {number}}}',)], "body string")
    assert body.select(json_text(F.parse_json("body"), "$.qty")).first()[0] == text


def test_a_body_that_repeats_a_key_keeps_its_action(spark):
    # Made-up requests for the test.
    bodies = ['{"action": "login", "login": "a", "login": "b"}', '{"action": "logout", "action": "login"}', '{"action": "login", "login": ']
    log = spark.createDataFrame([(i, body) for i, body in enumerate(bodies)], "request_id long, body string").withColumn(
        "requested_at", F.lit(None).cast("timestamp_ntz"))
    assert {r.request_id: (r.action, r.login) for r in action_log.parse_action_log(log).collect()} == {
        0: ("login", "b"), 1: ("login", None), 2: ("unknown_action", None)}


def test_dashboard_is_written_as_one_json_text(spark, small_dir, tmp_path):
    out = str(tmp_path / "dashboard")
    reply = reports.admin_dashboard(spark, small_dir, out_dir=out).first()
    lines = spark.read.text(f"{out}/runs/{latest_run(spark, out)}/reply_text").collect()
    assert len(lines) == 1
    document = json.loads(lines[0]["value"])
    assert document["success"] is True and document["products"] == reply["products"] and len(document["recent"]) == len(reply["recent"])


def test_each_document_becomes_one_file(spark, tmp_path):
    rows = [("a/b=1 %", "x"), ("a/b=1 %", "y"), ("é", "«\u2028»"), (None, ""), *((str(i), f'{{"n": {i}}}') for i in range(30))]
    out = str(tmp_path / "two words")
    publish(spark, "replies", {"replies": spark.createDataFrame(rows, "name string, doc string")}, out, texts={"replies": "name"})
    texts = f"{out}/runs/{latest_run(spark, out)}/replies_text"
    files = [name for _, _, names in os.walk(texts) for name in names if "_SUCCESS" not in name]
    assert len(files) == len(rows)
    found = spark.read.schema("value string, name string").text(texts).collect()
    assert sorted((str(r["name"]), r["value"]) for r in found) == sorted((str(name), doc) for name, doc in rows)


def test_streamed_status_log_keeps_versions_without_a_time(spark, tmp_path):
    # Made-up booking versions for the test.
    day = dt.datetime(2026, 3, 1)
    fields = [f.name for f in SCHEMAS["booking_changes"].fields]
    rows = [{"booking_id": 1, "status": status, "updated_at": at, "captured_at": day}
            for status, at in (("new", None), ("confirmed", day), ("ready", day + dt.timedelta(hours=5)))]
    changes = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS["booking_changes"])
    source, root = str(tmp_path / "feed"), str(tmp_path / "state")
    changes.coalesce(1).write.parquet(source)
    booking_state.stream_status_log(spark, source, root)
    streamed = rows_of_spark(booking_state.status_log_result(spark, root))
    assert len(streamed) == 2 and streamed == rows_of_spark(bookings.booking_status_changes(changes))
