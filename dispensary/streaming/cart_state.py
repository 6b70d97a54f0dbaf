"""Browser carts kept current as edit events stream in, with Spark-managed keyed state.

Events can arrive hours or days after others of the same user.  The state of a
user therefore holds the cart as of the watermark and the edits since then; each
micro-batch puts new edits in their place among these and appends the resulting
cart as a new version.  Once the watermark has passed an edit, nothing older can
arrive (Spark drops it), so the edit is folded into the cart.  A timer does that
for users without new events, and releases the state of empty carts.  Spark keeps
the state by groups of users, each handled in one call.  The sink is a file sink,
whose commit log makes output exactly-once across restarts.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.cart_events import browser_edits
from ..sources.schemas import SCHEMAS

OUT_SCHEMA = ("user_id long, version long, position int, slug string, quantity int, price string")
STATE_SCHEMA = "users string"
COLUMNS = ["ts", "seq", "op", "slug", "qty", "price"]
#: Groups that users are dealt to. A call into Python costs far more than one user's edits. Fixed for the life of a checkpoint.
GROUPS = 8192


def apply_edits(lines: list, edits: list) -> list:
    """The browser's cart rules, applied to ``[slug, qty, price]`` lines by edits in the order of COLUMNS."""
    cart = {slug: [qty, price] for slug, qty, price in lines}
    for _, _, op, slug, qty, price in edits:
        if op == "clear":
            cart.clear()
        elif op == "add":
            cart.setdefault(slug, [0, price])[0] += 1
        elif slug in cart and op == "set" and (qty or 0) >= 1:
            cart[slug][0] = qty
        elif op in ("set", "remove"):
            cart.pop(slug, None)
    return [[slug, *line] for slug, line in cart.items()]


def _update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take the new edits of one group of users into their carts; users maps each id to its lines, edits and version."""
    users = {int(user): kept for user, kept in json.loads(state.get[0]).items()} if state.exists else {}
    arrived = defaultdict(dict)
    for batch in batches:
        values = (batch["user_id"], batch["ts"].astype("datetime64[us]").astype("int64"), *(batch[c] for c in COLUMNS[1:]))
        for user, ts, seq, op, slug, qty, price in zip(*(v.tolist() for v in values)):
            arrived[user][seq] = [ts, seq, op, slug, None if pd.isna(qty) else int(qty), None if pd.isna(price) else str(price)]
    rows = []
    for user, new in arrived.items():
        lines, edits, version = users.get(user, ([], [], 0))
        edits = sorted(({edit[1]: edit for edit in edits} | new).values(), key=lambda e: e[:2])
        # Also rises when the user's state was released in between.
        version = max(version + 1, state.getCurrentProcessingTimeMs())
        rows += [(user, version, i + 1, *line) for i, line in enumerate(apply_edits(lines, edits))] or [(user, version, 0, None, None, None)]
        users[user] = lines, edits, version
    if rows:
        yield pd.DataFrame(rows, columns=["user_id", "version", "position", "slug", "quantity", "price"])
    passed, left = state.getCurrentWatermarkMs() * 1000, {}
    for user, (lines, edits, version) in users.items():
        if edits and edits[0][0] <= passed:
            lines, edits = apply_edits(lines, [e for e in edits if e[0] <= passed]), [e for e in edits if e[0] > passed]
        if lines or edits:
            left[user] = lines, edits, version
    if left:
        state.update((json.dumps(left),))
        if waiting := [edits[0][0] for _, edits, _ in left.values() if edits]:
            state.setTimeoutTimestamp(min(waiting) // 1000 + 1)
    else:
        state.remove()


def stream_cart_state(spark: SparkSession, source: str, root: str, lateness: str = "4 days",
                      max_files_per_trigger: int | None = None) -> None:
    """Follow the cart event files under source; edits up to lateness behind the newest are put in order.

    Edits that come later still are dropped. root holds the carts and the stream's checkpoint, and a
    call with the same root goes on where the last one ended.
    """
    # Ship the state function with its helpers, so workers need not import this package.
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    reader = spark.readStream.schema(SCHEMAS["cart_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = browser_edits(reader.parquet(source)).withColumn("users", F.pmod(F.xxhash64("user_id"), F.lit(GROUPS))).withWatermark("ts", lateness)
    out = events.groupBy("users").applyInPandasWithState(
        _update, OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    q = (out.writeStream.format("parquet").option("path", f"{root}/carts")
         .option("checkpointLocation", f"{root}/checkpoint").outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def current_carts(spark: SparkSession, root: str) -> DataFrame:
    """Each user's latest cart version (users whose cart is empty have no lines)."""
    rows = spark.read.parquet(f"{root}/carts")
    latest = rows.groupBy("user_id").agg(F.max("version").alias("version"))
    return (rows.join(latest, ["user_id", "version"]).filter(F.col("position") > 0)
            .select("user_id", "position", "slug", "quantity",
                    F.col("price").cast("decimal(10,2)").alias("price")))
