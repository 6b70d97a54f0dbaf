"""Browser carts rebuilt from edit events: add, set quantity, remove and clear.

Events are (user_id, seq, ts, op, slug, qty, price).  The browser's rules:
add opens a line at quantity 1 with its price, or adds one to an open line;
set changes an open line's quantity and removes it below 1, and does
nothing to an absent line; remove drops the line; clear drops every line.

Closed form per (user, slug): only events after the last reset (remove,
set below 1, or the user's clear) matter.  The first add after it opens the
line; its quantity is the last set after that add (if any) plus the adds
after that set, or else the number of adds.  Lines keep the order in which
they were opened.  Everything is a grouped aggregate per (user, slug).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import leading_number

EDITS = ("add", "set", "remove", "clear")


def browser_edits(events: DataFrame) -> DataFrame:
    """Logged cart events as edits: user_id, seq, ts, op, slug, qty, price.

    Only edits by signed-in users count, and those that name no product change nothing. Slugs are lower-cased, since an event may write one
    differently from the line that it means. Copies of an event are kept.
    """
    return events.filter(F.col("kind").isin(*EDITS) & F.col("user_id").isNotNull()
                         & (F.col("slug").isNotNull() | (F.col("kind") == "clear"))).select(
        "user_id", F.col("event_id").alias("seq"), F.col("occurred_at").cast("timestamp").alias("ts"), F.col("kind").alias("op"),
        F.lower("slug").alias("slug"), "qty", F.round(leading_number(F.replace("price", F.lit(","), F.lit("."))), 2).try_cast("decimal(10,2)").alias("price"))


def cart_replay(events: DataFrame) -> DataFrame:
    """Final cart lines: user_id, position, slug, quantity, price."""
    clears = events.filter(F.col("op") == "clear").groupBy("user_id").agg(F.max("seq").alias("_clear"))
    ev = events.filter(F.col("op") != "clear")
    reset = (F.col("op") == "remove") | ((F.col("op") == "set") & (F.coalesce(F.col("qty"), F.lit(0)) < 1))
    resets = ev.groupBy("user_id", "slug").agg(F.max(F.when(reset, F.col("seq"))).alias("_reset"))
    after = (ev.join(resets, ["user_id", "slug"]).join(clears, "user_id", "left")
             .withColumn("_r", F.greatest("_reset", "_clear"))
             .filter(F.col("_r").isNull() | (F.col("seq") > F.col("_r"))))
    opened = after.groupBy("user_id", "slug").agg(
        F.min(F.when(F.col("op") == "add", F.col("seq"))).alias("_open"))
    a = after.join(opened, ["user_id", "slug"]).filter(F.col("_open").isNotNull() & (F.col("seq") >= F.col("_open")))
    sets = (a.filter(F.col("op") == "set").groupBy("user_id", "slug")
            .agg(F.max_by("qty", "seq").alias("_set_qty"), F.max("seq").alias("_set_seq")))
    b = a.join(sets, ["user_id", "slug"], "left")
    agg = b.groupBy("user_id", "slug", "_open", "_set_qty", "_set_seq").agg(
        F.count_if((F.col("op") == "add") & (F.col("_set_seq").isNull() | (F.col("seq") > F.col("_set_seq"))))
        .alias("_adds"),
        F.min_by("price", F.when(F.col("op") == "add", F.col("seq"))).alias("price"))
    qty = F.coalesce(F.col("_set_qty"), F.lit(0)) + F.col("_adds")
    w = Window.partitionBy("user_id").orderBy("_open")
    return agg.select("user_id", F.row_number().over(w).cast("int").alias("position"), "slug",
                      qty.cast("int").alias("quantity"), "price")
