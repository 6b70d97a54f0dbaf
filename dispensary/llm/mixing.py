"""Mixing the sources of a corpus to target weights.

Each source's documents are shuffled, laid end to end and cut into blocks of equally many words. The
mix is a sequence of slots, each dealt to a source by a van der Corput point: these points spread so
evenly that any stretch of the sequence holds the sources in about their shares. A source's first
slot takes its first block, and so on; behind its last document it begins anew. All steps are
DataFrame operations, and nothing but one row for each source is gathered by source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ordering import global_position, materialize
from .stored import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block.
BLOCK = 1024
#: Points made from one row at a time.
POINTS_AT_ONCE = 1 << 16


def _with_start(rows: DataFrame, order: Sequence[Column], size: str, name: str) -> DataFrame:
    """Add the sum of size over all rows that come before, kept in a table of its own."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(rows.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.sum(size).alias("_size")).select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_base"))
    before = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_before", F.coalesce(F.sum(size).over(before), F.lit(0)))
    return local.join(F.broadcast(parts), "_part").withColumn(name, F.col("_base") + F.col("_before")).drop("_at", "_part", "_base", "_before")


def share_words(sources: DataFrame, share: float, repeats: int) -> DataFrame:
    """Add target, the words that each source (source_size, weight) gives to a mix.

    The mix has share times the words of all sources, divided by weight. No source gives more than
    repeats times what it has; what is left over goes to the others by weight, until none is above.
    """
    cap, total, full, level = F.col("source_size") * F.lit(float(repeats)), None, -1, 0.0
    while True:
        at_cap = F.col("weight") * level >= cap
        now = sources.agg(F.sum("source_size").alias("size"), F.count_if(at_cap).alias("full"), F.sum(F.when(at_cap, cap)).alias("taken"),
                          F.sum(F.when(~at_cap, F.col("weight"))).alias("weight")).first()
        total = share * (now["size"] or 0)
        if now["full"] == full or not now["weight"]:
            return sources.withColumn("target", F.when(at_cap, cap).otherwise(F.col("weight") * level) if now["weight"] else cap)
        full, level = now["full"], (total - (now["taken"] or 0.0)) / now["weight"]


def _slots(sources: DataFrame, block: int) -> DataFrame:
    """number (of a source), block and slot: where in the mix each block stands."""
    wanted = sources.select("number", F.ceil(F.floor("target") / block).alias("blocks")).filter("blocks > 0")
    wanted = _with_start(wanted, [F.col("number")], "blocks", "first")
    total = wanted.agg(F.sum("blocks")).first()[0] or 1
    # All fractions of this many bits are points, so that each source gets at least as many as it has blocks.
    bits = total.bit_length() + 1
    scale = float(1 << bits) / total
    lo, hi = F.ceil(F.col("first") * scale), F.ceil((F.col("first") + F.col("blocks")) * scale)
    ranges = wanted.select("number", "blocks", lo.alias("lo"), hi.alias("hi"))
    starts = ranges.select("*", F.explode(F.sequence("lo", F.col("hi") - 1, F.lit(POINTS_AT_ONCE))).alias("from")).repartition("from")
    points = starts.select("number", "blocks", "lo", F.explode(F.sequence("from", F.least("hi", F.col("from") + POINTS_AT_ONCE) - 1)).alias("point"))
    mirrored = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    ranked = global_position(points.select("number", "blocks", "lo", mirrored.alias("slot")), [F.col("number"), F.col("slot")], "rank", start=0)
    return ranked.select("number", (F.col("rank") - F.col("lo")).alias("block"), "slot", "blocks").filter("block < blocks").drop("blocks")


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, repeats: int = 2, block: int = BLOCK, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """How to mix docs (doc_id, source, text) by the weights of their sources (source, weight).

    Returns two tables. The first has a row for each document: doc_id, size (its words), source,
    source_size, target and place, which tells rows apart that repeat a doc_id. The second is the mix: slot and
    place_in_slot give the order, doc_id, place, word and words which words of which document stand there.

    A source gives the whole words of its target, and no document is taken more than repeats times. A
    null source is one of its own, null texts have no words, and an empty table gives an empty mix.
    Sources without a weight give nothing. Reruns over the same rows give the same.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = _with_start(docs.select("doc_id", "source", size.alias("size")),
                        [F.col("source").asc_nulls_last(), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), F.col("size")], "size", "place")
    sized = stored(sized, "sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("source_place"))
    given = weights.groupBy("source").agg(F.max("weight").cast("double").alias("weight")).withColumnRenamed("source", "named")
    sources = sources.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").fillna(0.0, ["weight"])
    sources = global_position(sources, [F.col("source").asc_nulls_last()], "number")
    sources = materialize(share_words(sources, share, repeats))
    known = sources.withColumnRenamed("source", "named")
    all_docs = stored(sized.join(known, F.col("source").eqNullSafe(F.col("named"))).drop("named", "weight"), "shares")

    again = all_docs.filter("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    start = F.col("place") - F.col("source_place") + F.col("turn") * F.col("source_size")
    laid = again.select("doc_id", "place", "number", start.alias("lo"), F.least(start + F.col("size"), F.floor("target")).alias("hi")).filter("lo < hi")
    pieces = laid.withColumn("block", F.explode(F.sequence(F.expr(f"lo div {block}"), F.expr(f"(hi - 1) div {block}"))))
    first, last = F.greatest("lo", F.col("block") * block), F.least("hi", (F.col("block") + 1) * block)
    mix = (pieces.join(_slots(sources, block), ["number", "block"])
           .select("slot", (first - F.col("block") * block).alias("place_in_slot"), "doc_id", "place", (first - F.col("lo")).alias("word"), (last - first).alias("words")))
    return all_docs.select("doc_id", "size", "source", "source_size", "target", "place"), mix


def mixed_documents(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document a mix takes in which the sources, in order of name, weigh 3, 1, 2, 3, 1, ...

    Columns: doc_id, size, source_size, target (the words its source gives) and taken (the words taken
    of the document, counted each time).
    """
    docs = spark.read.parquet(f"{location}/documents.parquet")
    numbered = global_position(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "k", start=0)
    weights = numbered.select("source", F.get(F.array(*map(F.lit, (3.0, 1.0, 2.0))), (F.col("k") % 3).cast("int")).alias("weight"))
    shares, mix = plan_mix(docs, weights)
    # Only documents without words share a place with another.
    taken = mix.groupBy("place").agg(F.sum("words").alias("taken"))
    return (shares.join(taken, (shares["place"] == taken["place"]) & (F.col("size") > 0), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
