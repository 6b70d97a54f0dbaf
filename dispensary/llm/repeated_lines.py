"""Removing passages of several lines that repeat across a corpus.

A passage is a run of lines that an earlier place has too. A rolling hash over each pair of adjacent
lines chooses boundaries by what the lines say, so a passage has the same ones wherever it stands: of
any two adjacent pairs, the one with the smaller hash is a boundary. Boundaries that repeat mark where
to look; there, all chunks of CHUNK lines are compared, first by hash and then by their bytes. Every
line of a repeated chunk is cut out. All of it runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .stored import stored

#: A line ends behind a line break or a sentence, so that a passage within one long line has lines too.
LINE_END = r"(?:(?<=\n)|(?<=[.!?] ))(?!\z)"
#: Lines of a chunk. Passages of fewer lines stay, as do those without a chunk of LEAST_CHARS characters.
CHUNK, LEAST_CHARS = 3, 80
#: Columns with the hashes of a chunk's lines.
SAME = [f"line{k}" for k in range(CHUNK)]
#: Groups of 64 slots in a map of hashes, which tells what needs a closer look.
SLOTS = 1 << 20


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """then(value), with value computed once however often then uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), LINE_END)


def _boundaries(hashes: Column) -> Column:
    """Lines with a boundary behind them, as structs of at and hash, from the hashes of a text's lines."""
    pairs = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
    return _let(pairs, lambda pairs: F.filter(
        F.transform(pairs, lambda p, i: F.when(~((p > F.get(pairs, i - 1)) & (p > F.get(pairs, i + 1))), F.struct(i.alias("at"), p.alias("hash")))),
        lambda boundary: boundary.isNotNull()))


def _merged(spans: Column) -> Column:
    """The lines of overlapping or adjacent spans as few ranges, in order."""

    def ranges(at: Column) -> Column:
        los = F.filter(at, lambda x, i: (i == 0) | (F.get(at, i - 1) < x - 1))
        his = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) > x + 1))
        return _let(his, lambda his: F.transform(los, lambda lo, k: F.struct(lo.alias("lo"), (F.get(his, k) + 1).alias("hi"))))

    return _let(F.array_sort(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["lo"], s["hi"] - 1))))), ranges)


def _left(lines: Column, removed: Column) -> Column:
    """The text of lines without the removed ranges."""

    def before(hi: Column, k: Column) -> Column:
        lo = F.coalesce(F.get(removed, k)["lo"], F.size(lines))
        return F.array_join(F.slice(lines, hi + 1, lo - hi), "")

    return F.array_join(F.transform(F.concat(F.array(F.lit(0)), removed["hi"]), before), "")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text and any other columns) without repeated passages, and what was removed.

    Returns a struct row with the columns of docs, and removed, the line ranges cut out of its text.
    The occurrence with the smallest doc_id stays, within a text the first; a null doc_id comes first.

    Rows with equal doc_id and text count as one document and are all treated alike. Null and empty
    texts stay as they are, and an empty table gives an empty one. A text that consists of repeated
    passages only becomes empty.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    lines = F.transform(_lines(F.col("row.text")), lambda x: F.struct(F.xxhash64(x).alias("hash"), F.length(x).alias("size")))
    hashed = stored(rows.select("key", F.col("row.doc_id").alias("doc_id"), lines.alias("lines")).filter(F.size("lines") >= CHUNK), "line-hashes")
    chunks, firsts = _repeated(hashed)
    passages = stored(_passages(chunks, firsts), "passages")
    return _without(rows, passages.filter(F.size("removed") > 0), _unequal(rows, passages, firsts))


def _repeated(hashed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chunks that may be repeated, by the hashes of their lines, and the first occurrence of each that is."""
    boundaries = hashed.select("key", F.explode(_boundaries(F.col("lines.hash"))).alias("boundary")).select("key", "boundary.*")
    twice = boundaries.groupBy("hash").count().filter("count > 1").select("hash")
    near = boundaries.join(twice, "hash", "left_semi").groupBy("key").agg(F.collect_set("at").alias("near"))
    # Every chunk has a boundary behind its first or its second line.
    starts = F.array_distinct(F.flatten(F.transform("near", lambda at: F.array(at - 1, at))))
    chunks = F.transform(F.filter(starts, lambda lo: (lo >= 0) & (lo + CHUNK <= F.size("lines"))), lambda lo: F.struct(lo.alias("lo"), F.slice("lines", lo + 1, CHUNK).alias("own")))
    size = sum(F.col("chunk.own")[k]["size"] for k in range(CHUNK))
    chunks = stored(hashed.join(near, "key").select("key", "doc_id", F.explode(chunks).alias("chunk")).filter(size >= LEAST_CHARS)
                    .select("key", "doc_id", "chunk.lo", *(F.col("chunk.own")[k]["hash"].alias(SAME[k]) for k in range(CHUNK))).distinct(), "chunks")
    firsts = chunks.groupBy(*SAME).agg(F.min(F.struct("doc_id", "key", "lo")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return chunks, stored(firsts, "first-chunks")


def _passages(chunks: DataFrame, firsts: DataFrame) -> DataFrame:
    """For each key with repeated chunks, the line ranges to cut (removed), which may be none.

    Where a chunk overlaps its own first occurrence, only the lines behind that one go.
    """
    own, end = F.col("key") == F.col("first.key"), F.col("lo") + CHUNK
    cut = F.when(own & (F.col("lo") == F.col("first.lo")), end).when(own, F.greatest("lo", F.col("first.lo") + CHUNK)).otherwise(F.col("lo"))
    found = chunks.join(firsts, SAME).groupBy("key").agg(F.collect_set(F.when(cut < end, F.struct(cut.alias("lo"), end.alias("hi")))).alias("removed"))
    return found.select("key", _merged(F.col("removed")).alias("removed"))


def _touched(rows: DataFrame, hashes: DataFrame, column: str, among: bool = True) -> DataFrame:
    """The rows whose hash in column is in a slot that hashes use, or those in no such slot.

    The map of slots has a bounded size, so it goes to the rows and most of them need no shuffle.
    """
    group, bit = F.pmod(column, F.lit(SLOTS)), F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(column, 58).cast("int"))
    used = hashes.groupBy(group.alias("group")).agg(F.bit_or(bit).alias("used"))
    hit = F.coalesce(F.col("used"), F.lit(0)).bitwiseAND(bit) != 0
    return rows.withColumn("group", group).join(F.broadcast(used), "group", "left").filter(hit if among else ~hit).drop("group", "used")


def _unequal(rows: DataFrame, passages: DataFrame, firsts: DataFrame) -> list[int]:
    """Hashes that lines like those of repeated chunks share although their bytes differ: hardly ever any.

    The lines are picked where the texts are read, so that no whole text is shuffled for this.
    """
    lines = _touched(rows, passages, "key").select(F.explode(_lines(F.col("row.text"))).alias("line")).withColumn("hash", F.xxhash64("line"))
    different = _touched(lines, firsts.select(F.explode(F.array(*SAME)).alias("hash")), "hash").select("line").distinct()
    return [r.hash for r in different.groupBy(F.xxhash64("line").alias("hash")).count().filter("count > 1").collect()]


def _without(rows: DataFrame, removed: DataFrame, unequal: list[int]) -> DataFrame:
    """Cut line ranges out of their texts, but for those with a line whose hash is among unequal."""

    def clean(lines: Column) -> Column:
        doubtful = lambda s: F.exists(F.slice(lines, s["lo"] + 1, s["hi"] - s["lo"]), lambda x: F.xxhash64(x).isin(unequal))
        sound = F.filter("removed", lambda s: ~doubtful(s)) if unequal else F.col("removed")
        return _let(sound, lambda sound: F.struct(sound.alias("removed"), _left(lines, sound).alias("text")))

    nothing = F.array().cast("array<struct<lo:int,hi:int>>").alias("removed")
    cut = (_touched(rows, removed, "key").join(removed, "key", "left")
           .select("row", F.when(F.col("removed").isNotNull(), _let(_lines(F.col("row.text")), clean)).alias("clean")))
    cut = cut.select(F.when(F.size("clean.removed") > 0, F.col("row").withField("text", F.col("clean.text"))).otherwise(F.col("row")).alias("row"),
                     F.coalesce("clean.removed", nothing).alias("removed"))
    return cut.union(_touched(rows, removed, "key", among=False).select("row", nothing))


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Documents without repeated passages: doc_id, the text left, and how many lines were removed."""
    cleaned = remove_repeated_lines(spark.read.parquet(f"{location}/documents.parquet"))
    lines = F.aggregate("removed", F.lit(0), lambda n, r: n + r["hi"] - r["lo"])
    return cleaned.select("row.doc_id", "row.text", lines.alias("removed_lines"))
