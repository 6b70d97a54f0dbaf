"""Packing documents into training sequences of a fixed number of tokens.

Only how many pieces there are of each length matters for a good packing, so the plan is made on
that histogram, which has no more entries than a sequence has tokens, and then dealt out to the
pieces by their rank among those of their length. Pieces of over a third of a sequence come at
most twice in one: each is matched with the longest that still fits. Shorter ones go where they
leave the smallest gap.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .encoding import KEPT_WORDS, definition, encoded
from .stored import stored

PIECES = "doc_id long, piece int, start long, length int, tokens binary, part int, nth long"
SLOTS = pa.schema([("slot_length", pa.int32()), ("first", pa.int64()), ("pieces", pa.int64()), ("sequence", pa.int64()), ("place", pa.int32())])

_ROWS = 256


def cut_pieces(docs: DataFrame, tokenizer: str, end: int, capacity: int, kept_words: int = KEPT_WORDS) -> DataFrame:
    """Encode docs (doc_id, text) and cut those longer than capacity; the first piece takes the remainder.

    tokens holds a piece's ids as little-endian unsigned 32-bit integers. part and nth number the
    pieces of one length: those of the same task count up from 0.
    """

    def cut(batches):
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                rows = batch.slice(at, _ROWS)
                out = []
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoded(rows, tokenizer, end, kept_words)):
                    n = len(ids) // 4
                    cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for piece, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
                        out.append((doc_id, piece, lo, hi - lo, ids[4 * lo : 4 * hi], part, seen[hi - lo]))
                        seen[hi - lo] += 1
                schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                                    ("tokens", pa.binary()), ("part", pa.int32()), ("nth", pa.int64())])
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Slots (length, first, pieces, sequence, place) for counts of pieces by length.

    The pieces of a length that rank from first on go, one each, to the sequences from sequence on,
    behind place earlier tokens.
    """
    left = {n: c for n, c in counts.items() if c}
    dealt = dict.fromkeys(left, 0)
    slots: list[tuple[int, int, int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # free tokens, first sequence, sequences
    sequences = 0

    def put(length: int, gap: tuple[int, int, int]) -> None:
        """One piece in each sequence of gap, or as many as are left."""
        free, first, many = gap
        m = min(many, left[length])
        slots.append((length, dealt[length], m, first, capacity - free))
        dealt[length] += m
        left[length] -= m
        if free > length:
            insort(gaps, (free - length, first, m))
        if many > m:
            insort(gaps, (free, first + m, many - m))

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            fit = next((n for n in reversed(large) if n <= capacity - length and left[n] > (n == length)), None)
            m = left[length] if fit is None else min(left[length], left[fit]) if fit != length else left[length] // 2
            put(length, (capacity, sequences, m))
            if fit is not None:
                gaps.remove(pair := (capacity - length, sequences, m))
                put(fit, pair)
            sequences += m
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length, -1, 0))
            if at == len(gaps):
                each = capacity // length
                insort(gaps, (capacity, sequences, -(-left[length] // each)))
                sequences += gaps[-1][2]
            put(length, gaps.pop(at))
    return slots


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces that are numbered as by cut_pieces, and drop the numbers.

    pieces must be a written table, since it is read twice. The driver gets its histogram of
    lengths, at most capacity rows, and the broadcast plan has a few slots for each length. How many
    pieces of each length earlier tasks have is broadcast too, as one small map for each task, so
    that the pieces with their tokens stay where they are read.
    """
    counts = pieces.groupBy("part", "length").agg(F.max("nth").alias("last"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("base", F.coalesce(F.sum(F.col("last") + 1).over(earlier), F.lit(0)))
    bases = ranks.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("length", "base"))).alias("bases"))
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum(F.col("last") + 1).alias("n")).collect()}
    # An Arrow table reaches the executors without Python workers, which a list of rows would start.
    slots = pieces.sparkSession.createDataFrame(pa.Table.from_pylist([dict(zip(SLOTS.names, s)) for s in plan_sequences(totals, capacity)], SLOTS))
    ranked = pieces.join(F.broadcast(bases), "part").withColumn("rank", F.col("bases")[F.col("length")] + F.col("nth")).drop("part", "nth", "bases")
    return (ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & F.expr("rank >= first and rank < first + pieces"))
            .withColumn("sequence_id", F.expr("sequence + rank - first")).withColumn("offset", F.col("place").cast("long"))
            .drop("rank", "slot_length", "first", "pieces", "sequence", "place"))


def pack_texts(docs: DataFrame, tokenizer: str, end: int, capacity: int = 1024, kept_words: int = KEPT_WORDS) -> DataFrame:
    """Pack docs (doc_id, text) into sequences: doc_id, piece, start, length, tokens, sequence_id, offset.

    A document's ids are followed by end. Null texts are empty and take one token; a null doc_id
    and rows that repeat one are packed like others. Other columns are ignored. Each worker remembers
    the ids of kept_words words: fewer take less memory and more time.
    """
    return place_pieces(stored(cut_pieces(docs, tokenizer, end, capacity, kept_words), "pieces", compression="zstd"), capacity)


def packed_documents(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents packed into sequences of 1024 tokens, with a checksum of each piece's ids in place of them."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    pieces = stored(cut_pieces(docs, definition("byte_bpe_50k.json", tokenizer_dir), end=2, capacity=1024), "pieces", compression="zstd")
    pieces = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return place_pieces(pieces, 1024).select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset")
