"""Exact similarity join of texts on word n-grams, filtered under several global token orders.

Two texts are linked when the Jaccard similarity of their n-gram sets reaches a threshold. Such
texts must share n-grams among the first few of each, whatever global order ranks the n-grams.
Three orders are used, and a pair is compared only if it passes all of them:

1. by hash. The first n-grams of every text form an index, which shows how common each one is;
2. by rarity within that index. Passages that many texts quote come last, so that only texts that
   share something rare meet;
3. by hash from the other end, checked on the pairs that are left.

Texts of one family often share n-grams under every order without being similar enough. Each set
therefore has a small map that holds, for every slot of the hash space, whether an odd number of its
n-grams fall there. Two maps never differ in more slots than the sets do in n-grams, so pairs whose
maps differ too much are passed over where they meet, and no link is lost.

Copies with equal sets are joined into one class first. Groups of near copies are not expanded:
all texts that share an n-gram are first compared with one of them, then with those in the same
room of bounded size, and just those that are then still in different components are compared with
each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import connected_components
from .stored import stored
from .words import SPACED, hash_words, mix, shingles

#: Bits of the map that tells which texts are worth comparing.
SIEVE = 1 << 22

#: Texts that share an n-gram and are compared with each other before all of them are.
ROOM = 256

#: 64-slot words in the parity map of a set.
PARITY_WORDS = 8

PROFILE = "doc_id long, n_shingles long, set_key long, skipped int, parity array<long>, head array<long>"


def _needed(percent: int, n: int) -> int:
    """How many n-grams a set of n shares with any set that it is linked with."""
    return -(-percent * n // 100)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        sets = []
        for words in hash_words(batch.column("text"), SPACED):
            for lo, hi in zip(words.bounds[:-1], words.bounds[1:]):
                sets.append(np.unique(shingles(words.hashes[lo:hi], size)))
        yield batch, sets


def _parity(s: np.ndarray) -> np.ndarray:
    """For each slot of the hash space, one bit: whether an odd number of n-grams fall there."""
    slots = 64 * PARITY_WORDS
    return np.packbits(np.bincount((s % np.uint64(slots)).astype(np.int64), minlength=slots) & 1).view(np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays], dtype=np.int64))).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per text: the size and hash of its set, and its first n-grams in the order by hash.

    A linked text of n n-grams shares at least k of the first n - needed(n) + k. With k in
    proportion to n, the most common k of these can be left out of the second order.
    """
    spare = 100 - percent

    def profile(batches):
        for batch, sets in _sets(batches, size):
            keys, skipped, heads = [], [], []
            for s in sets:
                n = len(s)
                keys.append(int(mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(n)])).view(np.int64)[0]) if n else None)
                skipped.append(max(1, n * spare * percent // 10_000) - 1)
                heads.append(s[: n - _needed(percent, n) + max(1, n * spare // 100)] if n else s)
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                                   pa.array(skipped, pa.int32()), _lists([_parity(s) for s in sets]), _lists(heads)],
                                  names=["doc_id", "n_shingles", "set_key", "skipped", "parity", "head"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(profile, PROFILE)


def _whole_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The sets of the texts whose doc_id is in wanted.

    A bitmap of fixed size goes to the tasks and stops most other texts before anything is shuffled.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(SIEVE)).cast("int")
    sieve = np.zeros(SIEVE, bool)
    sieve[wanted.select(bit.alias("bit")).distinct().toArrow().column("bit").to_numpy()] = True
    sent = docs.sparkSession.sparkContext.broadcast(np.packbits(sieve))

    def whole(batches):
        sieve = np.unpackbits(sent.value).astype(bool)
        passed = (batch.filter(pa.array(sieve[batch.column("bit").to_numpy()])) for batch in batches)
        for batch, sets in _sets(passed, size):
            yield pa.record_batch([batch.column("doc_id"), _lists(sets)], names=["doc_id", "shingles"])

    found = docs.filter("doc_id is not null").withColumn("bit", bit).mapInArrow(whole, "doc_id long, shingles array<long>")
    return found.join(wanted, "doc_id", "left_semi")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough; those failing the third order aren't compared."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))

    def tail(s: str):
        n = F.size(s)
        return F.slice(s, -(n - F.ceil(n * percent / 100).cast("int") + 1), n)

    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(F.arrays_overlap(tail("sa"), tail("sb")))
            .filter(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b"))


def _links_of(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join every component of the texts that meet under a gram.

    One text of every gram is compared with all others first. Those still apart are dealt to rooms and
    compared within them, which joins most families however few of their pairs are links. What is then
    still apart is compared pair by pair.
    """
    differing = " + ".join(f"bit_count(parity[{k}] ^ parity_other[{k}])" for k in range(PARITY_WORDS))
    fits = (f"least(n_shingles, n_other) * 100 >= {percent} * greatest(n_shingles, n_other)"
            f" and ({differing}) * {100 + percent} <= {100 - percent} * (n_shingles + n_other)")
    links = None
    for rooms in (None, F.ceil(F.col("members") / ROOM), F.lit(1)):
        placed = met.withColumn("component", F.col("doc_id"))
        if links is not None:
            groups = connected_components(links)
            links = groups.select(F.col("component").alias("a"), F.col("node").alias("b"))
            placed = (met.join(groups, F.col("doc_id") == F.col("node"), "left")
                      .select("gram", "doc_id", "n_shingles", "parity", F.coalesce("component", "doc_id").alias("component")))
        apart = placed.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("members"),
                                           F.min_by(F.struct(F.col("doc_id").alias("other"), F.col("n_shingles").alias("n_other"), F.col("parity").alias("parity_other"),
                                                             F.col("component").alias("other_component")),
                                                    F.xxhash64("doc_id")).alias("pivot")).filter("lo != hi")
        if rooms is None:
            pairs = placed.join(apart.select("gram", "pivot.*"), "gram").filter("component != other_component")
        else:
            placed = placed.join(apart.select("gram", "members"), "gram").withColumn("room", F.pmod(F.xxhash64("doc_id"), rooms)).drop("members")
            others = placed.toDF("gram", "other", "n_other", "parity_other", "other_component", "room")
            pairs = placed.join(others, ["gram", "room"]).filter("doc_id < other and component != other_component")
        pairs = pairs.filter(fits).select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
        found = stored(_linked(pairs, sets, percent), "links")
        links = found if links is None else links.union(found)
    return links


def similar_texts(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of docs (doc_id, text): n_shingles and component_id, the smallest linked doc_id.

    Words end at white space and A-Z count as a-z. A set holds the distinct runs of size words, or
    the whole sequence of a shorter text. Sets are linked when 100 * shared >= percent * union, and
    components join texts over any number of links.

    Null or blank texts have no n-grams and are linked with nothing: their component is their own
    id. A null doc_id keeps its row with a null component, and links nothing. Rows that repeat a
    doc_id are each returned; their component is the smallest one reached by any of them. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = stored(_profiles(docs, size, percent).withColumn("row", F.monotonically_increasing_id()), "profiles")
    named = profiles.filter("doc_id is not null and set_key is not null")
    classes = named.groupBy("set_key", "n_shingles").agg(F.min(F.struct("doc_id", "row", "skipped")).alias("first"))
    firsts = classes.select("first.*", "n_shingles")
    grams = named.select(F.explode("head").alias("gram"), "row")
    common = grams.groupBy("gram").agg(F.count("*").alias("uses")).filter("uses > 1")
    by_rarity = Window.partitionBy("row").orderBy(F.desc("uses"), F.desc("gram"))
    rare = (grams.join(common, "gram").join(firsts, "row").withColumn("place", F.row_number().over(by_rarity))
            .filter("place > skipped").select("gram", "row"))
    rare = stored(rare, "rare")
    members = [F.count("*"), F.bit_xor(F.xxhash64("row")), F.bit_xor(F.xxhash64("row", F.lit(1)))]
    meetings = rare.groupBy("gram").agg(*(m.alias(f"m{k}") for k, m in enumerate(members))).filter("m0 > 1").groupBy("m0", "m1", "m2").agg(F.min("gram").alias("gram"))
    texts = profiles.select("row", "doc_id", "n_shingles", "parity")
    rare = stored(rare.join(meetings.select("gram"), "gram").join(texts, "row").select("gram", "doc_id", "n_shingles", "parity"), "meetings")
    sets = stored(_whole_sets(docs, rare.select("doc_id").distinct(), size).distinct(), "sets")
    links = _links_of(rare, sets, percent)

    copies = (named.join(classes.withColumn("a", F.col("first.doc_id")), ["set_key", "n_shingles"]).filter("doc_id != a")
              .select("a", F.col("doc_id").alias("b")))
    found = connected_components(links.union(copies))
    return (profiles.join(found, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Near copies among documents: four-word n-grams, 85 percent of the union shared."""
    return similar_texts(spark.read.parquet(f"{location}/documents.parquet"), size=4, percent=85)
