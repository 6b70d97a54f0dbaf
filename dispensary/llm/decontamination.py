"""Finding and removing passages of test sets in training texts.

Each shard of the corpus gets an FM-index, and all phrases of the test set are searched in it at
once. Words that no test item has can't be part of a phrase, so the index holds only runs of words
of the test set that are long enough for one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .fm_index import FmIndex
from .stored import stored
from .words import ALNUM, hash_words

#: Characters of test items that are searched in one pass over the corpus. More take more passes.
ITEMS_AT_ONCE = 32_000_000


class Phrases(NamedTuple):
    """Distinct word windows, as numbers into words from 2 on, and the items that have each."""

    words: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray
    items: list[str | None]


def _phrases(items: pa.Table, size: int) -> Phrases:
    rows, owners = [], []
    for batch in items.combine_chunks().to_batches():
        for block in hash_words(batch.column("text"), ALNUM):
            for i, (lo, hi) in enumerate(zip(block.bounds[:-1], block.bounds[1:])):
                own = block.hashes[lo:hi]
                k = min(size, len(own))
                if k:
                    windows = np.zeros((len(own) - k + 1, size), np.uint64)
                    windows[:, size - k :] = np.lib.stride_tricks.sliding_window_view(own, k)
                    rows.append(windows)
                    owners += [block.first + i] * len(windows)
    windows = np.concatenate(rows) if rows else np.zeros((0, size), np.uint64)
    words = np.unique(windows[windows > 0])
    numbers = np.where(windows > 0, np.searchsorted(words, windows) + 2, 0)
    numbers, which = np.unique(numbers, axis=0, return_inverse=True)
    pairs = np.unique(np.stack((which.ravel(), np.array(owners, np.int64)), 1), axis=0)
    return Phrases(words, numbers, (numbers > 0).sum(1), pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(numbers) + 1)),
                   items.column("item_id").to_pylist())


def _runs(hashes: np.ndarray, bounds: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The runs of known words that could hold a phrase, each behind a 1, and where each word was."""
    at = np.minimum(np.searchsorted(phrases.words, hashes), len(phrases.words) - 1)
    known = phrases.words[at] == hashes
    first = np.zeros(len(hashes) + 1, bool)
    first[bounds] = True
    run = np.cumsum(first[:-1] | ~known)
    kept = np.flatnonzero(known)
    run = run[kept]
    kept = kept[np.bincount(run, minlength=1)[run] >= phrases.lengths.min()] if len(kept) else kept
    run = np.cumsum(first[:-1] | ~known)[kept]
    begins = np.flatnonzero(np.diff(run, prepend=-1))
    return np.insert(at[kept] + 2, begins, 1), np.insert(kept, begins, -1)


def _find(texts: pa.Array, phrases: Phrases) -> tuple[list[int], list[np.ndarray], list[set[str | None]]]:
    """Per text: its words, the word ranges that phrases cover, and the items that the phrases are from."""
    counts, symbols, places, docs = [], [], [], []
    for block in hash_words(texts, ALNUM):
        run, place = _runs(block.hashes, block.bounds, phrases)
        doc = np.searchsorted(block.bounds, place, "right") - 1
        symbols.append(run)
        docs.append(doc + block.first)
        places.append(place - block.bounds[np.maximum(doc, 0)])
        counts += np.diff(block.bounds).tolist()
    spans, items = [np.zeros(0, np.int64)] * len(counts), [set() for _ in counts]
    symbols = np.concatenate(symbols) if symbols else np.zeros(0, np.int64)
    if not len(symbols):
        return counts, spans, items
    docs, places = np.concatenate(docs), np.concatenate(places)
    phrase, at = FmIndex(symbols, len(phrases.words) + 1).search(phrases.windows)
    if not len(at):
        return counts, spans, items
    covered = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + phrases.lengths[phrase], -1)
    hit = np.flatnonzero(np.cumsum(covered)[:-1])
    edge = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(docs[hit], prepend=-1) != 0))
    for lo, hi in zip(edge, np.append(edge[1:], len(hit))):
        spans[docs[hit[lo]]] = np.append(spans[docs[hit[lo]]], (places[hit[lo]], places[hit[hi - 1]] + 1))
    for doc, which in np.unique(np.stack((docs[at], phrase), 1), axis=0).tolist():
        items[doc].update(phrases.items[i] for i in phrases.owners[phrases.bounds[which] : phrases.bounds[which + 1]])
    return counts, spans, items


def _merged(a: np.ndarray, b: np.ndarray) -> list[int]:
    """The union of two lists of word ranges, each as lo, hi, lo, hi, ..."""
    out: list[int] = []
    for lo, hi in sorted([*zip(a[::2], a[1::2]), *zip(b[::2], b[1::2])]):
        if out and lo <= out[-1]:
            out[-1] = max(out[-1], int(hi))
        else:
            out += (int(lo), int(hi))
    return out


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10, carry: list[str] | None = None) -> DataFrame:
    """Search docs (doc_id, text) for every run of size words that an item (item_id, text) has.

    Words are letters, digits and characters beyond ASCII; A-Z count as a-z. An item of fewer words
    is searched as a whole. Returns doc_id, text, n_words, spans (the word ranges found, merged, as
    lo, hi, lo, hi, ...) and item_ids, sorted as text, with the columns named in carry in a struct.

    Null texts have no words. Items without words and repeated items change nothing; an item
    without id marks words but isn't listed. Without items, nothing is found.
    """
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // ITEMS_AT_ONCE
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("item_ids"),
                        F.struct(*(F.col(c) for c in carry or ["doc_id"])).alias("carried"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema])
    for k in range(passes):
        phrases = _phrases(items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow(), size)

        def search(batches, phrases=phrases):
            for batch in batches:
                spans, ids = batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist()
                if len(phrases.windows):
                    counts, more, new = _find(batch.column("text"), phrases)
                    spans = [_merged(np.array(a, int), b) if len(b) else a for a, b in zip(spans, more)]
                    ids = [sorted({*a, *b} - {None}) if b else a for a, b in zip(ids, new)]
                else:
                    counts = [n for block in hash_words(batch.column("text"), ALNUM) for n in np.diff(block.bounds).tolist()]
                yield pa.record_batch([batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int32())),
                                       pa.array(ids, pa.list_(pa.string())), batch.column("carried")], names=batch.schema.names)

        # Python steps in one task each hold a worker of their own, so every pass but the first reads a written table.
        found = (stored(found, "passes") if k else found).mapInArrow(search, schema)
    return found


def remove_passages(found: DataFrame) -> DataFrame:
    """Cut the word ranges in spans, as given by find_passages, out of text.

    found is written first: searching and cutting in one task would take two Python workers, which keep their memory.
    """

    def cut(batches):
        for batch in batches:
            texts, spans, row = batch.column("text").to_pylist(), batch.column("spans").to_pylist(), 0
            for block in hash_words(batch.column("text"), ALNUM):
                for i in range(len(block.offsets) - 1):
                    if spans[row]:
                        data, last, kept = block.data.tobytes()[block.offsets[i] : block.offsets[i + 1]], 0, []
                        for lo, hi in zip(spans[row][::2], spans[row][1::2]):
                            kept.append(data[last : block.starts[block.bounds[i] + lo] - block.offsets[i]])
                            last = block.ends[block.bounds[i] + hi - 1] - block.offsets[i]
                        texts[row] = b"".join([*kept, data[last:]]).decode()
                    row += 1
            yield batch.set_column(1, "text", pa.array(texts, pa.string()))

    return stored(found, "found-passages").mapInArrow(cut, found.schema)


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of the benchmark, and of which items."""
    docs, items = (spark.read.parquet(f"{location}/{t}.parquet") for t in ("documents", "benchmark"))
    hit = F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda n, x: n + x)
    return (find_passages(docs, items, size=10)
            .select("doc_id", "n_words", hit.alias("n_hit"),
                    F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))
