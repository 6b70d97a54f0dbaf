"""Stretches of words that repeat themselves within one text.

A run is a stretch of words in which each word equals the one a period before it, and which no
neighbouring word extends. All runs of a text are found with its suffix array: two suffixes that
part after exactly d words and stand d words apart begin a square of period d that ends where its
run ends. For each interval of suffixes with a common beginning, only those outside its largest
part look for such a partner. Squares are then rolled to the left as far as they go.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Texts are searched together up to this many characters; a longer one is searched alone.
CHARS_AT_ONCE = 1 << 21

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False)


class Runs(NamedTuple):
    """Runs in order of start and period; the smallest period of each."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def sort_suffixes(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes in order, and their places by the first 1, 2, 4, ... symbols.

    Suffixes with the same first symbols share a place; in the last list no two do. The symbols
    are whole numbers, and one that occurs once closes each text.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    own = codes[order]
    place = np.maximum.accumulate(np.where(np.concatenate(([True], own[1:] != own[:-1])), np.arange(n), 0))
    ranks = [np.empty(n, np.int32)]
    ranks[0][order] = place
    width = 1
    while True:
        shared = np.concatenate((place[1:] == place[:-1], [False]))
        shared[1:] |= shared[:-1].copy()
        at = np.flatnonzero(shared)
        if not len(at):
            return order, ranks
        keys = place[at] * n + ranks[-1][order[at] + width]
        by_key = np.argsort(keys, kind="stable")
        order[at], keys = order[at[by_key]], keys[by_key]
        place[at] = np.maximum.accumulate(np.where(np.concatenate(([True], keys[1:] != keys[:-1])), at, 0))
        ranks.append(ranks[-1].copy())
        ranks[-1][order[at]] = place[at]
        width *= 2


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first symbols the different suffixes a and b share."""
    shared = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 2, -1, -1):
        shared += (ranks[k][a + shared] == ranks[k][b + shared]).astype(np.int64) << k
    return shared


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each positive value, the last place before it with a smaller one."""
    near = np.arange(-1, len(values) - 1)
    unsure = np.flatnonzero(values > 0)
    while len(unsure):
        unsure = unsure[values[near[unsure]] >= values[unsure]]
        near[unsure] = near[near[unsure]]
    return near


def _candidates(common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of suffixes that look for a partner, with the depth, first and last place of their interval.

    common[k] is what the suffixes at places k - 1 and k share; it begins and ends with 0.
    """
    n = len(common) - 1
    before, after = _nearest_smaller(common), n - _nearest_smaller(common[::-1])[::-1]
    inner = np.flatnonzero(common > 0)
    intervals = np.unique(before[inner] * (n + 1) + after[inner])
    lone = np.flatnonzero(np.maximum(common[:-1], common[1:]) > 0)
    first = np.concatenate((intervals // (n + 1), lone))
    behind = np.concatenate((intervals % (n + 1), lone + 1))
    border = np.where(common[first] >= common[behind], first, behind)
    inside = common[border] > 0
    first, behind, border = first[inside], behind[inside], border[inside]
    parent = before[border] * (n + 1) + after[border]
    by_size = np.lexsort((behind - first, parent))
    small = by_size[:-1][parent[by_size[1:]] == parent[by_size[:-1]]]
    sizes = (behind - first)[small]
    ends = np.cumsum(sizes)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[small] - ends + sizes, sizes)
    border = np.repeat(border[small], sizes)
    return places, common[border], before[border], after[border] - 1


def find_runs(codes: np.ndarray) -> Runs:
    """All runs of two periods or more in texts of symbols, each text closed by a symbol of its own."""
    order, ranks = sort_suffixes(codes)
    place = ranks[-1]
    common = np.zeros(len(codes) + 1, np.int64)
    common[1:-1] = _common(ranks, order[:-1], order[1:])
    places, depth, low, high = _candidates(common)
    own = order[places]
    squares = []
    for partner in (own + depth, own - depth):
        there = place[np.clip(partner, 0, len(codes) - 1)]
        found = (partner >= 0) & (low <= there) & (there <= high)
        start, period = np.minimum(own, partner)[found], depth[found]
        parts = codes[start + period] != codes[start + 2 * period]
        squares.append(np.stack((start[parts], period[parts])))
    start, period = np.concatenate(squares, axis=1)
    end = start + 2 * period
    for k in range(len(ranks) - 2, -1, -1):
        back = np.maximum(start - (1 << k), 0)
        start = np.where((start >= 1 << k) & (ranks[k][back] == ranks[k][back + period]), back, start)
    # A square of several periods lies in the same stretch as that of one: the smallest counts.
    by_start = np.lexsort((period, end, start))
    start, end, period = start[by_start], end[by_start], period[by_start]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    by_start = np.lexsort((period, start))
    return Runs(start[by_start], (end - start)[by_start], period[by_start])


def _search(texts: list[str | None], least: int, times: int) -> tuple[list[int], list[list[dict]], list[str]]:
    """Number of words, runs and collapsed text of each text."""
    words = [_WORD.findall(text or "") for text in texts]
    bounds = np.cumsum([0, *(len(own) + 1 for own in words)])
    codes = np.arange(bounds[-1])
    for own, at in zip(words, bounds):
        # Each word is named by the place of its last occurrence, so texts share no names.
        last = dict(zip(own, range(at, at + len(own))))
        codes[at : at + len(own)] = np.fromiter(map(last.__getitem__, own), np.int64, len(own))
    start, length, period = find_runs(codes)
    long = (length >= least) & (length >= times * period)
    start, length, period = start[long], length[long], period[long]
    owner = np.searchsorted(bounds, start, "right") - 1
    runs: list[list[dict]] = [[] for _ in texts]
    kept = {}
    for i, s, n, p in zip(owner.tolist(), (start - bounds[owner]).tolist(), length.tolist(), period.tolist()):
        runs[i].append({"start": s, "length": n, "period": p})
        kept.setdefault(i, np.ones(len(words[i]), bool))[s + p : s + n] = False
    collapsed = [" ".join(own if i not in kept else [own[k] for k in np.flatnonzero(kept[i])]) for i, own in enumerate(words)]
    return [len(own) for own in words], runs, collapsed


def collapse_runs(docs: DataFrame, carry: list[str], least: int = 6, times: int = 4) -> DataFrame:
    """Find the runs of every text and leave one period of each.

    Words are what white space separates, numbered from 0. A run counts if it has least words or
    more and times periods or more. Returns carried (a struct of the columns in carry), n_words,
    runs (start, length, period; by start, then period) and collapsed, the words outside of runs or in a
    run's first period, joined by single spaces. Null and empty texts have no runs and an empty
    collapsed text; repeated rows are treated alike, and an empty table gives none. A text is
    searched in one piece, with about 150 bytes of memory a word, 300 if most of it repeats.
    """
    rows = docs.select(F.col("text").cast("string"), F.struct(*carry).alias("carried"))
    schema = T.StructType([rows.schema["carried"], T.StructField("n_words", T.LongType()),
                           T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def search(batches):
        for batch in batches:
            texts, at = batch.column("text").to_pylist(), 0
            while at < len(texts):
                end, chars = at + 1, len(texts[at] or "")
                while end < len(texts) and (chars := chars + len(texts[end] or "")) <= CHARS_AT_ONCE:
                    end += 1
                counts, runs, collapsed = _search(texts[at:end], least, times)
                yield pa.record_batch([batch.column("carried").slice(at, end - at), pa.array(counts, pa.int64()),
                                       pa.array(runs, pa.list_(pa.struct([(f.name, pa.int64()) for f in RUNS.elementType]))),
                                       pa.array(collapsed, pa.string())], names=schema.names)
                at = end

    return rows.mapInArrow(search, schema)


def strongest_runs(docs: DataFrame) -> DataFrame:
    """How each text (doc_id, text) repeats itself: its number of runs and the one with most periods.

    That one is given by start, length, period and exponent_milli (its periods in thousandths), null
    without runs; equally many periods go to the smaller start, then the smaller period. runs_sha256
    is the digest of all runs as lines of start,length,period; collapsed_sha256 that of the collapsed text.
    """
    found = collapse_runs(docs, ["doc_id"])

    def stronger(best, run):
        ahead, behind = run["length"] * best["period"], best["length"] * run["period"]
        return F.when(best.isNull() | (ahead > behind), run).otherwise(best)

    best = F.aggregate("runs", F.lit(None).cast(RUNS.elementType), stronger)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select("carried.doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
