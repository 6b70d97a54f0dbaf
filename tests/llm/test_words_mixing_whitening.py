"""Repeated words, source mixing and whitening against plain Python versions, on small made-up rows."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispensary.llm import mixing, repeated_words, whitening
from tests.conftest import spark

__all__ = ["spark"]


def _plain_runs(words, least, times):
    """Try every period at every place."""
    runs, n = [], len(words)
    for period in range(1, n // 2 + 1):
        at = 0
        while at + period < n:
            start = at
            while at + period < n and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            smaller = any(words[start : start + length - q] == words[start + q : start + length] for q in range(1, period))
            if at > start and length >= max(least, times * period) and not smaller:
                runs.append((start, length, period))
            at += at == start
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_period(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice("aab") for _ in range(rng.randint(0, 40))) for _ in range(150)]
    texts += [" ".join([rng.choice("abcd") for _ in range(rng.randint(1, 9))] * rng.randint(2, 9)) for _ in range(150)]
    texts += [None, "", " \t\n", "A a A a A a A a", "x y " * 9, "ab " * 50_000, texts[0]]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    for least, times in ((6, 4), (2, 2)):
        found = {r.carried.doc_id: r for r in repeated_words.collapse_runs(docs, ["doc_id", "runs"], least, times).collect()}
        assert len(found) == len(texts)
        for k, text in enumerate(texts):
            words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
            runs = _plain_runs(words, least, times) if len(words) < 1000 else [(0, len(words), 1)]
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert [tuple(r) for r in found[k].runs] == runs and found[k].n_words == len(words)
            assert found[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_strongest_run_of_each_text(spark):
    texts = ["a a a a a a b c b c b c b c b c b c b c", "a a a a a a x b b b b b b", "one two", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r)[:6] for r in repeated_words.strongest_runs(docs).collect())
    assert found == [(0, 2, 6, 14, 2, 7000), (1, 2, 0, 6, 1, 6000), (2, 0, None, None, None, None), (3, 0, None, None, None, None)]
    assert repeated_words.strongest_runs(docs.limit(0)).count() == 0


def _plain_targets(sizes, weights, share, repeats):
    total, full = share * sum(sizes.values()), set()
    while True:
        open_weight = sum(weights.get(s, 0) for s in sizes if s not in full)
        level = (total - sum(repeats * sizes[s] for s in full)) / open_weight if open_weight else 0
        above = {s for s in sizes if s not in full and weights.get(s, 0) * level > repeats * sizes[s]}
        if not above:
            return {s: repeats * sizes[s] if s in full else weights.get(s, 0) * level for s in sizes}
        full |= above


def test_mix_keeps_targets_and_order(spark):
    rng = random.Random(7)
    rows = [(k, rng.choice(["a", "a", "a", "b", "c", None, "tiny"] if k else ["tiny"]), " ".join("w" * rng.randint(0, 60)), "clash") for k in range(300)]
    rows += [(300, "b", None, ""), (301, "b", "", ""), (302, "empty", "  ", ""), (303, "unnamed", "x y z", ""), (304, "long", "w " * 5_000, ""), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string").repartition(4)
    weights = {"a": 3.0, "b": 1.0, "c": 2.0, None: 3.0, "tiny": 9.0, "empty": 1.0, "long": 1.0}
    table = spark.createDataFrame([*weights.items(), ("absent", 5.0)], "source string, weight double")
    shares, mix = (x.collect() for x in mixing.plan_mix(docs, table, block=16))
    sizes = defaultdict(int)
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    targets = _plain_targets(sizes, weights, 1.5, 2)
    assert Counter((r.doc_id, r.size) for r in shares) == Counter((k, len((t or "").split())) for k, _, t, _ in rows)
    assert all(r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) for r in shares)
    source_of, size_of = ({r.place: r[c] for r in shares if r.size} for c in ("source", "size"))
    taken, uses, slots = Counter(), Counter(), {}
    for r in mix:
        taken[source_of[r.place]] += r.words
        uses.update((r.place, w) for w in range(r.word, r.word + r.words))
        assert slots.setdefault(r.slot, source_of[r.place]) == source_of[r.place] and r.word + r.words <= size_of[r.place]
    assert {s: taken[s] for s in sizes} == {s: int(targets[s] + 1e-6) for s in sizes}
    # A block begins anew only when all words of its source were used.
    distinct = Counter(source_of[p] for p, _ in uses)
    assert max(uses.values()) <= 2 and distinct == {s: min(sizes[s], taken[s]) for s in sizes if taken[s]}
    order = [slots[s] for s in sorted(slots)]
    for half in (order[: len(order) // 2], order[len(order) // 2 :]):
        assert all(abs(half.count(s) - order.count(s) / 2) <= 4 for s in set(order))
    again = mixing.plan_mix(docs.repartition(7), table, block=16)[1]
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, mix))


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    for table in (docs, spark.createDataFrame([(1, None, None)], docs.schema)):
        shares, mix = mixing.plan_mix(table, spark.createDataFrame([("a", 1.0)], "source string, weight double"))
        assert shares.count() == table.count() and mix.count() == 0


def test_whitened_vectors_equal_a_local_decomposition(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3
    rows = [(k, p.tolist(), "clash") for k, p in enumerate(points)] + [(400 + k, points[0].tolist(), "") for k in range(200)]
    odd = [(900, None, ""), (901, [float("nan")] * 6, ""), (902, [None] * 6, ""), (903, [float("inf")] * 6, ""), (904, [1.0], ""), (905, [], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, index string")
    found = whitening.whiten(table, ["vec_id", "index"], components=4).toPandas()
    codes = np.floor(64 * np.array([v for _, v, _ in rows])).astype(int) + 1_000_000
    fit = np.unique(codes, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (codes - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found["vec_id"] = found["carried"].map(lambda r: r["vec_id"])
    got = found.pivot(index="vec_id", columns="component", values="whitened").loc[[k for k, _, _ in rows]].to_numpy()
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-8 and len(found) == 4 * len(rows)
    assert (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    assert np.allclose(found.groupby("component")["explained"].first(), values[::-1][:4] / values.sum())
    deviations = {r.vec_id: int(r.deviation) for r in found.itertuples()}
    assert [deviations[k] for k, _, _ in rows] == [sum((n * x - s) ** 2 for x, s in itertools.starmap(lambda x, s: (int(x), int(s)), zip(c, sums))) for c in codes]


def test_vectors_without_spread_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<double>")
    for rows in (table, table.limit(0), table.filter(F.col("vec_id") == 3)):
        assert whitening.whiten(rows, ["vec_id"]).count() == 0
