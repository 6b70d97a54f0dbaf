"""Text quality from weak labels.

A few simple rules each say good, bad or nothing about a text. Expectation-maximisation over how
often each combination of votes occurs tells how far every rule can be trusted, without any labels.
The resulting probabilities then train a linear scorer on hashed letter trigrams, which judges
every text, also where the rules are silent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import BLOCK_BYTES, text_buffers

#: Hash buckets of the scorer, and how many texts it learns from, whatever the size of the corpus.
BUCKETS, TRAINED_ON = 1 << 16, 12_000


def votes() -> Column:
    """One vote per rule on the column text: 1 good, 0 bad, -1 silent."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.size(F.split(F.trim(text), r"\s+"))
    lines = F.split(text, "\n")

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / size

    def rule(value: Column, good: Column, bad: Column) -> Column:
        return F.when(bad, 0).when(good, 1).otherwise(-1)

    symbols, capitals = share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]"), share(r"\p{Lu}")
    unique = F.size(F.array_distinct(lines)) / F.size(lines)
    word = size / F.greatest(words, F.lit(1))
    varied = F.size(F.array_distinct(F.slice(F.split(F.lower(text), r"\s+"), 1, 1 << 30))) / F.greatest(words, F.lit(1))
    return F.array(rule(words, words >= 80, words < 20), rule(symbols, symbols < 0.005, symbols > 0.04), rule(capitals, capitals < 0.06, capitals > 0.2),
                   rule(unique, unique > 0.95, unique < 0.7), rule(word, word.between(4.5, 9), ~word.between(3.5, 12)),
                   rule(varied, varied > 0.5, varied < 0.3), rule(text, text.rlike(r"[.!?]\s*$"), ~text.rlike(r"[.!?\"')]\s*$")))


def trust_rules(patterns: np.ndarray, counts: np.ndarray, turns: int = 100) -> np.ndarray:
    """The probability that a text with each combination of votes is good.

    Starts from the majority and estimates, in turn, how often each rule says what for good and bad
    texts, and how likely each combination is good.
    """
    said = np.stack([patterns == v for v in (1, 0, -1)], 2).astype(float)
    good = (1 + (patterns == 1).sum(1)) / (2 + (patterns >= 0).sum(1))
    for _ in range(turns):
        weights = np.stack((counts * (1 - good), counts * good))
        chance = np.einsum("cp,prv->crv", weights, said) + 1
        chance /= chance.sum(2, keepdims=True)
        prior = (weights.sum(1) + 1) / (counts.sum() + 2)
        odds = np.log(prior)[:, None] + np.einsum("prv,crv->cp", said[:, :, :2], np.log(chance)[:, :, :2])
        good = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
    return good


def _trigrams(texts: pa.Array):
    """Per text its hashed byte trigrams, as (buckets, counts scaled to length 1)."""
    data, at = text_buffers(texts)
    for lo, hi in zip(at[:-1], at[1:]):
        counts = np.zeros(BUCKETS)
        for part in range(lo, max(hi - 2, lo), BLOCK_BYTES):
            own = data[part : min(part + BLOCK_BYTES + 2, hi)].astype(np.uint32)
            code = (own[:-2] * np.uint32(0x9E3779B1) + own[1:-1] * np.uint32(0x85EBCA77) + own[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
            counts += np.bincount(code, minlength=BUCKETS)
        found = np.flatnonzero(counts)
        value = np.sqrt(counts[found])
        yield found, value / max(np.sqrt((value**2).sum()), 1)


def train_scorer(texts: pa.Array, good: np.ndarray, turns: int = 12) -> np.ndarray:
    """Weights of a logistic scorer, the last one being the intercept, by AdaGrad over soft labels."""
    rows = list(_trigrams(texts))
    weights, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-6)
    random = np.random.default_rng(11)
    for _ in range(turns):
        for i in random.permutation(len(rows)):
            buckets, values = rows[i]
            error = 1 / (1 + np.exp(-(weights[buckets] @ values + weights[-1]))) - good[i]
            for where, slope in ((buckets, error * values), (-1, error)):
                seen[where] += slope**2
                weights[where] -= 0.3 * slope / np.sqrt(seen[where])
    return weights


def score_quality(docs: DataFrame, carry: list[str]) -> DataFrame:
    """For each row of docs (text and the columns in carry): carried (a struct) and quality from 0 to 1.

    Counts of votes cover all texts; the scorer learns from a sample of at most about TRAINED_ON.
    Null texts count as empty. Without texts there is nothing to learn, and nothing is returned.
    """
    docs = docs.select(F.col("text").cast("string"), F.struct(*carry).alias("carried"))
    seen = docs.select(votes().alias("votes")).groupBy("votes").count().orderBy("votes").toPandas()
    good = {}
    if len(seen):
        patterns = np.array(seen["votes"].tolist(), int)
        good = dict(zip(map(tuple, patterns.tolist()), trust_rules(patterns, seen["count"].to_numpy(float))))
    total = max(int(seen["count"].sum()), 1)
    sample = docs.select("text").distinct().filter(F.pmod(F.xxhash64("text"), F.lit(total)) < TRAINED_ON).select("text", votes().alias("votes")).orderBy(F.xxhash64("text")).toArrow()
    weights = train_scorer(sample.column("text").combine_chunks(), np.array([good[tuple(v)] for v in sample.column("votes").to_pylist()]))
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches):
        weights = sent.value
        for batch in batches:
            odds = np.array([weights[buckets] @ values + weights[-1] for buckets, values in _trigrams(batch.column("text"))])
            yield pa.record_batch([batch.column("carried"), pa.array(1 / (1 + np.exp(-odds)))], names=["carried", "quality"])

    return docs.mapInArrow(score, T.StructType([docs.schema["carried"], T.StructField("quality", T.DoubleType())]))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """The quality of every document, and whether it is good enough to keep."""
    scored = score_quality(spark.read.parquet(f"{location}/documents.parquet"), carry=["doc_id"])
    return scored.select("carried.doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
