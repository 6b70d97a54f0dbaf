"""A maximum-entropy language model with hashed features, trained and applied by Spark tasks.

The probability of a word is that of its class after the words before it, times that of the word
within its class. A softmax over the classes adds up the weights of the context's features: the
words one, two and three places back and the pair right before, hashed into a fixed number of rows.
Within a class, the only feature is the word itself, for which the best softmax is its smoothed share
of the class. Counts cover all training texts and stay in a table; only the most frequent words
are sent to the tasks, and the others are joined.

Training passes once over the training texts, in a few rounds. Each task follows the gradient
from common weights over its own texts, and Spark averages what the tasks changed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .stored import stored
from .words import _BYTE_CODES, SPACED, hash_words, mix

#: Classes, the first of them for one frequent word each; feature rows.
CLASSES, SINGLE, ROWS = 64, 24, 1 << 13
#: Words known one by one in contexts, and word endings that stand for all others.
HEADS, ENDINGS = 1024, 512
#: Words whose counts every task has, and training rounds.
SENT_WORDS, ROUNDS = 200_000, 3
#: Frequent words told apart as neighbours; all other words are one more.
NEAR = 256
#: Tokens in one gradient step, and the size of the first steps.
STEP, RATE = 8192, 0.5

END = 1
_START = HEADS + ENDINGS


class Model(NamedTuple):
    heads: np.ndarray
    head_units: np.ndarray
    classes: np.ndarray
    bias: np.ndarray
    weights: np.ndarray


class Tokens(NamedTuple):
    """Tokens of consecutive texts, each closed by END: hashes, endings, and where each text begins."""

    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray


def _tokens(texts: pa.Array):
    for block in hash_words(texts, SPACED):
        code = np.zeros(len(block.hashes), np.uint64)
        for back in (1, 2, 3):
            at = block.ends - back
            code = code * np.uint64(0x9E3779B97F4A7C15) + np.where(at >= block.starts, _BYTE_CODES[block.data[np.maximum(at, 0)]], 0).astype(np.uint64)
        closes = block.bounds[1:]
        yield Tokens(np.insert(block.hashes, closes, np.uint64(END)), np.insert(mix(code) % np.uint64(ENDINGS), closes, np.uint64(0)).astype(np.int64),
                     block.bounds + np.arange(len(block.bounds)))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _units(hashes: np.ndarray, endings: np.ndarray, heads: np.ndarray, head_units: np.ndarray) -> np.ndarray:
    """The number of a frequent word, or else of its ending."""
    at, known = _find(heads, hashes)
    return np.where(known, head_units[at] if len(heads) else 0, endings)


def _contexts(tokens: Tokens, units: np.ndarray) -> np.ndarray:
    """Feature rows of every token, one column for each feature."""
    place = np.arange(len(units)) - np.repeat(tokens.bounds[:-1], np.diff(tokens.bounds))
    back = [np.where(place >= k, np.roll(units, k), _START) for k in (1, 2, 3)]
    keys = [*(u * 4 + k for k, u in enumerate(back)), (back[0] * (_START + 1) + back[1]) * 4 + 3]
    return np.stack([(mix(k.astype(np.uint64)) % np.uint64(ROWS)).astype(np.int64) for k in keys], 1)


def _odds(rows: np.ndarray, bias: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Natural logarithms of the class probabilities after each context, all but for its _total."""
    odds = weights.take(rows[:, 0], 0)
    odds += bias
    for k in range(1, rows.shape[1]):
        odds += weights.take(rows[:, k], 0)
    odds -= odds.max(1, keepdims=True)
    return odds


def _total(odds: np.ndarray) -> np.ndarray:
    return np.log(np.exp(odds).sum(1, keepdims=True))


def _log_chances(rows: np.ndarray, target: np.ndarray, bias: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Natural logarithm of the target class's probability after each context."""
    odds = _odds(rows, bias, weights)
    return odds[np.arange(len(odds)), target] - _total(odds)[:, 0]


def _neighbours(docs: DataFrame, heads: np.ndarray, head_units: np.ndarray) -> np.ndarray:
    """How often each frequent word stands right before and right after each unit, in all texts of docs.

    The first word of a text follows an end token; nothing follows the last one.
    """
    shape = (_START, 2, NEAR + 1)

    def count(batches):
        near = np.zeros(np.prod(shape), np.int64)
        for batch in batches:
            for tokens in _tokens(batch.column("text")):
                units = _units(tokens.hashes, tokens.endings, heads, head_units)
                common = np.where((units >= ENDINGS) & (units < ENDINGS + NEAR), units - ENDINGS, NEAR)
                before = np.ravel_multi_index((units, 0, np.roll(common, 1)), shape)
                after = np.delete(np.ravel_multi_index((units, 1, np.roll(common, -1)), shape), tokens.bounds[1:] - 1)
                near += np.bincount(np.concatenate((before, after)), minlength=len(near))
        cells = np.flatnonzero(near)
        yield pa.record_batch([pa.array(cells.astype(np.int32)), pa.array(near[cells])], names=["cell", "n"])

    sums = docs.select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    near = np.zeros(np.prod(shape))
    near[sums["cell"]] = sums["n"]
    return near.reshape(shape)


def _word_classes(near: np.ndarray) -> np.ndarray:
    """Class of every unit: frequent words alone, others grouped by the frequent words around them."""
    near = near.reshape(_START, -1)
    total = near.sum(1)
    shape = np.sqrt(near / np.maximum(total, 1)[:, None])
    classes = np.zeros(_START, np.int64)
    rest = np.concatenate((np.arange(ENDINGS), np.arange(ENDINGS + SINGLE, _START)))
    classes[ENDINGS : ENDINGS + SINGLE] = np.arange(SINGLE)
    centres = shape[rest[np.argsort(-total[rest], kind="stable")[: CLASSES - SINGLE]]]
    for _ in range(20):
        group = (shape[rest] @ centres.T * 2 - (centres**2).sum(1)).argmax(1)
        member = (group == np.arange(len(centres))[:, None]) * total[rest]
        size = member.sum(1, keepdims=True)
        centres = np.where(size > 0, member @ shape[rest] / np.maximum(size, 1), centres)
    classes[rest] = SINGLE + group
    return classes


def _count_words(docs: DataFrame) -> DataFrame:
    def count(batches):
        for batch in batches:
            for tokens in _merged(_tokens(batch.column("text"))):
                words, first, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(tokens.endings[first].astype(np.int32)), pa.array(counts)], names=["word", "ending", "uses"])

    counted = docs.select("text").mapInArrow(count, "word long, ending int, uses long")
    return counted.groupBy("word", "ending").agg(F.sum("uses").alias("uses"))


def _most_used(counts: DataFrame) -> pd.DataFrame:
    """Up to SENT_WORDS words, all those used more often than some number of times, most used first."""
    kinds = counts.groupBy("uses").count().orderBy(F.desc("uses"))
    within = kinds.withColumn("words", F.sum("count").over(Window.orderBy(F.desc("uses")))).filter(F.col("words") <= SENT_WORDS)
    least = within.agg(F.min("uses")).first()[0]
    return counts.filter(F.col("uses") >= F.lit(least)).toPandas().sort_values(["uses", "word"], ascending=[False, True])


def _merged(blocks) -> list[Tokens]:
    """The blocks of a batch as one, so that a word is counted once for all of them."""
    blocks = list(blocks)
    return [Tokens(np.concatenate([b.hashes for b in blocks]), np.concatenate([b.endings for b in blocks]), blocks[0].bounds)] if blocks else []


def _train(docs: DataFrame, model: Model) -> np.ndarray:
    """One round: every task steps along the gradient over its texts, and the changes are averaged."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def follow(batches):
        model = sent.value
        weights, seen = model.weights.copy(), np.ones(ROWS, np.float32)
        for batch in batches:
            for tokens in _tokens(batch.column("text")):
                units = _units(tokens.hashes, tokens.endings, model.heads, model.head_units)
                rows, target = _contexts(tokens, units), model.classes[units]
                for at in range(0, len(units), STEP):
                    own, truth = rows[at : at + STEP], target[at : at + STEP]
                    slope = _odds(own, model.bias, weights)
                    slope -= _total(slope)
                    np.exp(slope, out=slope)
                    slope[np.arange(len(own)), truth] -= 1
                    for feature in own.T:
                        order = np.argsort(feature.astype(np.int16), kind="stable")  # 16 bits sort in linear time
                        first = np.flatnonzero(np.diff(feature[order], prepend=-1))
                        changed = feature[order[first]]
                        step = np.add.reduceat(slope.take(order, 0), first)
                        seen[changed] += (step**2).mean(1)
                        weights[changed] -= RATE / 4 * step / np.sqrt(seen[changed])[:, None]
        moved = np.flatnonzero(seen > 1)
        change = weights[moved] - model.weights[moved]
        yield pa.record_batch([pa.array(moved.astype(np.int32)), pa.ListArray.from_arrays(pa.array(np.arange(0, change.size + 1, CLASSES, dtype=np.int32)), pa.array(change.ravel()))],
                              names=["row", "change"])

    moved = docs.select("text").mapInArrow(follow, "row int, change array<float>")
    mean = moved.groupBy("row").agg(vector_to_array(Summarizer.mean(array_to_vector("change")), "float32").alias("change")).toPandas()
    weights = model.weights.copy()
    if len(mean):
        weights[mean["row"]] += np.stack(mean["change"])
    return weights


def score_texts(docs: DataFrame, training: Column, carry: list[str]) -> DataFrame:
    """Learn from the rows of docs where training holds, and score the text of every row.

    Returns the columns in carry as a struct carried, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (a smoothed word-frequency model) and score, both log10 probabilities.

    Words end at white space, A-Z count as a-z, and every text closes with an end token, so null and
    blank texts have one token. A word not seen in training counts as half an occurrence.
    """
    docs = docs.select(F.col("text").cast("string"), F.coalesce(training, F.lit(False)).alias("training"), F.struct(*carry).alias("carried"))
    learned = docs.filter("training")
    counts = stored(_count_words(learned), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    sent = _most_used(counts)
    heads = sent["word"].to_numpy(np.int64)[:HEADS].view(np.uint64)
    order = np.argsort(heads)
    heads, head_units = heads[order], order + ENDINGS
    classes = _word_classes(_neighbours(learned, heads, head_units))

    def classify(batches):
        for batch in batches:
            units = _units(batch.column("word").to_numpy().view(np.uint64), batch.column("ending").to_numpy().astype(np.int64), heads, head_units)
            yield pa.record_batch([pa.array(classes[units]), batch.column("uses")], names=["class", "uses"])

    sizes = counts.select("word", "ending", "uses").mapInArrow(classify, "class long, uses long").groupBy("class").agg(F.sum("uses").alias("n"), F.count("*").alias("v")).toPandas()
    uses, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    uses[sizes["class"]], kinds[sizes["class"]] = sizes["n"], sizes["v"]
    within = np.log10(uses + 0.5 * (kinds + 1))
    model = Model(heads, head_units, classes, np.log((uses + 0.5) / (total + 0.5 * CLASSES)).astype(np.float32), np.zeros((ROWS, CLASSES), np.float32))
    for turn in range(ROUNDS):
        model = model._replace(weights=_train(learned.filter(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn), model))
    return _apply(docs, counts, model, within, sent, total, distinct)


def _apply(docs: DataFrame, counts: DataFrame, model: Model, within: np.ndarray, sent, total: int, distinct: int) -> DataFrame:
    """Score all texts. Words that the tasks have no count of are looked up by a join."""
    words = sent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    shared = docs.sparkSession.sparkContext.broadcast((model, words[order], np.log10(sent["uses"].to_numpy(float)[order] + 0.5), within))

    def score(batches):
        model, words, logs, within = shared.value
        for batch in batches:
            sizes, known, seen, context, rare, lengths = [], [], [], [], [], []
            for tokens in _tokens(batch.column("text")):
                units = _units(tokens.hashes, tokens.endings, model.heads, model.head_units)
                rows, target = _contexts(tokens, units), model.classes[units]
                chance = np.concatenate([_log_chances(rows[at : at + STEP], target[at : at + STEP], model.bias, model.weights)
                                         for at in range(0, len(rows), STEP)]).astype(float)
                at, found = _find(words, tokens.hashes)
                text = np.repeat(np.arange(len(tokens.bounds) - 1), np.diff(tokens.bounds))
                n = len(tokens.bounds) - 1
                sizes.append(np.diff(tokens.bounds))
                known.append(np.bincount(text, found, n))
                seen.append(np.bincount(text, np.where(found, logs[at] if len(logs) else 0, 0), n))
                context.append(np.bincount(text, chance / np.log(10) - within[target], n))
                rare.append(tokens.hashes[~found].view(np.int64))
                lengths.append(np.bincount(text[~found], minlength=n))
            if sizes:
                ends = np.concatenate(([0], np.cumsum(np.concatenate(lengths)))).astype(np.int32)
                yield pa.record_batch([batch.column("carried"), *(pa.array(np.concatenate(x).astype(t)) for x, t in ((sizes, np.int64), (known, np.int64), (seen, float), (context, float))),
                                       pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rare)))], names=["carried", "n_tokens", "known", "seen", "context", "rare"])

    kind = docs.schema["carried"].dataType.simpleString()
    scored = docs.select("text", "carried").mapInArrow(score, f"carried {kind}, n_tokens long, known long, seen double, context double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    looked_up = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "uses"), "word", "left")
                 .groupBy("row").agg(F.count("uses").alias("more"), F.sum(F.log10(F.coalesce("uses", F.lit(0)) + 0.5)).alias("logs")))
    seen = F.col("seen") + F.coalesce("logs", F.lit(0.0))
    return (scored.drop("rare").join(looked_up, "row", "left")
            .select("carried", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    (seen - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"), (seen + F.col("context")).alias("score")))


def document_scores(spark: SparkSession, location: str) -> DataFrame:
    """Log probabilities of all documents under a model of four fifths of them; held_out marks the rest."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out"), carry=["doc_id", "held_out"]).select("carried.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")
