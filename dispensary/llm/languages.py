"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled text knows every string that occurs in it. A text
is read from left to right into the longest phrases that the automaton knows. Text in the same
language needs few phrases, text in another one many; the counts are normalised by how much text
the automaton was built from.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled texts that a language is learned from, characters taken from each, and from all.
TEXTS, CHARS_EACH, CHARS = 60, 2_000, 40_000
#: Symbols parsed at a time; the next ones begin with a new phrase.
STRETCH = 512

UNKNOWN = "und"


class Automaton(NamedTuple):
    """The strings of a text: from state 0 on, exactly they lead on.

    The step of a state by a symbol stands in slot base[state] + symbol, if that slot is the state's
    own; the steps of many states share one list this way. first holds the steps of state 0.
    """

    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    first: np.ndarray


class Parser(NamedTuple):
    """Symbol of each code point (0 for all but letters), and per language the automaton and the cost of a phrase."""

    symbols: np.ndarray
    languages: list[str]
    automata: list[Automaton]
    bits: np.ndarray


def suffix_automaton(text: list[int], width: int) -> Automaton:
    """The automaton of a text of symbols below width."""
    steps: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for symbol in text:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if longest[target] > longest[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return _packed(steps, width)


def _packed(steps: list[dict[int, int]], width: int) -> Automaton:
    """Lay the steps of all states into one list, states with many steps first."""
    size = width + 2 * sum(map(len, steps)) + width * 2
    base, owner, target = np.zeros(len(steps), np.int32), np.full(size, -1, np.int32), np.zeros(size, np.int32)
    low = width
    for state in sorted(range(len(steps)), key=lambda s: (-len(steps[s]), s)):
        own = np.fromiter(steps[state], np.int64, len(steps[state]))
        at, tried = low, 32
        while len(own):
            free = at + np.flatnonzero(owner[at : at + tried] < 0)
            fits = free[(owner[(free - own[0])[:, None] + own] < 0).all(1)] if len(own) > 1 else free
            if len(fits):
                base[state] = fits[0] - own[0]
                owner[base[state] + own], target[base[state] + own] = state, list(steps[state].values())
                break
            at, tried = at + tried, 2 * tried
        while owner[low] >= 0:
            low += 1
    end = int(np.flatnonzero(owner >= 0).max(initial=0)) + width + 1
    first = np.zeros(width, np.int32)
    first[list(steps[0])] = list(steps[0].values())
    return Automaton(base, owner[:end], target[:end], first)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _squeezed(symbols: np.ndarray) -> np.ndarray:
    """Keep one of adjacent spaces."""
    return (symbols > 0) | np.concatenate(([True], symbols[:-1] > 0)) if len(symbols) else symbols > 0


def learn_languages(labelled: DataFrame) -> Parser:
    """Build the automata from a bounded sample of labelled (text, lang), the same for the same rows.

    Texts that begin with the same CHARS_EACH characters count as one, so copies take one place only.
    """
    taken = F.substring("text", 1, CHARS_EACH)
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", F.xxhash64(taken).alias("hash"), taken.alias("text"))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = known.select("lang", "hash").distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= TEXTS)
    sample = known.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "n", "text").distinct().toPandas().sort_values(["lang", "n", "text"])
    texts = {lang: "\n".join(own)[:CHARS].lower() for lang, own in sample.groupby("lang")["text"]}
    letters = sorted({c for text in texts.values() for c in text if c.isalpha()})
    # A letter that no sample has gets a symbol that leads nowhere.
    symbols = np.fromiter(((len(letters) + 1) * chr(c).isalpha() for c in range(0x110000)), np.int32, 0x110000)
    for k, letter in enumerate(letters):
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                symbols[ord(form)] = k + 1
    automata, sizes = [], []
    for text in texts.values():
        own = symbols[_codes(text)]
        own = own[_squeezed(own)]
        automata.append(suffix_automaton(own.tolist(), len(letters) + 2))
        sizes.append(len(own))
    return Parser(symbols, list(texts), automata, np.log2(np.array(sizes, float) + 2))


def count_phrases(texts: list[str | None], parser: Parser) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each text by language, and which texts have a letter."""
    stretches, owner, letters = [], [], np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        own = parser.symbols[_codes(text or "")]
        letters[i] = own.any()
        own = own[_squeezed(own)]
        stretches += [own[at : at + STRETCH] for at in range(0, len(own), STRETCH)]
        owner += [i] * -(-len(own) // STRETCH)
    sizes = np.array([len(s) for s in stretches], np.int64)
    order = np.argsort(-sizes, kind="stable")
    grid = np.zeros((STRETCH, len(order)), np.int32)
    for column, k in enumerate(order):
        grid[: sizes[k], column] = stretches[k]
    running = np.searchsorted(-sizes[order], -np.arange(STRETCH), "left")
    counts = np.zeros((len(texts), len(parser.languages)))
    owner = np.array(owner, np.int64)[order]
    for language, (base, own_state, target, first) in enumerate(parser.automata):
        state, phrases = np.zeros(len(order), np.int32), np.ones(len(order), np.int32)
        for symbols, n in zip(grid, running):
            slot = base[state[:n]] + symbols[:n]
            new = own_state[slot] != state[:n]
            phrases[:n] += new
            state[:n] = np.where(new, first[symbols[:n]], target[slot])
        counts[:, language] = np.bincount(owner, phrases, len(texts))
    return counts, letters


def identify_languages(docs: DataFrame, parser: Parser, carry: list[str]) -> DataFrame:
    """For each row of docs (text and the columns in carry): carried (a struct), lang_pred and score.

    score is the share of the language among all, were each phrase less twice as likely. Null texts
    and those without a letter are "und" with score 0, as is everything if no language was learned.
    """
    rows = docs.select(F.struct(*carry).alias("carried"), *([] if "text" in carry else ["text"]))
    schema = T.StructType([rows.schema["carried"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    sent = docs.sparkSession.sparkContext.broadcast(parser)

    def identify(batches):
        parser = sent.value
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, len(b), 1024)):
            names, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            texts = pc.struct_field(batch.column("carried"), "text") if "text" in carry else batch.column("text")
            if parser.languages:
                counts, letters = count_phrases(texts.to_pylist(), parser)
                cost = counts * (parser.bits / parser.bits.mean())
                best = cost.argmin(1)
                names = [parser.languages[k] if known else UNKNOWN for k, known in zip(best, letters)]
                scores = letters / np.exp2(np.maximum(cost.min(1, keepdims=True) - cost, -1000)).sum(1)
            yield pa.record_batch([batch.column("carried"), pa.array(names), pa.array(scores)], names=["carried", "lang_pred", "score"])

    return rows.mapInArrow(identify, schema)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; held_out marks the rest."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    parser = learn_languages(docs.filter(fold != 0))
    found = identify_languages(docs.withColumn("held_out", F.coalesce(fold == 0, F.lit(False))), parser, carry=["doc_id", "held_out"])
    return found.select("carried.*", "lang_pred", "score")
