"""Substring matching between a table of texts and a table of patterns.

A short pattern list (checked with one count) is broadcast to a nested-loop
join.  A long one is matched exactly through an equi-join instead: each
pattern of at least ``GRAM`` characters is keyed by its first ``GRAM``
characters, each text is cut into its distinct ``GRAM``-long pieces, the
two are joined on that key and the candidates verified with ``contains``.
Shorter patterns can take only few distinct values and stay on the
broadcast path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_PATTERNS = 10_000
GRAM = 3


def pattern_list_is_small(patterns: DataFrame, limit: int = BROADCAST_PATTERNS) -> bool:
    """True when the pattern table has at most ``limit`` rows (one count, read on the driver)."""
    return patterns.limit(limit + 1).count() <= limit


def _pieces(text: str, gram: int) -> F.Column:
    n = F.length(F.col(text))
    starts = F.when(n >= gram, F.sequence(F.lit(1), n - gram + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(F.col(text), i, F.lit(gram))))


def substring_pairs(texts: DataFrame, text: str, patterns: DataFrame, pattern: str,
                    limit: int = BROADCAST_PATTERNS, gram: int = GRAM) -> DataFrame:
    """All (text row, pattern row) pairs where the text contains the non-empty pattern.

    Column names of the two inputs must not overlap.  NULL texts and
    patterns never match.
    """
    pats = patterns.filter(F.col(pattern).isNotNull() & (F.length(pattern) > 0))
    cond = F.coalesce(F.col(text).contains(F.col(pattern)), F.lit(False))
    if pattern_list_is_small(pats, limit):
        return texts.join(F.broadcast(pats), cond)
    short = pats.filter(F.length(pattern) < gram)
    long = pats.filter(F.length(pattern) >= gram).withColumn("_gram", F.substr(F.col(pattern), F.lit(1), F.lit(gram)))
    pieces = texts.withColumn("_gram", F.explode(_pieces(text, gram)))
    by_gram = pieces.join(long, "_gram").filter(cond).drop("_gram")
    return by_gram.unionByName(texts.join(F.broadcast(short), cond))


def rows_matching(rows: DataFrame, keys: Sequence[str], fields: Sequence[str], terms: DataFrame,
                  term: str, query: str, limit: int = BROADCAST_PATTERNS) -> DataFrame:
    """(row, term) pairs where ``query`` (already normalised) occurs in any of ``fields`` of the row.

    ``fields`` are compared lower-cased.  A blank query matches every row.
    """
    t = terms.select(term, query).distinct()
    blank = t.filter(F.col(query) == "")
    hit_all = rows.join(F.broadcast(blank.select(term)), F.lit(True))
    nonblank = t.filter(F.col(query) != "")
    if pattern_list_is_small(nonblank, limit):
        cond = F.lit(False)
        for f in fields:
            cond = cond | F.coalesce(F.lower(F.col(f)).contains(F.col(query)), F.lit(False))
        return hit_all.unionByName(rows.join(F.broadcast(nonblank.select(term, query)), cond).drop(query))
    found = None
    for f in fields:
        texts = rows.select(*keys, F.lower(F.col(f)).alias("_text"))
        part = substring_pairs(texts, "_text", nonblank, query, limit).select(*keys, term)
        found = part if found is None else found.unionByName(part)
    keyed = found.distinct().select(*[F.col(k).alias("_k_" + k) for k in keys], term)
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col("_k_" + k))
    return hit_all.unionByName(rows.join(keyed, same).select(*rows.columns, term))
