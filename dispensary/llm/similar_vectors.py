"""Near-duplicate embeddings through a forest of random-projection trees.

Every tree halves the space again and again along random directions. A vector close to a border
goes to both sides, and each tree has other borders, so two close vectors almost surely meet in a
leaf of some tree. Vectors are compared within leaves, by label, and each pair counts only in the
first leaf that it shares. A leaf returns counts and one link per vector, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .stored import stored

TREES = 6
#: Distance from a border within which a unit vector goes to both sides.
OVERLAP = 0.035
#: Vectors that the borders are fitted on; every vector is then placed and compared.
FITTED_ON = 20_000
#: Vectors of all labels that a leaf should hold, and the most of one label compared in one task.
LEAF, BLOCK = 4096, 2048


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _grow(sample: np.ndarray, depth: int, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """A direction for each level and a border for each node, for every tree."""
    random = np.random.default_rng(7)
    forest = []
    for _ in range(TREES):
        ways = random.normal(size=(depth, width))
        ways /= np.linalg.norm(ways, axis=1, keepdims=True)
        borders, node = np.zeros(1 << depth), np.ones(len(sample), np.int64)
        for way in ways:
            along = sample @ way
            order = np.lexsort((along, node))
            nodes, first, count = np.unique(node[order], return_index=True, return_counts=True)
            borders[nodes] = along[order][first + count // 2]
            node = 2 * node + (along >= borders[node])
        forest.append((ways, borders))
    return forest


def _leaves(units: np.ndarray, forest: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) of every leaf that a vector is in, by row; leaves of different trees differ."""
    rows, leaves = [], []
    for tree, (ways, borders) in enumerate(forest):
        row, node = np.arange(len(units)), np.ones(len(units), np.int64)
        for way in ways:
            off = (units @ way)[row] - borders[node]
            left, right = off < OVERLAP, off >= -OVERLAP
            row, node = np.concatenate((row[left], row[right])), np.concatenate((2 * node[left], 2 * node[right] + 1))
        rows.append(row)
        leaves.append(node * len(forest) + tree)
    row, leaf = np.concatenate(rows), np.concatenate(leaves)
    order = np.lexsort((leaf, row))
    return row[order], leaf[order]


def _compare(leaf: int, mine: int, other: int, table: pa.Table, width: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector: how many it is linked with here, and the smallest row that it reaches here."""
    vectors = table.column("vector").combine_chunks()
    units, copies = _unit(vectors, width), table.column("copies").to_numpy()
    salt = table.column("salt").to_numpy()
    left, right = np.flatnonzero(salt == mine), np.flatnonzero(salt == other)
    i, j = np.nonzero(units[left] @ units[right].T >= least)
    i, j = left[i], right[j]
    i, j = (i[i < j], j[i < j]) if mine == other else (i, j)
    lists = table.column("leaves").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    leaves = np.full((len(table), sizes.max()), -1, np.int64)
    leaves[np.arange(leaves.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    first = np.ones(len(i), bool)
    for k in range(leaves.shape[1]):
        earlier = leaves[i, k]
        first &= ~((earlier >= 0) & (earlier < leaf) & (leaves[j] == earlier[:, None]).any(1)) if len(i) else first
    i, j = i[first], j[first]
    links = np.bincount(i, copies[j], len(table)) + np.bincount(j, copies[i], len(table))
    reach = np.arange(len(table))
    while len(i):
        before = reach.copy()
        np.minimum.at(reach, i, before[j])
        np.minimum.at(reach, j, before[i])
        reach = reach[reach]
        if (reach == before).all():
            break
    return links.astype(np.int64), reach


def similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Per row of vectors (vec_id, embedding, label): n_links, component_id and kept.

    Vectors of equal labels are linked when their cosine is at least least. n_links counts the other
    rows linked directly; component_id is the smallest vec_id reachable; kept marks the row that has it.

    A null label, a null or zero vector, null or non-finite components and a null vec_id link nothing.
    Vectors of different length are never linked. Rows that repeat a vec_id count one by one. Other
    columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    same = [F.col("label"), F.size("vector").alias("width"), F.xxhash64("vector").alias("bits")]
    kinds = stored(usable.groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    count, width = kinds.agg(F.count("*"), F.max("width")).first()
    empty = vectors.sparkSession.createDataFrame([], "node long, links long, reach long")
    found = _forest_links(kinds, count, width, least) if count else empty
    found = stored(found, "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("reach").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (kinds.drop("vector").join(links, "node", "left").join(groups, "node", "left")
               .select("label", "width", "bits", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    keys = vectors.select("vec_id", *(F.when(sound & F.col("vec_id").isNotNull(), c).alias(n) for c, n in zip(same, ("label", "width", "bits"))))
    return (keys.join(classes, ["label", "width", "bits"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _forest_links(kinds: DataFrame, count: int, width: int, least: float) -> DataFrame:
    """Links of distinct vectors: node, links in one leaf, and reach, a smaller node it is linked with there."""
    sample = kinds.filter(F.pmod(F.xxhash64("node", "label"), F.lit(count)) < FITTED_ON).select("vector").toArrow()
    depth = int(np.ceil(np.log2(max(1, min(count / LEAF, max(1, len(sample)) / 8)))))
    forest = _grow(_unit(sample.column("vector").combine_chunks(), width) if len(sample) else np.zeros((1, width)), depth, width)

    def place(batches):
        for batch in batches:
            if len(batch):
                row, leaf = _leaves(_unit(batch.column("vector"), width), forest)
                at = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(batch))))).astype(np.int32)
                yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(pa.array(at), pa.array(leaf))], names=[*batch.schema.names, "leaves"])

    kind = kinds.schema["vector"].dataType.simpleString()
    label = kinds.schema["label"].dataType.simpleString()
    names = f"label {label}, width int, node long, copies long, vector {kind}"
    placed = kinds.select("label", "width", "node", "copies", "vector").mapInArrow(place, f"{names}, leaves array<long>")
    placed = placed.select("*", F.explode("leaves").alias("leaf"))
    sizes = placed.groupBy("label", "width", "leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    big = sizes.filter("blocks > 1")
    salted = (placed.join(big, ["label", "width", "leaf"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("salt", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("mine", F.least("salt", "with")).withColumn("other", F.greatest("salt", "with")).drop("with", "blocks"))

    def compare(key, table):
        _, _, leaf, mine, other = (k.as_py() for k in key)
        table = table.sort_by("node")
        links, reach = _compare(leaf, mine, other, table, width, least)
        node = table.column("node").to_numpy()
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "reach": node[reach][some]})

    return salted.groupBy("label", "width", "leaf", "mine", "other").applyInArrow(compare, "node long, links long, reach long")


def similar_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Near duplicates among the embeddings of each label, at a cosine of 0.93."""
    return similar_vectors(spark.read.parquet(f"{location}/embeddings.parquet"), least=0.93)
