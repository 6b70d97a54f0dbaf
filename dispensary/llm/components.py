"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Node and component, the smallest node reachable, for every node that has a link.

    Each turn hangs the larger neighbours of a node, and then the smaller ones, on the smallest
    node next to it (large-star and small-star contraction). Only links are shuffled, never a
    whole component, and the number of turns grows with the logarithm of a component's diameter.
    Null nodes and links of a node to itself are ignored.
    """
    edges = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        around = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"),
                                          F.count_if(F.col("near") < F.col("node")).alias("smaller"), F.max("near").alias("most"))
        # Done when every node hangs on one smaller node only, and that one on none.
        if not around.filter("smaller > 1 or smaller = 1 and most > node").count():
            break
        large = both.filter("near > node").join(around, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        small = large.join(large.groupBy("node").agg(F.min("near").alias("least")), "node")
        small = small.select("node", "least").union(small.select("near", "least")).toDF("node", "root")
        edges = materialize(small.filter("node > root").distinct())
    return edges.union(edges.select("root", "root").distinct()).toDF("node", "component")
