"""The 3-gram equi-join path of substring matching agrees with the broadcast path."""

from __future__ import annotations

from pyspark.sql import functions as F

from dispensary.operators.matching import rows_matching, substring_pairs
from dispensary.sources.tables import load_tables


def test_substring_paths_agree(spark, small_dir):
    t = load_tables(spark, small_dir)
    texts = t.products.select(F.col("id").alias("pid"), F.lower("name").alias("text"))
    pats = (t.products.select(F.lower(F.substring("name", 2, 3)).alias("pat"))
            .unionByName(spark.createDataFrame([("а",), ("ин",), ("",), (None,), ("zzzz",)], "pat string")).distinct())
    fast = {tuple(r) for r in substring_pairs(texts, "text", pats, "pat").collect()}
    grams = {tuple(r) for r in substring_pairs(texts, "text", pats, "pat", limit=0).collect()}
    assert fast == grams and len(fast) > 0


def test_rows_matching_paths_agree(spark, small_dir):
    t = load_tables(spark, small_dir)
    rows = t.products.select("id", "name", "inn", "form")
    terms = spark.createDataFrame([(x,) for x in ["", "таб", "ин", "а", "сироп", "капсулы", "qq"]], "term string") \
        .withColumn("q", F.lower("term"))
    rows = rows.withColumn("old_price", F.when(F.col("id") % 3 == 0, F.col("id")))
    a = {(r.id, r.term) for r in rows_matching(rows, ["id", "old_price"], ["name", "inn", "form"], terms, "term", "q").collect()}
    b = {(r.id, r.term) for r in rows_matching(rows, ["id", "old_price"], ["name", "inn", "form"], terms, "term", "q",
                                              limit=0).collect()}
    assert a == b and len(a) > 0
