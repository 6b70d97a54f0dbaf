"""From raw documents to packed training sequences.

Run all stages over the documents table of a folder:

    run(spark, "/data/corpus").write.parquet("/data/out/sequences")

Each stage works on what the one before it kept, written as Parquet in between. All but the last
keep the columns of documents; texts that a stage changes have their n_chars counted anew. Stages
take empty tables and return empty ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.decontamination import find_passages, remove_passages
from dispensary.llm.encoding import definition
from dispensary.llm.languages import UNKNOWN, identify_languages, learn_languages
from dispensary.llm.packing import pack_texts
from dispensary.llm.repeated_lines import remove_repeated_lines
from dispensary.llm.similar_texts import similar_texts
from dispensary.llm.stored import stored

#: A character of a word as the search for passages sees it: ASCII letters and digits, and all beyond ASCII.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _with_text(columns: list[str], row: str, text: Column, changed: Column) -> list[Column]:
    """The columns of struct row with this text, and its length where the text was changed."""
    new = {"text": text}
    if "n_chars" in columns:
        new["n_chars"] = F.when(changed, F.length(text).cast("long")).otherwise(F.col(f"{row}.n_chars"))
    return [new.get(c, F.col(f"{row}.`{c}`")).alias(c) for c in columns]


def _in_small_batches(spark: SparkSession) -> None:
    """Send whole texts to Python by hundreds, not by ten thousands: they are long, and workers keep the memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a text in one of the languages that the labelled ones teach."""
    _in_small_batches(spark)
    parser = learn_languages(docs)
    return identify_languages(docs, parser, carry=docs.columns).filter(F.col("lang_pred") != UNKNOWN).select("carried.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has; documents that consist of them go."""
    cleaned, changed = remove_repeated_lines(docs), F.size("removed") > 0
    return (cleaned.filter(~changed | F.col("row.text").rlike(r"\S"))
            .select(*_with_text(docs.columns, "row", F.col("row.text"), changed)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares four fifths of its five-word runs.

    Texts are told apart by their content too, so different ones under one doc_id are judged each on its own.
    """
    _in_small_batches(spark)
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    groups = similar_texts(rows.select(F.col("key").alias("doc_id"), "row.text"), size=5, percent=80).distinct()
    named = rows.select("key", "row.doc_id").join(groups.withColumnRenamed("doc_id", "key"), "key")
    firsts = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    later = named.join(firsts, "component_id").filter("key != first.key").select("key").distinct()
    return rows.join(later, "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def without_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out ten-word passages of the benchmark; documents that consist of them go."""
    _in_small_batches(spark)
    items, changed = spark.read.parquet(f"{sf_dir}/benchmark.parquet"), F.size("spans") > 0
    found = remove_passages(find_passages(docs, items, size=10, carry=[c for c in docs.columns if c != "text"]))
    return found.filter(~changed | F.col("text").rlike(WORD_CHARACTER)).select(*_with_text(docs.columns, "carried", F.col("text"), changed))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences of 1024."""
    _in_small_batches(spark)
    return pack_texts(docs, definition("byte_bpe_50k.json"), end=2, capacity=1024, kept_words=200_000)


STAGES = [
    ("language identification", known_languages),
    ("repeated line removal", without_repeated_lines),
    ("near-copy removal", without_near_copies),
    ("benchmark decontamination", without_test_passages),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under sf_dir."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
